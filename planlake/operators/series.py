"""Numbered field series of wide benefit tables: the same fields for each tier, day interval or service."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlake.operators.unpivot import id_column, quote, value_columns

# A field name, then '_', the series' letters (or none) and the number.
NUMBERED = re.compile(r"(.*)_([A-Za-z]*)([0-9]+)")


def series_of(df: DataFrame) -> dict[tuple[str, int], list[tuple[str, str]]]:
    """(series, number) -> its (field, column) pairs, by field, as the table's header names them."""
    found: dict[tuple[str, int], list[tuple[str, str]]] = {}
    for column in value_columns(df):
        if match := NUMBERED.fullmatch(column):
            field, series, number = match.groups()
            found.setdefault((series, int(number)), []).append((field, column))
    return {key: sorted(pairs) for key, pairs in found.items()}


def numbered_fields(df: DataFrame, table: str) -> DataFrame:
    """One row per table row, series and number with a value: table_name, bid_id, series, number, fields.

    ``fields`` lists (field, value) of the cells that are not NULL.  The series
    come from the header, so only their columns are read and no row is moved.
    """
    series = [
        F.struct(
            F.lit(name).alias("series"),
            F.lit(number).alias("number"),
            F.array_compact(F.array(*[
                F.when(F.col(quote(c)).isNotNull(), F.struct(F.lit(field).alias("field"), F.col(quote(c)).cast("string").alias("value")))
                for field, c in pairs
            ])).alias("fields"),
        )
        for (name, number), pairs in series_of(df).items()
    ]
    bid_id = F.col(quote(id_column(df))).cast("string").alias("bid_id")
    rows = df.select(F.lit(table).alias("table_name"), bid_id, F.explode(F.array(*series)).alias("s"))
    return rows.select("table_name", "bid_id", "s.*").filter(F.size("fields") > 0)
