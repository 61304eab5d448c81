"""Data-quality reports over landed, silver and gold rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.functions.classify import value_kind_py
from planlake.functions.values import amount, canon, parse_date
from planlake.operators import quality as q
from planlake.operators.enrich import lookups
from planlake.operators.silver import enriched_name, file_tag, silver_rows
from planlake.operators.unpivot import union_all, unpivot_long, value_columns
from planlake.sources.tables import benefit_tables, dictionary_table, landing_tables

# Dates after this day are stamped after the plan year closed.
DEFAULT_DATE_CUTOFF = date(2025, 9, 30)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(bid_id, filename) groups with more than one row in tables carrying both columns."""
    parts = [
        q.duplicate_key_groups(df, name)
        for name, df in landing_tables(spark, folder).items()
        if q._find(df, "bid_id") and q._find(df, "filename")
    ]
    return union_all(parts)


def unpivot_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Per benefit file: rows x value columns against the rows its unpivot produced."""
    parts = []
    for name, df in benefit_tables(spark, folder).items():
        cols = value_columns(df)
        parts.append(q.unpivot_parity(df, unpivot_long(df, file_tag(name)), name, len(cols)))
    return union_all(parts)


def silver_effective(spark: SparkSession, folder: str) -> DataFrame:
    """Per enriched table: real enrichment and real decodes, seen through the placeholder."""
    lk = lookups(dictionary_table(spark, folder))
    parts = [
        q.silver_effective(silver_rows({name: df}, lk), enriched_name(name))
        for name, df in benefit_tables(spark, folder).items()
    ]
    return union_all(parts)


def _valid(kind: str, c: F.Column) -> F.Column:
    if kind in ("amount", "percent"):
        return amount(c).isNotNull()
    if kind == "flag":
        return canon(c).isin("01", "02")
    return parse_date(c).isNotNull()


def value_format(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed field: non-NULL cells and cells not in the format its name promises.

    Each table is read once by a single global aggregate over its typed
    columns (partial per task, no shuffle); the one-row result is then turned
    into one row per field.
    """
    parts = []
    for name, df in benefit_tables(spark, folder).items():
        typed = [(c, value_kind_py(c)) for c in value_columns(df) if value_kind_py(c)]
        if not typed:
            continue
        aggs = []
        for i, (c, kind) in enumerate(typed):
            col = F.col(f"`{c}`")
            aggs += [F.count(col).alias(f"n{i}"), F.count_if(col.isNotNull() & ~_valid(kind, col)).alias(f"b{i}")]
        counts = df.agg(*aggs)
        rows = F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("col_name"), F.lit(kind).alias("kind"), F.col(f"n{i}").alias("non_null"), F.col(f"b{i}").alias("bad"))
                for i, (c, kind) in enumerate(typed)
            ])
        )
        parts.append(counts.select(F.lit(name).alias("table_name"), rows.alias("r")).select("table_name", "r.*"))
    return union_all(parts)


def dates_after_cutoff(spark: SparkSession, folder: str, cutoff: date = DEFAULT_DATE_CUTOFF) -> DataFrame:
    """Date cells later than ``cutoff``, one row per table row and date field."""
    parts = []
    for name, df in benefit_tables(spark, folder).items():
        cols = [c for c in value_columns(df) if c.lower().endswith("_dt")]
        if not cols:
            continue
        long = unpivot_long(df, file_tag(name), only=cols)
        parts.append(
            long.select(F.lit(name).alias("table_name"), "bid_id", "col_name", "raw_value", parse_date("raw_value").alias("value_date"))
            .filter(F.col("value_date") > F.lit(cutoff))
        )
    return union_all(parts)
