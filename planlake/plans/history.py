"""Tables that grow with each load: all plan years of a benefit file, and profiles over loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.config import RENEWED_TABLES
from planlake.operators.profile import field_sketches, merged_profile
from planlake.operators.unpivot import quote, union_all
from planlake.plans.lake import Lake, new_lake
from planlake.plans.pipeline import log_load
from planlake.sources.tables import next_year_tables, read_tables

HISTORY = "history"
YEAR = "plan_year"
PROFILES = "field_profiles"


def load_year(lake: Lake, tables: dict[str, DataFrame], year: int) -> None:
    """Add a plan year's files to their history tables, or replace that year's rows; one load-log row each.

    Columns are matched by name in any case.  Those that are new are added to
    the history table, and no other year's rows are written again.
    """
    log_load(lake, "year_history", {n: lambda n=n, df=df: lake.replace_part(HISTORY, n, df, YEAR, year) for n, df in tables.items()})


def column_counts(lake: Lake) -> DataFrame:
    """Per history table, plan year and column: the year's rows, and its cells that are not NULL."""
    parts = []
    for name in lake.tables(HISTORY):
        table = lake.table(HISTORY, name)
        columns = [c for c in table.columns if c != YEAR]
        counts = table.groupBy(YEAR).agg(F.count(F.lit(1)).alias("rows"), *[F.count(quote(c)).alias(f"n{i}") for i, c in enumerate(columns)])
        cells = F.explode(F.array(*[
            F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"n{i}").alias("non_null")) for i, c in enumerate(columns)
        ]))
        parts.append(counts.select(F.lit(name).alias("table_name"), YEAR, "rows", cells.alias("c")))
    return union_all(parts).select("table_name", YEAR, "c.column_name", "rows", "c.non_null")


def year_history(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Keep both plan years of each benefit file in one table, the second loaded twice; counts per column."""
    lake, new = new_lake(spark), next_year_tables(spark, folder)
    load_year(lake, read_tables(spark, folder, RENEWED_TABLES), year)
    for _ in range(2):
        load_year(lake, new, year + 1)
    return column_counts(lake)


def add_to_profile(lake: Lake, tables: dict[str, DataFrame], load: str) -> None:
    """Store what one load adds to the profile of its tables' fields; the same load again replaces it."""
    lake.replace_part("audit", PROFILES, field_sketches(tables), "load", load)


def profile_over_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every benefit field over two plan years' loads, each read once."""
    lake = new_lake(spark)
    add_to_profile(lake, read_tables(spark, folder, RENEWED_TABLES), "this year")
    add_to_profile(lake, next_year_tables(spark, folder), "next year")
    return merged_profile(lake.table("audit", PROFILES))
