"""Load log and validation log: fixed schemas, one append per run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

LOAD_LOG = "load_log"
VALIDATION_LOG = "validation_log"

LOAD_LOG_SCHEMA = StructType([
    StructField("timestamp", TimestampType()),
    StructField("step", StringType()),
    StructField("source_file", StringType()),
    StructField("output_table", StringType()),
    StructField("action", StringType()),
    StructField("status", StringType()),
    StructField("row_count", LongType()),
    StructField("error_message", StringType()),
])
VALIDATION_SCHEMA = StructType([
    StructField("timestamp", TimestampType()),
    StructField("layer", StringType()),
    StructField("table_name", StringType()),
    StructField("test_name", StringType()),
    StructField("status", StringType()),
    StructField("details", StringType()),
])

# Error text kept in the load log.
MAX_ERROR_CHARS = 4000


def error_text(exc: BaseException) -> str:
    text = f"{type(exc).__name__}: {exc}"
    return text[:MAX_ERROR_CHARS]


def load_rows(spark: SparkSession, entries: list[tuple], run_ts: datetime) -> DataFrame:
    """Load-log rows from (step, source_file, output_table, action, status, row_count, error) tuples.

    One tuple per table of the run, so the list is as long as the number of
    tables, never the data.  The schema is explicit, so an all-success run
    (every error NULL) and an empty run both work.
    """
    return spark.createDataFrame([(run_ts, *e) for e in entries], LOAD_LOG_SCHEMA)


def stamp_checks(checks: DataFrame, run_ts: datetime) -> DataFrame:
    """Check rows with the run's timestamp in front, in the validation log's column order."""
    return checks.select(F.lit(run_ts).cast("timestamp").alias("timestamp"), "layer", "table_name", "test_name", "status", "details")


def load_history(log: DataFrame) -> DataFrame:
    """Per output table of a load log: its last status, its rows, and how they changed since the load before.

    in_last_run tells whether the latest run has an entry for the table at all.
    row_count and previous_row_count are those of the last two successful loads;
    change is their ratio less 1, NULL without a previous load or after an empty one.
    """
    last = log.agg(F.max("timestamp").alias("last_run"))
    before = F.lag("row_count").over(Window.partitionBy("output_table").orderBy("timestamp"))
    loads = log.filter("status = 'SUCCESS'").withColumn("before", before).groupBy("output_table").agg(
        F.max_by("row_count", "timestamp").alias("row_count"), F.max_by("before", "timestamp").alias("previous_row_count")
    )
    tables = log.groupBy("output_table").agg(F.max("timestamp").alias("latest"), F.max_by("status", "timestamp").alias("last_status"))
    change = F.try_divide("row_count", "previous_row_count") - 1
    return tables.crossJoin(last).join(loads, "output_table", "left").select(  # last has one row
        "output_table", (F.col("latest") == F.col("last_run")).alias("in_last_run"), "last_status",
        "row_count", "previous_row_count", change.alias("change"),
    )
