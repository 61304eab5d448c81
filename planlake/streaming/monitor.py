"""Running data-quality counts per landing table, kept as stream state.

Two streaming queries share one source of (table_name, bid_id) rows:

* per-table totals (rows, NULL ids) — a streaming aggregation whose state is
  one row per table; each trigger rewrites the small totals table in full,
  so a replayed batch cannot double count;
* distinct ids — a streaming de-duplication keyed by (table, id), whose
  state is spread over tasks by key; each key is emitted once, ever, into a
  parquet file sink (exactly-once through its commit log).

Both keep their state in checkpoints, so the counts survive a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def id_stream(spark: SparkSession, source: str) -> DataFrame:
    """(table_name, bid_id) of every row arriving as parquet under ``source``."""
    return spark.readStream.schema("table_name string, bid_id string").parquet(source)


def run_monitor(spark: SparkSession, source: str, state: str) -> None:
    """Fold everything that arrived since the last run into the counts, then stop."""
    ids = id_stream(spark, source)
    totals = ids.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("bid_id").isNull()).alias("null_bid_id")
    )

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/totals")

    q1 = (
        totals.writeStream.outputMode("complete").foreachBatch(write_totals)
        .option("checkpointLocation", f"{state}/totals_checkpoint").trigger(availableNow=True).start()
    )
    distinct_ids = ids.filter(F.col("bid_id").isNotNull()).dropDuplicates(["table_name", "bid_id"])
    q2 = (
        distinct_ids.writeStream.format("parquet")
        .option("checkpointLocation", f"{state}/ids_checkpoint").trigger(availableNow=True).start(f"{state}/ids")
    )
    q1.awaitTermination()
    q2.awaitTermination()


def monitor_counts(spark: SparkSession, state: str) -> DataFrame:
    """table_name, rows, null_bid_id, distinct_bid_id as of the last run."""
    totals = spark.read.parquet(f"{state}/totals")
    ids = spark.read.parquet(f"{state}/ids").groupBy("table_name").agg(F.count(F.lit(1)).alias("distinct_bid_id"))
    return totals.join(ids, "table_name", "left").select(
        "table_name", "rows", "null_bid_id", F.coalesce("distinct_bid_id", F.lit(0)).alias("distinct_bid_id")
    )
