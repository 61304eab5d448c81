"""Ingest landing files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlake.operators.unpivot import union_all
from planlake.plans import pipeline as p
from planlake.plans.lake import Lake
from planlake.sources.landing import LANDING_SUFFIX


# The columns of Spark's binary-file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landing_stream(lake: Lake, folder: str) -> DataFrame:
    """A stream of the paths of landed '.txt' tables in ``folder`` with new files (only file metadata is read).

    A table landed as a folder of part files gives its folder's path once per part.
    """
    root = lake.spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(lake.spark._jsc.hadoopConfiguration()).makeQualified(root).toString()
    below_root = F.substring_index(F.expr(f"substring(path, {len(root) + 2})"), "/", 1)
    files = (
        lake.spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(F.concat(F.lit(f"{root}/"), below_root).alias("path"))
    )
    return files.filter(F.col("path").endswith(LANDING_SUFFIX))


def _last_status(lake: Lake) -> dict[str, str]:
    """File name -> status of its latest load (one entry per landed file)."""
    log = lake.table("audit", p.LOAD_LOG).filter(F.col("step") == p.BRONZE_STEP)
    return dict(map(tuple, log.groupBy("source_file").agg(F.max_by("status", "timestamp")).collect()))


def ingest_arrivals(lake: Lake, folder: str, checkpoint: str, infer: bool = True) -> None:
    """Load every file that arrived since the last run to its bronze table, then stop.

    The file source's checkpoint records which files were handed out, so a
    restart never offers a finished file again; loading a file overwrites its
    bronze table, so a batch replayed after a failure gives the same result.
    The source hands a file out once and never hands out empty ones, so files
    whose last load failed are tried again first, and files still without any
    log row are loaded last; an empty one fails, and is tried again next time.
    """

    def load_left(status: str | None) -> None:
        seen = _last_status(lake)
        paths = [path for path in p.landing_files(lake, folder) if seen.get(path.rsplit("/", 1)[-1]) == status]
        if paths:
            p.ingest_landing(lake, folder, infer=infer, paths=paths)

    def load(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r.path for r in batch.distinct().collect())  # one row per arrived table
        if paths:
            p.ingest_landing(lake, folder, infer=infer, paths=paths)

    load_left("FAILED")
    query = (
        landing_stream(lake, folder).writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    load_left(None)


def loaded_files(lake: Lake) -> DataFrame:
    """Per file loaded successfully: source_file, output_table and the rows its bronze table holds."""
    log = lake.table("audit", p.LOAD_LOG).filter((F.col("step") == p.BRONZE_STEP) & (F.col("status") == "SUCCESS"))
    latest = log.groupBy("source_file", "output_table").agg(F.max("timestamp").alias("t"))
    rows = [
        lake.table("bronze", t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("output_table"), "row_count")
        for t in lake.tables("bronze")
    ]
    return latest.join(union_all(rows), "output_table").select("source_file", "output_table", "row_count")
