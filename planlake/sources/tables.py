"""Reading stored tables: parquet folders and catalog tables."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planlake.config import AREA_TABLE, BENEFIT_TABLES, DICTIONARY_TABLE, LANDING_TABLES, RENEWED_TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    """Several parquet tables of one folder, by name, in the order given."""
    return {n: read_table(spark, folder, n) for n in names}


def benefit_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The eight benefit files (the silver candidates), cells as text."""
    return read_tables(spark, folder, BENEFIT_TABLES)


def landing_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All nine landed files: the benefit files and the service-area list."""
    return read_tables(spark, folder, LANDING_TABLES)


def next_year_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Next plan year's benefit files, each under the name of the file that it replaces."""
    return {t: read_table(spark, folder, t.replace("pbp_", "next_", 1)) for t in RENEWED_TABLES}


def area_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AREA_TABLE)


def dictionary_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DICTIONARY_TABLE)


def try_table(spark: SparkSession, fq_name: str) -> DataFrame | None:
    """The catalog table, or None when it does not exist or cannot be resolved."""
    try:
        df = spark.table(fq_name)
        df.schema  # resolve now, so a broken table is skipped here
        return df
    except AnalysisException:
        return None


def files_key(df: DataFrame) -> str:
    """A key of the data files a table consists of, from their names alone.

    Spark never changes a written file and names each anew, so a table whose
    key is the same holds the same rows.  No cell is read.
    """
    return hashlib.sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()


def list_tables(spark: SparkSession, db: str) -> list[str]:
    """Names of the tables of one catalog database (none if it does not exist)."""
    if not spark.catalog.databaseExists(db):
        return []
    return sorted(t.name for t in spark.catalog.listTables(db) if not t.isTemporary)


def with_file_positions(df: DataFrame, col: str = "line_no") -> DataFrame:
    """A parquet scan with each row's 1-based position in the table.

    Position = rows of the table's earlier files (by path) + the row's index
    in its own file.  Only one row per file meets in a single task (to sum
    the earlier files' counts), so the cost does not grow with rows per file;
    the planner broadcasts that per-file table when it is small.
    """
    located = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_idx"))
    offsets = (
        located.groupBy("_file")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)))
        .select("_file", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    )
    numbered = located.join(offsets, "_file")
    return numbered.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_offset") + F.col("_idx") + 1).cast("bigint").alias(col))


def read_table_with_positions(spark: SparkSession, folder: str, name: str, col: str = "line_no") -> DataFrame:
    """``read_table`` with each row's 1-based position (see :func:`with_file_positions`)."""
    return with_file_positions(read_table(spark, folder, name), col)
