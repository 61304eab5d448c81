"""Landing folder: tab-delimited benefit files with a header row."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planlake.functions.common import as_col

LANDING_SUFFIX = ".txt"

# Cells are literal text: no quoting, no escapes, surrounding spaces kept, empty -> NULL.
RAW_TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": "",
    "escape": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "multiLine": "false",
    "mode": "PERMISSIVE",
}


def list_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of the landed tables directly in ``folder``: names ending '.txt' (case-sensitive).

    Each is a file, or a folder of part files that together hold one table.
    The file system is asked, not a scan, which would leave out empty files.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    listed = root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(root)
    names = [(f.getPath().getName(), f.getPath().toString()) for f in listed]
    paths = [(path,) for name, path in names if name.endswith(LANDING_SUFFIX) and name[0] not in "._"]
    return spark.createDataFrame(paths, "path string")


def landed_versions(spark: SparkSession, folder: str) -> dict[str, str]:
    """Path of each landed table -> a key of its parts' names, sizes and times; no content is read."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    versions = {}
    for (path,) in list_landing(spark, folder).collect():
        root = hadoop.Path(path)
        parts = root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(root)
        seen = sorted(f"{p.getPath().getName()} {p.getLen()} {p.getModificationTime()}" for p in parts)
        versions[path] = hashlib.sha256("\n".join(seen).encode()).hexdigest()
    return versions


def file_name_of(path) -> Column:
    """Last path segment."""
    return F.regexp_extract(as_col(path), r"([^/]*)$", 1)


def table_name_for(path) -> Column:
    """Bronze table name of a landing file: file name without '.txt', lower-cased."""
    name = file_name_of(path)
    return F.lower(F.regexp_replace(name, r"\.txt$", ""))


def landing_table_names(paths: DataFrame, col: str = "path") -> DataFrame:
    """Landing paths ending '.txt' (case-sensitive), each with its bronze table name."""
    return paths.filter(F.col(col).endswith(LANDING_SUFFIX)).select(
        F.col(col).alias("path"), table_name_for(col).alias("table_name")
    )


def table_name_of_file(path: str) -> str:
    """Python form of :func:`table_name_for` for one listed path."""
    name = path.rstrip("/").split("/")[-1]
    if name.endswith(LANDING_SUFFIX):
        name = name[: -len(LANDING_SUFFIX)]
    return name.lower()


def read_tsv(spark: SparkSession, path, infer: bool = False) -> DataFrame:
    """A landed file as a DataFrame named by its header.

    ``infer=False`` keeps every cell as text exactly as landed; ``infer=True``
    lets Spark infer column types from the text, as the bronze stage does
    (one extra pass over the file; codes such as '01' then lose their padding).
    """
    reader = spark.read.format("csv").options(**RAW_TSV_OPTIONS)
    if infer:
        reader = reader.option("inferSchema", "true")
    return reader.load(path)


def with_text_positions(df: DataFrame, col: str = "line_no") -> DataFrame:
    """A scan of one landed table with each row's 1-based data-line position.

    Part files count on from each other in the order of their names, and a
    file may be split over several tasks.  Rows of one split are read in
    order, so a row's position is (rows of the table's earlier splits) + (its
    offset within the split).  Only one row per split meets in a single task
    to sum the earlier splits' counts; the planner broadcasts that per-split
    table when it is small.
    """
    located = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    splits = (
        located.groupBy("_file", "_block")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
        .withColumn(
            "_offset",
            F.sum("_n").over(Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("_file", "_block", "_first", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    )
    numbered = located.join(splits, ["_file", "_block"])
    position = F.col("_offset") + F.col("_mono") - F.col("_first") + 1
    return numbered.select(*[F.col(f"`{c}`") for c in df.columns], "_file", position.cast("bigint").alias(col))


def raw_cells(spark: SparkSession, paths) -> DataFrame:
    """Every cell of the landed files as text: table_name, line_no, col_name, cell.

    line_no counts data lines from 1 (the header is not one); cells keep their
    surrounding spaces and quotes; an empty cell is NULL.
    """
    parts = []
    for path in paths:
        df = read_tsv(spark, path, infer=False)
        positioned = with_text_positions(df)
        long = positioned.unpivot(["line_no"], list(df.columns), "col_name", "cell")
        parts.append(long.select(F.lit(table_name_of_file(path)).alias("table_name"), "line_no", "col_name", "cell"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def inferred_columns(spark: SparkSession, paths) -> DataFrame:
    """Per landed file and column: the type Spark infers from the text, and non-NULL cells."""
    parts = []
    for path in paths:
        df = read_tsv(spark, path, infer=True)
        fields = df.schema.fields
        counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(fields)])
        rows = F.explode(F.array(*[
            F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"n{i}").alias("non_null"))
            for i, f in enumerate(fields)
        ]))
        parts.append(counts.select(F.lit(table_name_of_file(path)).alias("table_name"), rows.alias("r")).select("table_name", "r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
