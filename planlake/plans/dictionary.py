"""Dictionary reports: conflicts, coverage of the files' fields, search, header drift, fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.functions.values import canon, whole_number
from planlake.operators import dictionary as dct
from planlake.operators.profile import header_drift as drift
from planlake.operators.silver import file_tag, long_rows
from planlake.operators.unpivot import id_column, union_all, value_columns
from planlake.sources.tables import benefit_tables, dictionary_table

# Term used when none is given: a word the dictionary's titles and questions use.
DEFAULT_FIELD_TERM = "copay"


def conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Fields whose dictionary entries disagree on title, or codes on their meaning."""
    return dct.dict_conflicts(dictionary_table(spark, folder))


def field_search(spark: SparkSession, folder: str, term: str = DEFAULT_FIELD_TERM) -> DataFrame:
    """Metadata entries whose title, field title or question mentions ``term``."""
    if not term:
        raise ValueError("search term must be non-empty")
    return dct.field_search(dictionary_table(spark, folder), term)


def _header_rows(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [(t, c) for t, df in tables.items() for c in value_columns(df)]
    return spark.createDataFrame(rows, "table_name string, name string")


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Names in a file's header or its dictionary entries, with where each occurs."""
    return drift(_header_rows(spark, benefit_tables(spark, folder)), dictionary_table(spark, folder))


def coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per value column: dictionary metadata and codes present, rows and non-NULL cells.

    Each table is counted by one global aggregate over all its columns
    (partial per task, no shuffle); the dictionary side is two small
    broadcast key sets.
    """
    d = dictionary_table(spark, folder)
    parts = []
    for name, df in benefit_tables(spark, folder).items():
        cols = value_columns(df)
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(cols)])
        per_col = F.explode(F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(f"n{i}").alias("non_null_cells")) for i, c in enumerate(cols)]))
        parts.append(
            counts.select(F.lit(name).alias("table_name"), F.lit(file_tag(name)).alias("_file"), F.col("_rows").alias("long_rows"), per_col.alias("r"))
            .select("table_name", "_file", "r.col_name", "long_rows", "r.non_null_cells")
        )
    fields = union_all(parts)
    meta_keys = d.select(F.lower("file").alias("_f"), F.col("name").alias("_n")).distinct()
    code_keys = d.filter(F.col("codes").isNotNull()).select(F.col("name").alias("_c")).distinct()
    with_meta = fields.join(meta_keys, (fields["_file"] == F.col("_f")) & (fields["col_name"] == F.col("_n")), "left")
    with_codes = with_meta.join(code_keys, with_meta["col_name"] == F.col("_c"), "left")
    return with_codes.select(
        "table_name", "col_name",
        F.col("_n").isNotNull().alias("has_metadata"),
        F.col("_c").isNotNull().alias("has_codes"),
        "long_rows", "non_null_cells",
    )


def fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Keys (file, field, canonical value) whose code join multiplies rows.

    The dictionary keys with two or more entries are a small broadcast side;
    the inner join against them drops every other long row inside the scan's
    task, before anything is counted or shuffled.
    """
    d = dictionary_table(spark, folder)
    entries = (
        dct.dict_enum(d)
        .filter(F.col("code_canon").isNotNull())
        .groupBy("name", "code_canon")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("code_values").alias("distinct_meanings"))
        .filter("entries >= 2")
    )
    long = long_rows(benefit_tables(spark, folder)).withColumn("value_canon", canon(F.col("raw_value")))
    hits = long.join(entries, (long["col_name"] == entries["name"]) & (long["value_canon"] == entries["code_canon"]))
    return hits.groupBy("filename", "col_name", "value_canon", "entries", "distinct_meanings").agg(
        F.count(F.lit(1)).alias("long_rows")
    ).select(
        "filename", "col_name", "value_canon", "long_rows",
        (F.col("long_rows") * F.col("entries")).alias("joined_rows"), "entries", "distinct_meanings",
    )


def _partner(c: str, columns: set[str]) -> str | None:
    """The period column of a count column: its last '_num' replaced by '_per', if present."""
    i = c.rfind("_num")
    if i < 0:
        return None
    p = c[:i] + "_per" + c[i + 4:]
    return p if p in columns else None


def limits_with_period(spark: SparkSession, folder: str) -> DataFrame:
    """Each frequency limit paired with its period field, the period decoded to text.

    Pairs come from the header; each table row yields one row per pair with a
    value (an array of pairs exploded in the scan's task).  Period meanings are
    a broadcast lookup of the smallest meaning per (field, canonical code).
    """
    meanings = (
        dct.dict_enum(dictionary_table(spark, folder))
        .filter(F.col("code_canon").isNotNull())
        .groupBy(F.col("name").alias("_pname"), F.col("code_canon").alias("_pcode"))
        .agg(F.min("code_values").alias("period"))
    )
    parts = []
    for name, df in benefit_tables(spark, folder).items():
        cols = set(df.columns)
        pairs = [(c, p) for c in value_columns(df) if "_num" in c and (p := _partner(c, cols))]
        if not pairs:
            continue
        arr = F.array(*[
            F.struct(F.lit(c).alias("count_col"), F.col(f"`{c}`").cast("string").alias("cnt"),
                     F.lit(p).alias("per_col"), F.col(f"`{p}`").cast("string").alias("per"))
            for c, p in pairs
        ])
        exploded = df.select(F.col(f"`{id_column(df)}`").cast("string").alias("bid_id"), F.explode(arr).alias("x")).select("bid_id", "x.*")
        parts.append(
            exploded.filter(F.col("cnt").isNotNull() | F.col("per").isNotNull()).select(
                F.lit(name).alias("table_name"), "bid_id", "count_col",
                whole_number(F.col("cnt")).alias("times"), "per_col", canon(F.col("per")).alias("period_code"),
            )
        )
    rows = union_all(parts)
    joined = rows.join(meanings, (rows["per_col"] == meanings["_pname"]) & (rows["period_code"] == meanings["_pcode"]), "left")
    return joined.select("table_name", "bid_id", "count_col", "times", "period_code", "period")


def gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """A title for every field of the benefit files, and the codes in use that lack a meaning.

    missing_codes is NULL for fields without codes.  Which fields have codes is
    looked up first (one name per column at most), so only their columns are read.
    """
    d, tables = dictionary_table(spark, folder), benefit_tables(spark, folder)
    names = _header_rows(spark, tables).withColumn("file", F.concat("table_name", F.lit(".txt"))).select("file", "name")
    coded = d.filter(F.col("codes").isNotNull()).select("name").distinct().join(names, "name", "left_semi")
    wanted = {r.name for r in coded.collect()}
    titled = dct.field_titles(names, d)
    cells = long_rows(tables, keep=lambda c: c in wanted)
    none = F.when(F.col("name").isin(*wanted), F.array().cast("array<string>"))
    if cells is None:
        return titled.withColumn("missing_codes", none)
    found = titled.join(dct.unexplained_codes(cells, d), ["file", "name"], "left")
    return found.withColumn("missing_codes", F.coalesce("missing_codes", none))
