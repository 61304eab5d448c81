"""Silver enrichment: long rows + dictionary metadata + code meanings + placeholders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlake.functions.values import canon, fill_placeholder
from planlake.operators.dictionary import META_TEXTS, dict_enum, dict_meta
from planlake.operators.unpivot import unpivot_long

# Enriched column names without the dictionary prefix, in output order.
ENRICHED_FIELDS = (
    "title",
    "field_title",
    "json_question",
    "code",
    "code_values",
    "value_canon",
    "value_decoded",
)
ID_FIELDS = ("bid_id", "filename", "col_name")


def enriched_columns(prefix: str = "bendict_") -> list[str]:
    return [f"{prefix}{f}" for f in ENRICHED_FIELDS] + list(ID_FIELDS) + ["raw_value"]


@dataclass(frozen=True)
class Lookups:
    """The two dictionary sides of the enrichment joins, built once per run."""

    meta: DataFrame
    enum: DataFrame
    own_file: bool = False


def lookups(dictionary: DataFrame, own_file: bool = False) -> Lookups:
    """Metadata and code lookups of the dictionary.

    With ``own_file`` a field is described only by entries of its own file,
    named with or without '.txt', and each code keeps one meaning there: the
    first in byte order.  The planner broadcasts the lookups while their size in
    bytes allows it, and joins by shuffle otherwise.
    """
    if own_file:
        dictionary = dictionary.withColumn("file", F.concat(F.regexp_replace(F.lower("file"), r"\.txt$", ""), F.lit(".txt")))
    meta = dict_meta(dictionary)
    enum = dict_enum(dictionary).filter(F.col("code_canon").isNotNull())
    if own_file:
        first = F.min(F.struct(F.col("code_values").isNull().alias("unexplained"), "code_values", "code")).alias("first")
        enum = enum.groupBy("dict_file", "name", "code_canon").agg(first).select("dict_file", "name", "code_canon", "first.*")
    return Lookups(meta, enum, own_file)


def join_meta(long: DataFrame, meta: DataFrame, prefix: str = "bendict_") -> DataFrame:
    """Left join on lower(filename) = dict_file and col_name = name (case-sensitive).

    ``meta`` has one row per key, so rows are never multiplied.
    """
    m = meta.select(
        F.col("dict_file").alias("_m_file"),
        F.col("name").alias("_m_name"),
        *[F.col(c).alias(f"{prefix}{c}") for c in META_TEXTS],
    )
    cond = (F.lower(long["filename"]) == m["_m_file"]) & (long["col_name"] == m["_m_name"])
    return long.join(m, cond, "left").drop("_m_file", "_m_name")


def join_enum(long: DataFrame, enum: DataFrame, prefix: str = "bendict_", match_file: bool = False) -> DataFrame:
    """Left join on col_name = name and canon(raw_value) = canon(codes).

    The file is ignored unless ``match_file``; every matching dictionary row
    gives its own output row (repeats multiply), a row without a match is kept
    once with NULL code columns, and a NULL value never matches.
    """
    if f"{prefix}value_canon" not in long.columns:
        long = long.withColumn(f"{prefix}value_canon", canon(F.col("raw_value")))
    e = enum.select(
        F.col("dict_file").alias("_e_file"),
        F.col("name").alias("_e_name"),
        F.col("code").alias(f"{prefix}code"),
        F.col("code_values").alias(f"{prefix}code_values"),
        F.col("code_canon").alias("_e_canon"),
    )
    cond = (long["col_name"] == e["_e_name"]) & (long[f"{prefix}value_canon"] == e["_e_canon"])
    if match_file:
        cond = cond & (F.lower(long["filename"]) == e["_e_file"])
    joined = long.join(e, cond, "left").drop("_e_file", "_e_name", "_e_canon")
    return joined.withColumn(f"{prefix}value_decoded", F.col(f"{prefix}code_values"))


def enrich_long(
    long: DataFrame,
    lk: Lookups,
    prefix: str = "bendict_",
    use_placeholder: bool = True,
    placeholder: str = "novalue",
) -> DataFrame:
    """Long rows -> the eleven silver columns (dictionary fields first)."""
    joined = join_enum(join_meta(long, lk.meta, prefix), lk.enum, prefix, match_file=lk.own_file)

    def fill(c):
        return fill_placeholder(F.col(c), placeholder, use_placeholder).alias(c)

    extra = [c for c in long.columns if c not in (*ID_FIELDS, "raw_value")]
    return joined.select(
        *[fill(f"{prefix}{f}") for f in ENRICHED_FIELDS],
        *ID_FIELDS,
        fill("raw_value"),
        *[c for c in extra if c not in {f"{prefix}value_canon"}],
    )


def enrich_table(
    df: DataFrame,
    table: str,
    lk: Lookups,
    prefix: str = "bendict_",
    use_placeholder: bool = True,
    placeholder: str = "novalue",
) -> DataFrame:
    """Silver rows of one bronze table: unpivot, canonicalise, join both lookups, fill."""
    long = unpivot_long(df, f"{table.lower()}.txt")
    return enrich_long(long, lk, prefix, use_placeholder, placeholder)
