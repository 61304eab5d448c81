"""Silver reports: long rows, canonical values, dictionary lookups, enriched rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.functions.values import canon
from planlake.operators.dictionary import dict_enum, dict_meta
from planlake.operators.enrich import join_enum, join_meta, lookups
from planlake.operators.profile import profile_silver, profile_silver_approx
from planlake.operators.silver import long_rows, silver_rows
from planlake.sources.tables import benefit_tables, dictionary_table

ENRICHED_COLUMNS = (
    "bendict_title", "bendict_field_title", "bendict_json_question", "bendict_code",
    "bendict_code_values", "bendict_value_canon", "bendict_value_decoded",
    "bid_id", "filename", "col_name", "raw_value",
)


def unpivoted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every benefit file wide -> long: bid_id, filename '<table>.txt', col_name, raw_value.

    One row per table row and value column, NULL cells kept.
    """
    return long_rows(benefit_tables(spark, folder))


def canonical_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct cell text of the benefit files (NULL once) with its canonical code.

    The distinct runs as a partial aggregate per task before the shuffle, so a
    hot value (a common code or NULL) is reduced map-side.
    """
    long = unpivoted_rows(spark, folder)
    return long.select("raw_value").distinct().select("raw_value", canon(F.col("raw_value")).alias("canon_value"))


def metadata_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """dict_file, name, title, field_title, json_question: one row per file and field."""
    return dict_meta(dictionary_table(spark, folder))


def code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every dictionary row as dict_file, name, code, code_values, code_canon."""
    return dict_enum(dictionary_table(spark, folder))


def rows_with_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Long rows with the title, field title and question of their field (never multiplied)."""
    lk = lookups(dictionary_table(spark, folder))
    joined = join_meta(unpivoted_rows(spark, folder), lk.meta)
    return joined.select(
        "bid_id", "filename", "col_name", "raw_value",
        "bendict_title", "bendict_field_title", "bendict_json_question",
    )


def rows_with_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Long rows decoded through every matching dictionary code entry (file ignored)."""
    lk = lookups(dictionary_table(spark, folder))
    joined = join_enum(unpivoted_rows(spark, folder), lk.enum)
    return joined.select(
        "bid_id", "filename", "col_name", "raw_value", "bendict_value_canon",
        "bendict_code", "bendict_code_values", "bendict_value_decoded",
    )


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per silver field: rows, placeholder rows, exact distinct values, decoded rows."""
    silver = silver_rows(benefit_tables(spark, folder), lookups(dictionary_table(spark, folder)))
    return profile_silver(silver)


def field_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per silver field: exact rows and a HyperLogLog estimate of distinct values."""
    silver = silver_rows(benefit_tables(spark, folder), lookups(dictionary_table(spark, folder)))
    return profile_silver_approx(silver)
