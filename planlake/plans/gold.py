"""Gold reports: plan ids, field classes and the four published tables, plus their views.

Each builds the silver rows it needs straight from the landed tables; fields
whose class a result filters on are chosen from the header before the
unpivot (see :mod:`planlake.operators.silver`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.config import SECTION_A
from planlake.functions.classify import (
    coverage_type,
    coverage_type_py,
    metric,
    metric_py,
    unit,
    unit_py,
)
from planlake.functions.ids import split_bid_id
from planlake.functions.values import amount
from planlake.operators import gold as g
from planlake.operators.enrich import lookups
from planlake.operators.silver import enriched_name, field_names, file_tag, silver_rows
from planlake.operators.series import numbered_fields, series_of
from planlake.operators.unpivot import id_column, union_all, unpivot_long, value_columns
from planlake.sources.tables import benefit_tables, dictionary_table

# Search term used when none is given: a word the narrative benefit texts use.
DEFAULT_SEARCH_TERM = "prior authorization"


def _silver(spark, folder, keep=None, tables=None, classify=False) -> DataFrame:
    tables = tables if tables is not None else benefit_tables(spark, folder)
    return silver_rows(tables, lookups(dictionary_table(spark, folder)), keep=keep, classify=classify)


def plan_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct bid_id of the benefit files (NULL once) split into its parts.

    Only the id column of each file is scanned; the union is de-duplicated
    with a partial aggregate before the shuffle.
    """
    ids = union_all(
        [df.select(F.col(f"`{id_column(df)}`").cast("string").alias("bid_id")) for df in benefit_tables(spark, folder).values()]
    )
    return ids.distinct().select(*split_bid_id("bid_id"))


def _fields(spark: SparkSession, folder: str) -> DataFrame:
    """(source_table, col_name) of every benefit file's value columns, from the headers."""
    rows = [(enriched_name(t), c) for t, c in field_names(benefit_tables(spark, folder))]
    return spark.createDataFrame(rows, "source_table string, col_name string")


def field_coverage_types(spark: SparkSession, folder: str) -> DataFrame:
    """source_table, col_name, coverage_type for every value column."""
    return _fields(spark, folder).select("source_table", "col_name", coverage_type("col_name").alias("coverage_type"))


def field_metric_units(spark: SparkSession, folder: str) -> DataFrame:
    """source_table, col_name, metric, unit for every value column."""
    return _fields(spark, folder).select(
        "source_table", "col_name", metric("col_name").alias("metric"), unit("col_name").alias("unit")
    )


def plan_master_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Section A's silver rows with split ids (only section A is read)."""
    tables = {SECTION_A: benefit_tables(spark, folder)[SECTION_A]}
    return g.plan_master(_silver(spark, folder, tables=tables))


def services_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver row with split ids and its question."""
    return g.plan_services_long(_silver(spark, folder))


def costsharing_rows(spark: SparkSession, folder: str, keep=None, exclude=()) -> DataFrame:
    """Every silver row with coverage type, metric and unit (optionally fewer fields/tables)."""
    tables = {k: v for k, v in benefit_tables(spark, folder).items() if k not in exclude}
    return g.plan_costsharing(_silver(spark, folder, keep=keep, tables=tables, classify=True))


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of limit fields as frequency limits; only limit columns are unpivoted."""
    silver = _silver(spark, folder, keep=lambda c: coverage_type_py(c) == "limit", classify=True)
    return g.plan_limits(silver)


def plan_master_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per plan with one column per section A field (greatest value).

    The pivot values are the header's value columns, so no pass discovers
    them; the conditional maxima aggregate partially before the shuffle, so a
    plan id that holds many rows (e.g. NULL) does not load one task.
    """
    section_a = benefit_tables(spark, folder)[SECTION_A]
    return g.plan_master_wide(plan_master_rows(spark, folder), value_columns(section_a))


def _is_narrative_field(c: str) -> bool:
    return coverage_type_py(c) == "other" and metric_py(c) == "value"


def narrative_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text rows of cost sharing: field class other/value, a real value, not an amount."""
    return g.narrative_services(costsharing_rows(spark, folder, keep=_is_narrative_field))


def embedding_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Retrieval text per narrative row: question, readable field name and value."""
    silver = _silver(spark, folder, keep=_is_narrative_field)
    return g.embedding_text(g.narrative_with_question(silver))


def keyword_matches(spark: SparkSession, folder: str, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    """Narrative rows whose value mentions ``term``, ignoring case."""
    return g.keyword_search(narrative_rows(spark, folder), term)


def contract_copay_lookup(spark: SparkSession, folder: str, coverage: str = "copay") -> DataFrame:
    """Cost-sharing rows of one coverage type for the contract with the most cost-sharing rows.

    The busiest contract is found from partial per-contract counts (one row
    per contract reaches the ordering); the chosen single id is then joined
    back as a one-row broadcast side to the rows of that coverage type.
    """
    everything = costsharing_rows(spark, folder)
    top = g.busiest_contract(everything.filter(F.col("contract_id").isNotNull()))
    wanted = costsharing_rows(spark, folder, keep=lambda c: coverage_type_py(c) == coverage)
    chosen = wanted.join(F.broadcast(top.withColumnRenamed("contract_id", "_c")), F.col("contract_id") == F.col("_c"))
    return chosen.filter(F.col("coverage_type") == coverage).select(*g.COSTSHARING_COLUMNS)


def benefit_section_costsharing(spark: SparkSession, folder: str) -> DataFrame:
    """Cost sharing of the benefit sections only; section A is not read at all."""
    return costsharing_rows(spark, folder, exclude=(SECTION_A,))


def parsed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (col_name, raw_value) of amount and percent fields with its number.

    The code join only repeats rows, which the distinct removes, so the long
    rows of those fields are read without it (NULL cells appear as the
    placeholder, as in silver).
    """
    keep = {"amount", "percent"}
    tables = benefit_tables(spark, folder)
    parts = []
    for name, df in tables.items():
        cols = [c for c in value_columns(df) if unit_py(c) in keep]
        if cols:
            parts.append(unpivot_long(df, file_tag(name), only=cols).select("col_name", "raw_value"))
    long = union_all(parts).select("col_name", F.coalesce("raw_value", F.lit("novalue")).alias("raw_value"))
    return long.distinct().select("col_name", "raw_value", amount("raw_value").alias("value"))


def plan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One nested document per plan with all facts of its benefit files and their meanings."""
    return g.plan_documents(_silver(spark, folder))


def benefit_series(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered fields (tiers, day intervals, services) of each benefit row, side by side per number."""
    return union_all([numbered_fields(df, name) for name, df in benefit_tables(spark, folder).items() if series_of(df)])
