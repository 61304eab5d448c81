"""Gold tables built from the union of all enriched (silver) tables.

``silver`` below is a DataFrame of silver rows with a ``source_table`` column
('<table>_enriched').  Every function is a projection or filter over it, so
the four tables are one scan of silver each, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlake.functions.classify import coverage_type, metric, unit
from planlake.functions.ids import ID_COLUMNS, split_bid_id
from planlake.functions.values import amount, clean_col_name

PLAN_MASTER_SOURCE = "pbp_section_a_enriched"
# The gold tables' column for the dictionary's question about a field.
QUESTION = "bendict_json_question"

PLAN_MASTER_COLUMNS = (*ID_COLUMNS, "source_table", "col_name", "raw_value", QUESTION)
SERVICES_COLUMNS = (*ID_COLUMNS, "source_table", "col_name", QUESTION, "raw_value")
COSTSHARING_COLUMNS = (
    *ID_COLUMNS, "service_category", "col_name", "coverage_type", "metric", "unit", "raw_value",
)
LIMITS_COLUMNS = (*ID_COLUMNS, "service_category", "col_name", "limit_type", "raw_value")
NARRATIVE_COLUMNS = (*ID_COLUMNS, "service_category", "col_name", "raw_value")

GOLD_COLUMNS = {
    "plan_master": PLAN_MASTER_COLUMNS,
    "plan_services_long": SERVICES_COLUMNS,
    "plan_costsharing": COSTSHARING_COLUMNS,
    "plan_limits": LIMITS_COLUMNS,
}


def plan_master(silver: DataFrame) -> DataFrame:
    """Section A's silver rows with split ids: the plan header facts, still long."""
    return silver.filter(F.col("source_table") == PLAN_MASTER_SOURCE).select(
        *split_bid_id("bid_id"), "source_table", "col_name", "raw_value", "bendict_json_question"
    )


def plan_services_long(silver: DataFrame) -> DataFrame:
    """Every silver row with split ids and its question."""
    return silver.select(*split_bid_id("bid_id"), "source_table", "col_name", "bendict_json_question", "raw_value")


# Gold tables whose rows carry the classes of their field.
CLASSIFIED = ("plan_costsharing", "plan_limits")


def field_classes(silver: DataFrame, strict: bool = False) -> DataFrame:
    """coverage_type, metric and unit of each distinct field name (``_field``) of ``silver``.

    Field names are a schema-bounded domain, so the classifiers run once per
    name instead of once per row; the names come from a scan of the col_name
    column alone, reduced map-side.
    """
    names = silver.select(F.col("col_name").alias("_field")).distinct()
    return names.select(
        "_field",
        coverage_type("_field", strict).alias("coverage_type"),
        metric("_field", strict).alias("metric"),
        unit("_field", strict).alias("unit"),
    )


def with_field_classes(silver: DataFrame, classes: DataFrame) -> DataFrame:
    """Silver rows with the class columns of their field, joined from ``classes``.

    The join is null-safe, so a row without a field name gets the classes of
    NULL, as the per-row classifiers give it.  ``classes`` is broadcast: it has
    one row per column name of the benefit files' headers, whatever their rows.
    """
    side = F.broadcast(classes)
    return silver.join(side, silver["col_name"].eqNullSafe(side["_field"]), "left").drop("_field")


def _class(silver: DataFrame, name: str, fn):
    """The field-class column: carried by the rows when present, else derived from col_name."""
    return F.col(name) if name in silver.columns else fn("col_name")


def plan_costsharing(silver: DataFrame) -> DataFrame:
    """Every silver row with coverage type, metric and unit of its field."""
    return silver.select(
        *split_bid_id("bid_id"),
        F.col("source_table").alias("service_category"),
        "col_name",
        _class(silver, "coverage_type", coverage_type).alias("coverage_type"),
        _class(silver, "metric", metric).alias("metric"),
        _class(silver, "unit", unit).alias("unit"),
        "raw_value",
    )


def plan_limits(silver: DataFrame) -> DataFrame:
    """Silver rows whose field is a limit, as frequency limits."""
    return silver.filter(_class(silver, "coverage_type", coverage_type) == "limit").select(
        *split_bid_id("bid_id"),
        F.col("source_table").alias("service_category"),
        "col_name",
        F.lit("frequency").alias("limit_type"),
        "raw_value",
    )


GOLD_BUILDERS = {
    "plan_master": plan_master,
    "plan_services_long": plan_services_long,
    "plan_costsharing": plan_costsharing,
    "plan_limits": plan_limits,
}

# The column that names a gold row's source silver table.
GOLD_SOURCE_COLUMN = {
    "plan_master": "source_table",
    "plan_services_long": "source_table",
    "plan_costsharing": "service_category",
    "plan_limits": "service_category",
}


def plan_master_wide(master: DataFrame, fields) -> DataFrame:
    """One row per plan (id quadruple, NULLs together), one column per section A field.

    Each cell is the greatest raw_value of that plan and field.  ``fields`` is
    the known list of section A value columns, so the pivot needs no extra
    pass to discover them.
    """
    return (
        master.groupBy(*ID_COLUMNS)
        .pivot("col_name", list(fields))
        .agg(F.max("raw_value"))
    )


def plan_documents(silver: DataFrame, prefix: str = "bendict_", placeholder: str = "novalue") -> DataFrame:
    """One document per plan id as stored: its parts, and all its facts with their meanings in a sorted list.

    A fact is a distinct (source_table, col_name, raw_value, meaning); a value
    with several meanings has one for each.  A plan without values has an empty
    list.  Each task reduces its rows to distinct facts before they are sent.
    """
    fact = F.struct(
        "source_table", "col_name", "raw_value", F.nullif(f"{prefix}value_decoded", F.lit(placeholder)).alias("meaning")
    )
    plans = silver.filter(F.col("bid_id").isNotNull()).groupBy("bid_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("raw_value") != placeholder, fact))).alias("facts")
    )
    return plans.select("bid_id", *split_bid_id("bid_id"), "facts").select("full_bid_id", *ID_COLUMNS[:3], "facts")


def busiest_contract(costsharing: DataFrame) -> DataFrame:
    """One row: the contract_id with the most cost-sharing rows (ties: smallest id).

    A partial count per contract runs before the shuffle, then only one row per
    contract reaches the final ordering.
    """
    return (
        costsharing.groupBy("contract_id").count()
        .orderBy(F.desc("count"), F.asc_nulls_last("contract_id"))
        .limit(1)
        .select("contract_id")
    )


def narrative_services(costsharing: DataFrame, placeholder: str = "novalue") -> DataFrame:
    """Free-text rows: coverage other, metric value, a real value that is not an amount."""
    return costsharing.filter(
        (F.col("coverage_type") == "other")
        & (F.col("metric") == "value")
        & (F.col("raw_value") != placeholder)
        & amount("raw_value").isNull()
    ).select(*NARRATIVE_COLUMNS)


def narrative_with_question(silver: DataFrame, placeholder: str = "novalue") -> DataFrame:
    """Narrative rows straight from silver, keeping each row's question.

    Equivalent to joining :func:`narrative_services` back to silver on (table,
    bid_id, col_name, raw_value), but without the join: the narrative test
    depends only on the row's own field name and value.
    """
    return silver.filter(
        (coverage_type("col_name") == "other")
        & (metric("col_name") == "value")
        & (F.col("raw_value") != placeholder)
        & amount("raw_value").isNull()
    ).select(
        *split_bid_id("bid_id"),
        F.col("source_table").alias("service_category"),
        "col_name",
        "raw_value",
        "bendict_json_question",
    )


def embedding_text(narrative: DataFrame, placeholder: str = "novalue") -> DataFrame:
    """Retrieval text per narrative row: question, readable field name and value.

    The question is left out when it is the placeholder (or NULL).
    """
    q = F.when(F.col("bendict_json_question") != placeholder, F.col("bendict_json_question"))
    text = F.concat_ws(" ", q, clean_col_name("col_name"), F.col("raw_value"))
    return narrative.select(*ID_COLUMNS, "service_category", "col_name", text.alias("text"))


def keyword_search(narrative: DataFrame, term: str) -> DataFrame:
    """Narrative rows whose value contains ``term`` after lower-casing both."""
    if not term:
        raise ValueError("search term must be non-empty")
    return narrative.filter(F.lower(F.col("raw_value")).contains(F.lower(F.lit(term))))
