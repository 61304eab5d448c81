"""Plan-id integrity across the benefit files: orphans, gaps, presence, quarantine, resubmissions.

Ids are compared as stored.  The cross-file reports tag each distinct
(file, id) pair and meet them in one aggregate keyed by id, so the files are
shuffled once together instead of once per pairwise join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.config import BENEFIT_TABLES, SECTION_A
from planlake.functions.ids import VALID_BID_PATTERN, normalise_bid_id
from planlake.operators.unpivot import id_column, union_all
from planlake.sources.tables import benefit_tables

# Presence flag of each service file, in output order.
PRESENCE_COLUMNS = {
    "pbp_section_d": "has_costs",
    "pbp_b1a_inpat_hosp": "has_inpatient",
    "pbp_b4_emerg_urgent": "has_emergency",
    "pbp_b7_health_prof": "has_professional",
    "pbp_b10_amb_trans": "has_ambulance",
    "pbp_b13_other_services": "has_other_services",
    "pbp_b16_dental": "has_dental",
}
SERVICE_TABLES = tuple(t for t in BENEFIT_TABLES if t != SECTION_A)


def _ids(df: DataFrame) -> F.Column:
    return F.col(f"`{id_column(df)}`").cast("string")


def tagged_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct (bid_id, table_name) over the files, NULL ids left out."""
    parts = [df.select(_ids(df).alias("bid_id"), F.lit(name).alias("table_name")) for name, df in tables.items()]
    return union_all(parts).filter(F.col("bid_id").isNotNull()).distinct()


def presence(spark: SparkSession, folder: str) -> DataFrame:
    """Per section A plan: which service files carry it, and how many."""
    tagged = tagged_ids(benefit_tables(spark, folder))
    flags = tagged.groupBy("bid_id").agg(
        F.max(F.col("table_name") == SECTION_A).alias("_in_a"),
        *[F.max(F.col("table_name") == t).alias(c) for t, c in PRESENCE_COLUMNS.items()],
    )
    files = sum(F.col(c).cast("int") for c in PRESENCE_COLUMNS.values())
    return flags.filter("_in_a").select("bid_id", *PRESENCE_COLUMNS.values(), files.cast("int").alias("files"))


def missing_services(spark: SparkSession, folder: str) -> DataFrame:
    """(bid_id, table_name) for each section A plan and service file that lacks it."""
    p = presence(spark, folder)
    missing = F.filter(
        F.array(*[F.when(~F.col(c), F.lit(t)) for t, c in PRESENCE_COLUMNS.items()]), lambda x: x.isNotNull()
    )
    return p.select("bid_id", F.explode(missing).alias("table_name"))


def orphan_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of service files with no header in section A, with their row counts."""
    tables = benefit_tables(spark, folder)
    counts = union_all(
        [tables[t].select(_ids(tables[t]).alias("bid_id"), F.lit(t).alias("table_name")) for t in SERVICE_TABLES]
    ).filter(F.col("bid_id").isNotNull()).groupBy("table_name", "bid_id").agg(F.count(F.lit(1)).alias("row_count"))
    headers = tables[SECTION_A].select(_ids(tables[SECTION_A]).alias("bid_id")).filter(F.col("bid_id").isNotNull()).distinct()
    return counts.join(headers, "bid_id", "left_anti").select("table_name", "bid_id", "row_count")


def is_quarantined(df: DataFrame) -> F.Column:
    """True for rows whose bid_id is NULL or not well formed as stored."""
    return ~F.coalesce(_ids(df).rlike(VALID_BID_PATTERN), F.lit(False))


def quarantine_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows of one positioned table whose bid_id is not well formed as stored."""
    bid = _ids(df)
    normalised = normalise_bid_id(bid)
    reason = F.when(bid.isNull(), F.lit("null")).when(normalised.isNotNull(), F.lit("format")).otherwise(F.lit("incomplete"))
    return df.filter(is_quarantined(df)).select(
        F.lit(table).alias("table_name"), "line_no", bid.alias("bid_id"), normalised.alias("normalised"), reason.alias("reason")
    )


def _row_digest(df: DataFrame) -> F.Column:
    """A digest of a whole row; equal for equal rows only, with NULL equal to NULL."""
    cells = [F.col(f"`{c}`").cast("string") for c in df.columns]
    # Each cell follows its length, so that no other cells read the same.
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in cells]), 256)


def resubmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with two or more rows in a benefit file, and whether those rows differ.

    Rows are first reduced to distinct (id, digest of the row) — a shuffle
    keyed by both, so one id with very many rows is spread out and no text is
    exchanged — then counted per id after a partial aggregate.
    """
    parts = []
    for name, df in benefit_tables(spark, folder).items():
        bid = _ids(df)
        per_row = (
            df.filter(bid.isNotNull())
            .groupBy(bid.alias("bid_id"), _row_digest(df).alias("_row"))
            .agg(F.count(F.lit(1)).alias("_k"))
        )
        parts.append(
            per_row.groupBy("bid_id")
            .agg(F.sum("_k").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("row_count") >= 2)
            .select(F.lit(name).alias("table_name"), "bid_id", "row_count", "distinct_rows",
                    (F.col("distinct_rows") > 1).alias("conflicting"))
        )
    return union_all(parts)
