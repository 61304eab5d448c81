"""Pipeline runs over a folder of landed tables, reporting what they wrote.

Each run works in a fresh lake under the session's shared folder
(``spark.checkpoint.dir``), reads the folder's tables as its bronze input,
writes its layers there and returns a DataFrame over what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planlake.config import GOLD_SECTIONS, LANDING_TABLES
from planlake.plans import gold
from planlake.plans import pipeline as p
from planlake.plans.lake import Lake, new_lake
from planlake.sources.tables import benefit_tables, dictionary_table, landing_tables, read_table_with_positions


def enriched_lake(spark: SparkSession, folder: str, **options) -> Lake:
    """A lake holding the enriched tables of the folder's benefit files (``options``: Config fields)."""
    lake = new_lake(spark, **options)
    p.enrich_bronze(lake, dictionary_table(spark, folder), tables=benefit_tables(spark, folder))
    return lake


def silver_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Write one enriched table per benefit file (and its load-log row); return their rows."""
    return p.enriched_union(enriched_lake(spark, folder))


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich, publish the four gold tables, and report rows per gold table and source."""
    lake = enriched_lake(spark, folder)
    p.build_gold(lake)
    return p.gold_counts(lake)


def bronze_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze checks of the nine landed tables, logged; this run's check rows."""
    return p.validate_bronze(new_lake(spark), tables=landing_tables(spark, folder))


def silver_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich, then run and log the silver checks; this run's check rows."""
    lake = enriched_lake(spark, folder)
    return p.validate_silver(lake, bronze=benefit_tables(spark, folder))


def gold_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich and publish gold, then run and log the gold checks; this run's check rows."""
    lake = enriched_lake(spark, folder)
    p.build_gold(lake)
    return p.validate_gold(lake)


def silver_enrich_without_placeholder(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched tables with absent values left NULL; return their rows."""
    return p.enriched_union(enriched_lake(spark, folder, use_placeholder=False))


def _published(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    lake = new_lake(spark)
    p.build_gold(lake, rows={name: rows})
    return lake.table("gold", name).drop("last_updated")


def gold_plan_master(spark: SparkSession, folder: str) -> DataFrame:
    """Publish section A's rows as plan_master (with its run time), return its rows."""
    return _published(spark, "plan_master", gold.plan_master_rows(spark, folder))


def gold_plan_services_long(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every benefit file's rows as plan_services_long, return its rows."""
    return _published(spark, "plan_services_long", gold.services_rows(spark, folder))


def gold_plan_costsharing(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every benefit file's rows as plan_costsharing, return its rows."""
    return _published(spark, "plan_costsharing", gold.costsharing_rows(spark, folder))


def gold_plan_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the benefit files' limit fields as plan_limits, return its rows; other fields aren't read."""
    return _published(spark, "plan_limits", gold.limit_rows(spark, folder))


def gold_build_by_section(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each gold table from the benefit files meant for it, field names classed strictly; rows per class."""
    lake = enriched_lake(spark, folder)
    p.build_gold(lake, sections=GOLD_SECTIONS, strict=True)
    return p.gold_class_counts(lake, strict=True)


def silver_enrich_same_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write one enriched table per benefit file, decoded by its own dictionary entries; return their rows."""
    return p.enriched_union(enriched_lake(spark, folder, own_file=True))


def bid_id_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the nine landed tables to bronze with malformed-id rows split into a quarantine table.

    Valid rows go to each bronze table; quarantined rows, with their line
    position, reason and recoverable id, go to audit.bid_id_quarantine,
    which is returned.
    """
    lake = new_lake(spark)
    positioned = {t: read_table_with_positions(spark, folder, t) for t in LANDING_TABLES}
    p.load_with_quarantine(lake, landing_tables(spark, folder), positioned)
    return lake.table("audit", p.QUARANTINE_TABLE)
