"""Reports over two plan years: changed benefits, renewed plans and their costs, replacements of ended plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planlake.config import RENEWED_TABLES, SECTION_A
from planlake.operators import years as y
from planlake.sources.tables import area_table, next_year_tables, read_table, read_tables

COST_TABLE = "pbp_section_d"


def year_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per plan and field: values that next year's benefit files add, remove or change."""
    return y.value_changes(read_tables(spark, folder, RENEWED_TABLES), next_year_tables(spark, folder))


def renewal_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Per plan: renewed, ended or new next year, members, and how its costs move."""
    new = next_year_tables(spark, folder)
    plans = y.renewals(read_table(spark, folder, SECTION_A), read_table(spark, folder, COST_TABLE), new[SECTION_A], new[COST_TABLE])
    return plans.selectExpr(
        "plan_id", "status", "premium", "next_premium", "CAST(next_premium - premium AS DECIMAL(18, 2)) AS premium_change",
        "deductible", "next_deductible", "moop", "next_moop", "members",
    )


def ended_plan_replacements(spark: SparkSession, folder: str) -> DataFrame:
    """Per ended plan and county: the cheapest renewed plan that its members can move to."""
    new = next_year_tables(spark, folder)
    plans = y.renewals(read_table(spark, folder, SECTION_A), None, new[SECTION_A], new[COST_TABLE])
    return y.replacements(plans, area_table(spark, folder))
