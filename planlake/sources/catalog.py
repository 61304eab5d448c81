"""Which tables each stage takes, decided from table names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlake.functions.common import as_col

ENRICHED_SUFFIX = "_enriched"


def is_silver_candidate(c) -> Column:
    """Bronze tables the silver stage enriches: 'pbp_*' names without 'plan_area', any case."""
    lowered = F.lower(as_col(c))
    return lowered.startswith("pbp_") & ~lowered.contains("plan_area")


def is_enriched(c) -> Column:
    """Silver tables the gold stage and silver checks read: names ending '_enriched'."""
    return as_col(c).endswith(ENRICHED_SUFFIX)


def classify_names(names: DataFrame, col: str = "table_name") -> DataFrame:
    """Each table name with its two stage flags."""
    return names.select(
        F.col(col).alias("table_name"),
        is_silver_candidate(col).alias("is_silver_candidate"),
        is_enriched(col).alias("is_enriched"),
    )


def silver_candidates(names) -> list[str]:
    """Python form of :func:`is_silver_candidate` for a listed set of names."""
    return [n for n in names if n.lower().startswith("pbp_") and "plan_area" not in n.lower()]


def enriched_tables(names) -> list[str]:
    """Python form of :func:`is_enriched`."""
    return [n for n in names if n.endswith(ENRICHED_SUFFIX)]


def bronze_name_of(enriched: str) -> str:
    """The bronze table an enriched table came from (the suffix only is removed)."""
    return enriched[: -len(ENRICHED_SUFFIX)] if enriched.endswith(ENRICHED_SUFFIX) else enriched
