"""Silver rows of many benefit tables at once, pruned to the fields a result needs.

Classification of a field (coverage type, metric, unit, format kind) depends
on its name only, and names come from the table header.  A result that keeps
only some kinds of fields therefore chooses those columns before the unpivot,
so the scan reads only them and the reshape never builds rows it would drop
(a filter on ``col_name`` above the reshape is not pushed through it).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlake.functions.classify import coverage_type_py, metric_py, unit_py
from planlake.operators.enrich import Lookups, enrich_long
from planlake.operators.unpivot import union_all, unpivot_long, value_columns

ENRICHED_SUFFIX = "_enriched"


def file_tag(table: str) -> str:
    """The landing file name silver rows of a table carry: '<table>.txt', lower-case."""
    return f"{table.lower()}.txt"


def enriched_name(table: str) -> str:
    return f"{table}{ENRICHED_SUFFIX}"


def field_classes(c: str) -> list[tuple[str, str]]:
    """Coverage type, metric and unit of a field, from its name."""
    return [("coverage_type", coverage_type_py(c)), ("metric", metric_py(c)), ("unit", unit_py(c))]


def long_rows(
    tables: dict[str, DataFrame],
    keep: Callable[[str], bool] | None = None,
    with_source: bool = False,
    classify: bool = False,
) -> DataFrame | None:
    """Unpivoted rows of every table (optionally only fields whose name passes ``keep``).

    With ``with_source`` each row carries ``source_table`` = '<table>_enriched';
    with ``classify`` it carries its field's coverage_type, metric and unit,
    written as literals per field inside the reshape.  None when no table has
    a kept field.
    """
    parts = []
    for name, df in tables.items():
        cols = value_columns(df)
        if keep is not None:
            cols = [c for c in cols if keep(c)]
        if not cols:
            continue
        long = unpivot_long(df, file_tag(name), only=cols, tags=field_classes if classify else None)
        if with_source:
            long = long.withColumn("source_table", F.lit(enriched_name(name)))
        parts.append(long)
    return union_all(parts) if parts else None


def silver_rows(
    tables: dict[str, DataFrame],
    lk: Lookups,
    keep: Callable[[str], bool] | None = None,
    use_placeholder: bool = True,
    prefix: str = "bendict_",
    placeholder: str = "novalue",
    classify: bool = False,
) -> DataFrame | None:
    """Enriched rows of every table with ``source_table``, as the silver tables hold them.

    The tables' long rows are unioned first and joined once to each of the
    two broadcast dictionary lookups, so the plan has one join pair however
    many tables there are, and no shuffle.
    """
    long = long_rows(tables, keep, with_source=True, classify=classify)
    if long is None:
        return None
    return enrich_long(long, lk, prefix, use_placeholder, placeholder)


def field_names(tables: dict[str, DataFrame], keep: Callable[[str], bool] | None = None) -> list[tuple[str, str]]:
    """(table, value column) pairs from the table headers, in header order."""
    out = []
    for name, df in tables.items():
        for c in value_columns(df):
            if keep is None or keep(c):
                out.append((name, c))
    return out
