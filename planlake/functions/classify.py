"""Field-name classifiers: coverage type, metric and unit of a benefit column.

These replace a row-at-a-time Python classifier with native CASE chains, so
the classification runs inside generated code and can be filtered on without
a second Python evaluation.  First matching rule wins in every chain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from planlake.functions.common import as_col

# Coverage type by substring of the lower-cased name, in precedence order.
COVERAGE_RULES = (
    (("copay",), "copay"),
    (("coins",), "coinsurance"),
    (("ded",), "deductible"),
    (("maxplan", "maxenr"), "max_plan"),
    (("limit",), "limit"),
)
COVERAGE_DEFAULT = "other"

# Metric and unit by LIKE pattern on the name as written (case-sensitive), in
# precedence order.  '_' is LIKE's one-character wildcard, so '%_min%' means
# 'min' at the second position or later.
METRIC_RULES = (("%_min%", "min"), ("%_max%", "max"), ("%_yn", "yn"))
METRIC_DEFAULT = "value"
UNIT_RULES = (
    ("%_amt", "amount"),
    ("%_pct", "percent"),
    ("%_per_d", "per_day"),
    ("%_per", "per"),
    ("%_yn", "flag"),
)
UNIT_DEFAULT = "other"


def _chain(conditions, default: str) -> Column:
    out = None
    for cond, label in conditions:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def coverage_type(c="col_name", strict: bool = False) -> Column:
    """copay / coinsurance / deductible / max_plan / limit / other from the name, any case.

    Some words hold 'ded' by chance ('excluded', 'needed'); ``strict`` takes it
    only as a word of its own between underscores.
    """
    lowered = F.lower(as_col(c))
    conds = []
    for words, label in COVERAGE_RULES:
        cond = None
        for w in words:
            hit = lowered.rlike("(^|_)ded(_|$)") if strict and w == "ded" else lowered.contains(w)
            cond = hit if cond is None else (cond | hit)
        conds.append((cond, label))
    return _chain(conds, COVERAGE_DEFAULT)


def _like(c: Column, pattern: str, strict: bool) -> Column:
    return c.like(pattern.replace("_", r"\_") if strict else pattern)


def metric(c="col_name", strict: bool = False) -> Column:
    """min / max / yn / value from the name as written; ``strict`` takes '_' in the patterns as an underscore."""
    c = as_col(c)
    return _chain([(_like(c, p, strict), label) for p, label in METRIC_RULES], METRIC_DEFAULT)


def unit(c="col_name", strict: bool = False) -> Column:
    """amount / percent / per_day / per / flag / other from the name as written; ``strict`` as for :func:`metric`."""
    c = as_col(c)
    return _chain([(_like(c, p, strict), label) for p, label in UNIT_RULES], UNIT_DEFAULT)


def coverage_type_py(name: str) -> str:
    """Plain-Python statement of :func:`coverage_type`, for equivalence checks."""
    lowered = name.lower()
    for words, label in COVERAGE_RULES:
        if any(w in lowered for w in words):
            return label
    return COVERAGE_DEFAULT


def value_kind(c="col_name") -> Column:
    """Format a typed field's name promises: amount, percent, flag, date; NULL otherwise."""
    lowered = F.lower(as_col(c))
    return (
        F.when(lowered.endswith("_amt"), F.lit("amount"))
        .when(lowered.endswith("_pct"), F.lit("percent"))
        .when(lowered.endswith("_yn"), F.lit("flag"))
        .when(lowered.endswith("_dt"), F.lit("date"))
    )


def _like_py(name: str, pattern: str) -> bool:
    """LIKE for the patterns above: '%' any run, '_' exactly one character."""
    import re

    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern)
    return re.fullmatch(rx, name, flags=re.DOTALL) is not None


def metric_py(name: str) -> str:
    """Plain-Python statement of :func:`metric`."""
    for p, label in METRIC_RULES:
        if _like_py(name, p):
            return label
    return METRIC_DEFAULT


def unit_py(name: str) -> str:
    """Plain-Python statement of :func:`unit`."""
    for p, label in UNIT_RULES:
        if _like_py(name, p):
            return label
    return UNIT_DEFAULT


def value_kind_py(name: str) -> str | None:
    """Plain-Python statement of :func:`value_kind`."""
    lowered = name.lower()
    for suffix, kind in (("_amt", "amount"), ("_pct", "percent"), ("_yn", "flag"), ("_dt", "date")):
        if lowered.endswith(suffix):
            return kind
    return None
