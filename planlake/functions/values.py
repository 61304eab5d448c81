"""Column functions over benefit cell text: canonical codes, placeholders, amounts, dates.

All are built from Spark's own expressions, so they stay inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from planlake.functions.common import as_col

# Money or percent text after trimming: optional '$', digits (optionally with ','
# between groups of three), optional '.' and one or two decimals, optional '%'.
AMOUNT_PATTERN = r"^\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?%?$"

# Date text after trimming: ISO day, ISO day at midnight, or US month/day/year.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

# Leading '<pbp>_<section>_' of a benefit column name, removed for readable text.
SECTION_PREFIX_PATTERN = r"^pbp_[a-z0-9]+_"


def canon(c) -> Column:
    """Canonical code text: spaces trimmed, upper-cased, a lone digit padded to two.

    ``' 1 '`` -> ``'01'``, ``'y'`` -> ``'Y'``, ``'10'`` stays, tabs are kept (trim
    removes spaces only), NULL stays NULL.  Idempotent.
    """
    t = F.upper(F.trim(as_col(c).cast("string")))
    lone_digit = (F.length(t) == 1) & (t >= F.lit("0")) & (t <= F.lit("9"))
    return F.when(lone_digit, F.lpad(t, 2, "0")).otherwise(t)


def fill_placeholder(c, placeholder: str = "novalue", enabled: bool = True) -> Column:
    """NULL -> placeholder text when ``enabled``; the column unchanged otherwise."""
    c = as_col(c)
    return F.coalesce(c, F.lit(placeholder)) if enabled else c


def amount(c) -> Column:
    """Number in money/percent text as decimal(18,2); NULL when the text is not one.

    ``'$1,250'`` -> 1250.00, ``'20%'`` -> 20.00, ``' 50 '`` -> 50.00, ``'N/A'``,
    ``'1,25'``, ``'novalue'`` and NULL -> NULL.
    """
    t = F.trim(as_col(c))
    digits = F.regexp_replace(t, r"[$,%]", "")
    return F.when(t.rlike(AMOUNT_PATTERN), digits.try_cast("decimal(18,2)"))


def parse_date(c) -> Column:
    """Calendar date in 'YYYY-MM-DD', 'YYYY-MM-DD 00:00:00' or 'MM/DD/YYYY'; else NULL.

    Impossible dates such as 2025-02-30 give NULL.
    """
    t = F.trim(as_col(c))
    iso = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    us = F.try_to_date(t, "MM/dd/yyyy")
    return F.when(t.rlike(ISO_DATE_PATTERN), iso).when(t.rlike(US_DATE_PATTERN), us)


def whole_number(c) -> Column:
    """bigint of text that is only digits after trimming spaces; NULL otherwise."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def clean_col_name(c) -> Column:
    """Readable field name: lower-cased, section prefix dropped, '_' as spaces.

    ``'pbp_b10b_limit_trips_num'`` -> ``'limit trips num'``.
    """
    lowered = F.regexp_replace(F.lower(as_col(c)), SECTION_PREFIX_PATTERN, "")
    return F.translate(lowered, "_", " ")


def is_flag_yes(c) -> Column:
    """True for flag text meaning yes: '1', '01' or 'Y' after trimming, any case."""
    return F.upper(F.trim(as_col(c))).isin("1", "01", "Y")


def contract_text(c) -> Column:
    """Text before the first '_' of an id (the whole text when it has none)."""
    return F.substring_index(as_col(c), "_", 1)
