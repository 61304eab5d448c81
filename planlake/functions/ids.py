"""Plan identifier functions: split, validate and normalise ``bid_id``.

A bid_id is ``<contract>_<plan>_<segment>``, e.g. ``H1234_017_0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlake.functions.common import as_col

# A well-formed id: contract letter H, R or E plus four digits, three-digit plan,
# one- to three-digit segment, nothing else.
VALID_BID_PATTERN = r"^[HRE][0-9]{4}_[0-9]{3}_[0-9]{1,3}$"

ID_COLUMNS = ("contract_id", "plan_number", "segment_id", "full_bid_id")


def bid_part(c, i: int) -> Column:
    """Part ``i`` (0-based) of the id split at '_'; NULL when absent (never an error).

    The parts are cut out of the text, which takes less time per row than an array of them.
    """
    c = as_col(c)
    part = F.substring_index(F.substring_index(c, "_", i + 1), "_", -1)
    return F.when(F.substring_index(c, "_", i) != c, part) if i else part


def split_bid_id(c="bid_id") -> list[Column]:
    """contract_id, plan_number, segment_id, full_bid_id columns from a bid_id.

    Text is kept as stored; parts beyond the third are ignored.
    """
    c = as_col(c)
    return [
        bid_part(c, 0).alias("contract_id"),
        bid_part(c, 1).alias("plan_number"),
        bid_part(c, 2).alias("segment_id"),
        c.alias("full_bid_id"),
    ]


def with_ids(df: DataFrame, c="bid_id") -> DataFrame:
    """``df`` with the four id columns added in front."""
    return df.select(*split_bid_id(c), "*")


def is_valid_bid_id(c) -> Column:
    """True when the id is well formed exactly as stored; NULL for a NULL id."""
    return as_col(c).rlike(VALID_BID_PATTERN)


def normalise_bid_id(c) -> Column:
    """Trimmed, upper-cased id when that is well formed; NULL otherwise."""
    n = F.upper(F.trim(as_col(c)))
    return F.when(n.rlike(VALID_BID_PATTERN), n)


def plan_key(c) -> Column:
    """The id without surrounding spaces, upper-cased: equal for every way a plan's id is written."""
    return F.upper(F.trim(as_col(c)))


def contract_of(c) -> Column:
    """Text before the first '_' (the whole id when it has none)."""
    return F.substring_index(as_col(c), "_", 1)
