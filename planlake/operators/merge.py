"""Keyed replacement of rows: a resubmitted file replaces every plan it carries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_by_key(base: DataFrame, update: DataFrame, key: str = "bid_id") -> DataFrame:
    """Base rows whose key the update does not carry, plus every update row.

    Keys compare as stored; a NULL key never matches, so NULL-key base rows
    stay (and need no shuffle) and NULL-key update rows are added.  The
    update's distinct keys are the anti-join's right side (shuffled, not
    broadcast: a resubmission can be as large as the base).
    """
    keys = update.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    keyed = base.filter(F.col(key).isNotNull())
    kept = keyed.join(keys, keyed[key] == keys["_k"], "left_anti").unionByName(base.filter(F.col(key).isNull()))
    return kept.unionByName(update, allowMissingColumns=True)

