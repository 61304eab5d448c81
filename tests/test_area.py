"""Service-area operators against brute-force statements, with a hot county."""

import random
from planlake.operators.merge import replace_by_key


def test_replace_by_key(spark):
    base = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), (None, 4)], "bid_id string, v int")
    update = spark.createDataFrame([("A", 9), (None, 8), ("C", 7)], "bid_id string, v int")
    got = sorted(replace_by_key(base, update).collect(), key=lambda r: r.v)
    assert [(r.bid_id, r.v) for r in got] == [("B", 3), (None, 4), ("C", 7), (None, 8), ("A", 9)]
