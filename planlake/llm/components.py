"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of edges (a, b): root is the smallest node reachable from it.

    Large-star and small-star steps alternate until the stars stop changing,
    after about log(nodes) rounds.  Each round is written to the session's
    checkpoint folder, so a lost executor costs one round at most.  The ids are
    of any one orderable type; loops, repeated edges and nulls are harmless.
    """
    stars = edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars, state = stars.distinct().checkpoint(), None
    while True:
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        large = both.filter("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct()

        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        stars = small.filter("node != root").distinct().checkpoint()

        before, state = state, stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return stars.union(stars.select("root", "root").distinct())
