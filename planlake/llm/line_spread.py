"""Removal of boilerplate lines: lines that stand on many distinct sites.

A HyperLogLog sketch of the sites is built per line hash and merged by Spark's
own partial aggregation, so a line on a third of all documents costs one sketch
per task.  Copies of a text count as one text on one site, so that copying a
document does not make its lines boilerplate.  Where the estimate lies too near the limit to be sure, the distinct
sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlake.llm.words import free_name

#: A line on so many distinct sites is boilerplate.
MIN_SITES = 10
#: log2 of the sketch's buckets; the relative standard error is about 1.04 / sqrt(2 ** LOG_BUCKETS).
LOG_BUCKETS = 10


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _site_lines(docs: DataFrame, site: str) -> DataFrame:
    """(site, line) of the lines of every distinct text that have something on them.

    A text on several sites counts for one of them, drawn by hash.  A missing
    site counts as one site.
    """
    filled = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    texts = docs.select(
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.transform(filled, _line_key).alias("lines")
    )
    texts = texts.filter(F.size("lines") > 0).withColumn("text", F.xxhash64("lines"))
    drawn = F.min(F.struct(F.xxhash64("site", "text"), "site"))["site"]
    once = texts.groupBy("text").agg(drawn.alias("site"), F.first("lines").alias("lines"))
    return once.select("site", F.explode("lines").alias("line"))


def widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """The hashes (line) of all lines that distinct texts have on at least min_sites distinct sites."""
    lines = _site_lines(docs, site)
    margin = 4 * 1.04 / 2 ** (LOG_BUCKETS / 2)
    spread = lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("site", LOG_BUCKETS).alias("sites")
    )
    # A line that occurs less often than min_sites cannot reach that many sites.
    spread = spread.filter(F.col("n") >= min_sites).select("line", F.hll_sketch_estimate("sites").alias("sites"))
    sure = spread.filter(F.col("sites") > min_sites * (1 + margin)).select("line")
    near = spread.filter(F.col("sites").between(min_sites * (1 - margin) - 1, min_sites * (1 + margin)))
    exact = lines.join(near.select("line"), "line", "left_semi").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    return sure.union(exact.filter(F.col("n") >= min_sites).select("line"))


def remove_boilerplate(
    docs: DataFrame, key: str = "doc_id", site: str = "source", min_sites: int = MIN_SITES, removed: str = "lines_removed"
) -> DataFrame:
    """docs with boilerplate lines taken out of text, and their number in a column named removed.

    docs needs key, text and site; other columns pass through, except one named
    as removed, which is replaced.  A null text, a row without key, and a text
    that has no other lines stay as they are, with 0 lines removed.  Repeated
    rows are treated alike; blank lines are never boilerplate.
    """
    wide = widespread_lines(docs, site, min_sites)
    own = docs.select(F.col(key).alias("k"), F.explode(F.split("text", "\n")).alias("line"))
    own = own.filter(F.trim("line") != "").select("k", _line_key(F.col("line")).alias("line")).distinct()
    found = own.join(wide, "line", "left_semi").groupBy("k").agg(F.collect_list("line").alias("found"))

    k, lines, kept = (free_name(docs, name) for name in ("boilerplate_of", "boilerplate", "kept_lines"))
    out = docs.join(found.select(F.col("k").alias(k), F.col("found").alias(lines)), F.col(key) == F.col(k), "left")
    rest = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(F.col(lines), _line_key(line)))
    out = out.withColumn(kept, F.when(F.col(lines).isNotNull(), rest))
    short = F.array_join(F.col(kept), "\n")
    take = F.exists(kept, lambda line: F.trim(line) != "")
    n = F.size(F.split("text", "\n")) - F.size(kept)
    return out.withColumns(
        {removed: F.when(take, n).otherwise(0), "text": F.when(take, short).otherwise(F.col("text"))}
    ).drop(k, lines, kept)
