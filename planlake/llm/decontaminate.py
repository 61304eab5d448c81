"""Find benchmark passages in training documents by winnowing.

Of every WINDOW consecutive words, the smallest hash of GRAM words is a
fingerprint.  Two texts that share WINDOW words therefore share a fingerprint,
so joining the fingerprints of documents and benchmark items misses no shared
window.  Documents with a common fingerprint are then compared window by
window, which extends the hits to all their words.  Everything runs as Spark's
own expressions.

Texts are compared as words of letters, digits and non-ASCII characters, with
A-Z taken as a-z.  explode_outer is used throughout: the filter Spark derives
from explode would repeat the nested array expressions for every element.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlake.llm.words import free_name

WINDOW = 10
GRAM = 5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    lower = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def _grams(df: DataFrame, size: int, into: str) -> DataFrame:
    """A hash per run of size words of column words; the last size - 1 are null."""
    hashed = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))

    def gram(first: Column, i: Column) -> Column:
        rest = [F.get("hashes", i + j) for j in range(1, size)]
        return F.when(i + size <= F.size("hashes"), F.xxhash64(first, *rest))

    return hashed.withColumn(into, F.transform("hashes", gram)).drop("hashes")


def _fingerprints(df: DataFrame) -> DataFrame:
    """df with an array column of the distinct smallest hashes per window."""
    width = WINDOW - GRAM + 1
    least = F.transform("grams", lambda g, i: F.least(g, *[F.get("grams", i + j) for j in range(1, width)]))
    return _grams(df, GRAM, "grams").withColumn("prints", F.array_distinct(least)).drop("grams")


def _text_key(text: str) -> list[Column]:
    """128 bits that stand for a text: equal texts are compared once, and ids may be null or repeated."""
    return [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), F.col(text)).alias("k2")]


def shared_windows(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """(k1, k2, at, length, item): each window of an item that occurs in a text, by the key of the text.

    A window is WINDOW words; an item of fewer words is one window of its own length.
    """
    asked = items.select(F.col(item).alias("item"), _words("text").alias("words")).filter(F.size("words") > 0)
    texts = docs.select(*_text_key(text), text).withColumn("words", _words(text)).drop(text)

    long_items = asked.filter(F.size("words") >= WINDOW)
    prints = _fingerprints(long_items).select(F.explode_outer("prints").alias("print")).distinct()
    found = _fingerprints(texts).select("k1", "k2", F.explode_outer("prints").alias("print"))
    keys = found.join(prints.filter("print is not null"), "print", "left_semi").select("k1", "k2").distinct()
    candidates = docs.select(*_text_key(text), text).join(keys, ["k1", "k2"], "left_semi")
    candidates = candidates.dropDuplicates(["k1", "k2"]).select("k1", "k2", _words(text).alias("words"))

    hits = [_equal_windows(candidates, long_items, WINDOW)]
    # Items too short for a fingerprint are looked up directly; there are fewer than WINDOW lengths.
    short = asked.filter(F.size("words") < WINDOW)
    for (length,) in short.select(F.size("words")).distinct().collect():
        hits.append(_equal_windows(texts, short.filter(F.size("words") == length), length).distinct())
    return reduce(DataFrame.union, hits)


def _equal_windows(texts: DataFrame, items: DataFrame, length: int) -> DataFrame:
    own = _grams(texts, length, "grams").select("k1", "k2", F.posexplode_outer("grams").alias("at", "gram"))
    asked = _grams(items, length, "grams").select("item", F.explode_outer("grams").alias("gram")).distinct()
    hits = own.join(asked.filter("gram is not null"), "gram")
    return hits.select("k1", "k2", "at", F.lit(length).alias("length"), "item")


def contamination(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", result: str = "leak") -> DataFrame:
    """docs without text, with a struct: n_words, n_hit, items (sorted ids as strings) and hits (at, length).

    docs needs text and items needs item and text; further columns of docs pass
    through, except one named as result, which is replaced.  A null text has no
    words.  An item without words occurs nowhere; items with a null id count as
    hits but are not listed.  Repeated rows get equal results.  An empty table
    on either side gives no hits.
    """
    windows = shared_windows(docs, items, text, item)
    found = windows.groupBy("k1", "k2").agg(
        F.array_sort(F.collect_set(F.struct("at", "length"))).alias("hits"),
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"),
    )
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["length"] - 1)))
    k1, k2, n, own = (free_name(docs, name) for name in ("text_key_1", "text_key_2", "word_count", "found_windows"))
    found = found.select(
        F.col("k1").alias(k1),
        F.col("k2").alias(k2),
        F.struct(F.size(F.array_distinct(covered)).alias("n_hit"), "items", "hits").alias(own),
    )
    keys = dict(zip((k1, k2), _text_key(text), strict=True))
    out = docs.withColumns({**keys, n: F.size(_words(text))}).drop(text).join(found, [k1, k2], "left")
    none = F.array().cast("array<string>")
    leak = F.struct(
        F.col(n).alias("n_words"),
        F.coalesce(F.col(own)["n_hit"], F.lit(0)).alias("n_hit"),
        F.coalesce(F.col(own)["items"], none).alias("items"),
        F.col(own)["hits"].alias("hits"),
    )
    return out.withColumn(result, leak).drop(k1, k2, n, own)


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """The documents in which no window of any item occurs."""
    k1, k2 = free_name(docs, "text_key_1"), free_name(docs, "text_key_2")
    leaks = shared_windows(docs, items, text, item).select(F.col("k1").alias(k1), F.col("k2").alias(k2)).distinct()
    keyed = docs.withColumns(dict(zip((k1, k2), _text_key(text), strict=True)))
    return keyed.join(leaks, [k1, k2], "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
