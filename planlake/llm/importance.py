"""Draw documents that look like a target text collection, by importance resampling.

Texts are compared by hashed word n-grams.  Every bucket gets a gain: the log
ratio of its share in the target and in the whole corpus.  A document's weight
is the sum over its n-grams, and the documents with the highest weight plus
Gumbel noise are drawn, which samples without replacement by weight.

A text's words, one space before each, are run through CRC-32 once, and the
running value after each word is kept.  The CRC of any n-gram follows from two
of these values: the earlier one is shifted over the n-gram's bytes, a linear
map over GF(2), and cancels out.  Longer n-grams thus cost no second scan.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from planlake.llm.words import free_name, utf8_texts


@dataclass(frozen=True)
class Resampling:
    """How n-grams are hashed, which documents may be drawn, and how many of them."""

    longest: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024


#: Byte values as they are compared: a-z for A-Z, a space for all that separates words.
_COMPARED = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def _apply(shift: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """The linear map that shift tabulates for each of the four bytes of a CRC."""
    return shift[0][crcs & 255] ^ shift[1][crcs >> 8 & 255] ^ shift[2][crcs >> 16 & 255] ^ shift[3][crcs >> 24]


def _shifts() -> list[np.ndarray]:
    """Tables that shift a CRC over 1, 2, 4, 8, ... bytes."""
    over_one = [[zlib.crc32(b"\0", b << 8 * at) ^ zlib.crc32(b"\0") for b in range(256)] for at in range(4)]
    tables = [np.array(over_one, dtype=np.uint32)]
    while len(tables) < 31:
        tables.append(np.stack([_apply(tables[-1], part) for part in tables[-1]]))
    return tables


_SHIFTS = _shifts()


def _shift(crcs: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Each CRC shifted over its number of bytes, one binary digit of that number at a time."""
    for digit in range(int(n_bytes.max(initial=0)).bit_length()):
        crcs = np.where(n_bytes >> digit & 1, _apply(_SHIFTS[digit], crcs), crcs)
    return crcs


def ngram_crcs(text: bytes, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and the CRC-32 of every run of 1 to longest words joined by one space."""
    words = text.translate(_COMPARED).split()
    after = np.fromiter(accumulate(words, lambda crc, word: zlib.crc32(b" " + word, crc), initial=0), dtype=np.uint32)
    ends = np.cumsum([0, *(len(word) + 1 for word in words)])
    before = _apply(_SHIFTS[0], after) ^ np.uint32(zlib.crc32(b" "))  # with the space that the n-gram leaves out
    runs = []
    for n in range(1, min(longest, len(words)) + 1):
        runs.append(after[n:] ^ _shift(before[:-n], ends[n:] - ends[:-n] - 1))
    return len(words), np.concatenate(runs) if runs else after[:0]


def bucket_counts(texts: DataFrame, how: Resampling, text: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall in each bucket.

    Every task sends one row per bucket, so what reaches the driver is bounded
    by the number of buckets.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(how.buckets, dtype=np.int64)
        for batch in batches:
            for value in utf8_texts(batch.column(0)):
                _, crcs = ngram_crcs(value, how.longest)
                total += np.bincount(crcs % how.buckets, minlength=how.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(how.buckets, dtype=np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its smoothed share in the target over that in the corpus, rounded down."""
    size, wanted, n = int(corpus.sum()), int(target.sum()), len(corpus)
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * (size + n) / ((s + 1) * (wanted + n)))) for s, t in pairs])


def _noise(seed: int, key: str) -> int:
    """1000 times a Gumbel variate that depends on seed and key only, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def _scores(gains: np.ndarray, how: Resampling, text: Column, key: Column) -> Column:
    names = ["n_words", "n_features", "weight", "score"]

    def score(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = []
        for value, name in zip(utf8_texts(texts), keys.to_pylist(), strict=True):
            n_words, crcs = ngram_crcs(value, how.longest)
            weight = int(gains[crcs % how.buckets].sum())
            rows.append((n_words, len(crcs), weight, weight + _noise(how.seed, name)))
        columns = np.array(rows, dtype=np.int64).reshape(-1, len(names)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=names)

    udf = F.arrow_udf(score, StructType([StructField(name, LongType()) for name in names])).asNondeterministic()
    return udf(text, F.coalesce(key.cast("string"), F.lit("")))


def resample(docs: DataFrame, target: DataFrame, how: Resampling | None = None, key: str = "doc_id", result: str = "drawn") -> DataFrame:
    """docs without text, with a struct: n_words, n_features, weight, score and rank (null if not drawn).

    docs needs key and text, target needs text; further columns of docs pass
    through, except one named as result, which is replaced.  Of the documents
    with at least min_words words, the given percentage (rounded down) with the
    highest scores is drawn and ranked from 1; ties go to the smaller key, a
    null key first.  A null or empty text has no n-grams and weight 0.  Repeated
    rows take part one by one.  An empty target leaves only the smoothing, and
    empty docs give an empty result.

    The scores are written to the checkpoint folder, as sorting reads them twice,
    and again in their order, so that ranks are counted over parts that no longer
    change.
    """
    how = how or Resampling()
    gains = bucket_gains(bucket_counts(docs, how), bucket_counts(target, how))

    may, last, part, before = (free_name(docs, name) for name in ("may_be_drawn", "score_order", "score_part", "earlier_parts"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("text", result.lower())]
    scored = docs.select(*kept, _scores(gains, how, F.col("text"), F.col(key)).alias(result))
    scored = scored.withColumn(may, F.col(result)["n_words"] >= how.min_words).checkpoint()
    order = [F.desc(may), F.desc(f"{result}.score"), F.asc(key)]
    ordered = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumn(last, F.monotonically_increasing_id()).checkpoint()

    # monotonically_increasing_id holds the partition above its lower 33 bits, and the row's place there in them.
    in_part = ordered.withColumn(part, F.shiftright(last, 33))
    sizes = in_part.groupBy(part).agg(F.count_if(may).alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * how.percent / 100)
    offsets = sizes.select(F.col(part), F.struct(earlier.alias("n"), drawn.alias("drawn")).alias(before))
    place = F.col(before)["n"] + F.col(last).bitwiseAND(F.lit((1 << 33) - 1)) + 1
    rank = F.when(F.col(may) & (place <= F.col(before)["drawn"]), place)
    found = F.struct(F.col(f"{result}.*"), rank.alias("rank"))
    # one row per partition of the sort
    return in_part.join(F.broadcast(offsets), part).withColumn(result, found).drop(may, last, part, before)
