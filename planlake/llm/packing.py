"""Best-fit packing of token pieces into sequences of a fixed length, by exact complements.

Only the number of pieces of each length matters for the plan, so it is made
from a histogram with as many entries as a sequence has tokens, whatever the
size of the corpus.  From the longest length down, the gap that a piece leaves
is filled exactly by one, two or three available lengths whose sum is the gap,
for as many pieces at once as the counts allow; what has no exact complement is
packed best-fit.  The pieces then look up their place by their rank among those
of their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Pieces of one length are ranked in parts of about so many.
RANKED_TOGETHER = 100_000


def _complements(left: np.ndarray, length: int, gap: int) -> Iterator[tuple[int, ...]]:
    """Lengths available in left that sum to gap: one, then pairs, then triples, the longest first."""
    if left[gap]:
        yield (gap,)

    def pairs(total: int, most: int) -> Iterator[tuple[int, int]]:
        first = np.arange(min(total - 1, most), (total + 1) // 2 - 1, -1)
        for a in first[(left[first] > 0) & (left[total - first] > 0)].tolist():
            yield a, total - a

    yield from pairs(gap, length)
    usable = np.flatnonzero(left[1 : gap - 1])[::-1] + 1
    for a in usable.tolist():
        if left[a] and left[length]:
            for rest in pairs(gap - a, a):
                yield (a, *rest)


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, times): fill `times` sequences with pieces of these lengths, until every piece is placed.

    counts[n] is the number of pieces of n tokens; its last index is the capacity.
    """
    left, capacity = counts.astype(np.int64).copy(), len(counts) - 1
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(lengths: tuple[int, ...]) -> None:
        times = min(int(left[n]) // lengths.count(n) for n in set(lengths))
        if times:
            for n in lengths:
                left[n] -= times
            plan.append((lengths, times))

    for length in range(capacity, 0, -1):
        if left[length] and length == capacity:
            take((length,))
        elif left[length]:
            for others in _complements(left, length, capacity - length):
                take((length, *others))
                if not left[length]:
                    break

    open_bins: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    has_gap = np.zeros(capacity + 1, dtype=bool)

    def put(lengths: tuple[int, ...], times: int) -> None:
        if times:
            gap = capacity - sum(lengths)
            open_bins[gap].append((lengths, times))
            has_gap[gap] = True

    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            fitting = np.flatnonzero(has_gap[length:])
            if not len(fitting):
                each = capacity // length
                put((length,) * each, n // each)
                put((length,) * (n % each), int(n % each > 0))
                break
            gap = length + int(fitting[0])
            lengths, times = open_bins[gap].pop()
            has_gap[gap] = bool(open_bins[gap])
            used = min(n, times)
            put((*lengths, length), used)
            put(lengths, times - used)
            n -= used
    return plan + [full for bins in open_bins for full in bins]


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> tuple[np.ndarray, ...]:
    """Per run of ranks of a length, in order of (length, rank): its key, first sequence and offset."""
    used, sequence = np.zeros(capacity + 1, dtype=np.int64), 0
    rows = []
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rows.append((_rank_key(n, int(used[n])), sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return tuple(np.array(sorted(rows), dtype=np.int64).reshape(-1, 3).T)


def _rank_key(length, rank):
    return length * (1 << 42) + rank


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """pieces with sequence_id and offset: their place in sequences of at most capacity tokens, without gaps.

    pieces needs an integer column length between 1 and capacity; other columns
    pass through, except ones named as the two results, which are replaced.  The
    pieces are written to the checkpoint folder first, as their order must not
    change between counting and placing.  An empty table gives an empty result.
    """
    keep = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    fixed = pieces.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(length).cast("long").alias("length"))
    fixed = fixed.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    histogram = fixed.groupBy("length").agg(F.count(F.lit(1)).alias("n")).toPandas()  # at most capacity rows
    counts = np.zeros(capacity + 1, dtype=np.int64)
    counts[histogram["length"]] = histogram["n"]
    keys, sequences, offsets = _places(plan_sequences(counts), capacity)

    parts = int(counts.max()) // RANKED_TOGETHER + 1
    dealt = fixed.withColumn("part", F.pmod(F.xxhash64("at"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    starts = starts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy("at")) - 1
    ranked = dealt.withColumn("place", place).join(starts, ["length", "part"])

    def locate(length: pa.Array, rank: pa.Array) -> pa.Array:
        key = _rank_key(length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False))
        run = np.searchsorted(keys, key, side="right") - 1
        found = sequences[run] + key - keys[run], offsets[run]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], names=["sequence_id", "offset"])

    result = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])
    located = F.arrow_udf(locate, result)("length", F.col("place") + F.col("before"))
    return ranked.select("row", located.alias("found")).select("row.*", "found.*")
