"""Passages that occur more than once, by a sparse suffix array.

Only suffixes that start at a minimiser are kept: the smallest hash of GRAM
words in a window chosen so that every passage of PASSAGE words holds one, at
the same place in all its copies.  Suffixes with equal first words meet in one
task.  A match may begin up to PASSAGE - GRAM words before them, so the suffixes
are sorted from each of these places and compared with their neighbours: all
that share PASSAGE words from there stand side by side, and the places that match
extend a match to the left and to the right.  Where too many suffixes for one
task start alike, every passage around their first words is counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planlake.llm.words import utf8_texts, window_hashes, word_hashes

PASSAGE = 50
GRAM = 20
#: Words beside the first GRAM ones that a suffix is compared by, on either side.
#: Longer passages hold several minimisers, whose matches overlap.
BESIDE = PASSAGE - GRAM
#: Suffixes with equal first words that one task sorts, in about 60 MB; of more, the passages are counted.
#: Both find the same passages.
SORTED_TOGETHER = 200_000

_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def minimisers(grams: np.ndarray) -> np.ndarray:
    """Positions of the smallest hash in each window of PASSAGE - GRAM + 1, the rightmost of equal ones."""
    width = PASSAGE - GRAM + 1
    if len(grams) < width:
        return np.zeros(0, dtype=np.int64)
    turned = np.lib.stride_tricks.sliding_window_view(grams, width)[:, ::-1]
    return np.unique(np.arange(len(turned)) + width - 1 - turned.argmin(axis=1))


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, at, gram) of the suffixes to keep."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            ids, places, found = [], [], []
            for key, text in zip(part.column(0).to_pylist(), utf8_texts(part.column(1)), strict=True):
                grams = window_hashes(word_hashes(text), GRAM)
                at = minimisers(grams)
                ids.append(np.full(len(at), key, dtype=np.int64))
                places.append(at)
                found.append(grams[at].view(np.int64))
            columns = [np.concatenate(ids), np.concatenate(places).astype(np.int32), np.concatenate(found)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "at", "gram"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, at, gram, right, left): the words after and before each kept suffix's first ones, as hashes."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            rows = []
            for key, kept, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), utf8_texts(part.column(2)), strict=True):
                # A sign that equals no other stands beyond both ends.
                words = (word_hashes(text) >> np.uint64(32)).astype(np.uint32)
                edge = np.arange(BESIDE, dtype=np.uint32) + np.uint32(key * 2 * BESIDE % (1 << 31))
                words = np.concatenate([edge, words, edge + np.uint32(BESIDE)])
                for suffix in kept:
                    first = suffix["at"] + BESIDE
                    right = words[first + GRAM : first + GRAM + BESIDE]
                    left = words[first - BESIDE : first][::-1]
                    rows.append((key, suffix["at"], suffix["gram"], right.tobytes(), left.tobytes()))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "at", "gram", "right", "left"])


def _passage_hashes(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Hashes of the PASSAGE words around each suffix's first ones, by how many words stand before these."""
    right, left = (
        np.frombuffer(b"".join(table[c].to_pylist()), dtype=np.uint32).reshape(-1, BESIDE).astype(np.uint64)
        for c in ("right", "left")
    )
    gram = table["gram"].to_numpy().view(np.uint64)
    hashes = np.empty((table.num_rows, BESIDE + 1), dtype=np.int64)
    for before in range(BESIDE + 1):
        words = np.hstack([left[:, :before], right[:, : BESIDE - before]])
        total = gram + np.uint64(before)
        for word in words.T:
            total = (total ^ (total >> np.uint64(32))) * _MIXER + word
        hashes[:, before] = total.view(np.int64)
    return hashes


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, at, passages): the hashes of the passages around each suffix's first words."""
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * (BESIDE + 1))
            columns = [part["id"], part["at"], pa.ListArray.from_arrays(ends, pa.array(_passage_hashes(part).ravel()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "at", "passages"])


def _matches(table: pa.Table) -> pa.RecordBatch:
    """(id, first, last) of the words around each suffix's first ones that stand in a repeated passage."""
    passages = _passage_hashes(table)
    repeated = np.zeros(passages.shape, dtype=bool)
    for before, starting in enumerate(passages.T):
        order = np.argsort(starting)
        same = starting[order[1:]] == starting[order[:-1]]
        repeated[order[1:][same], before] = repeated[order[:-1][same], before] = True
    hit = repeated.any(axis=1)
    least, most = repeated[hit].argmax(axis=1), BESIDE - repeated[hit, ::-1].argmax(axis=1)
    ids, at = (table[c].to_numpy()[hit].astype(np.int64) for c in ("id", "at"))
    # All of a suffix's passages hold its first words, so together they are one span.
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, at - most, at - least + PASSAGE)], ["id", "first", "last"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches among suffixes that come in order of gram; a group is never cut."""
    waiting: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = pa.concat_tables([waiting, table]) if waiting is not None else table
        keys = waiting["gram"].to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1] + 1) if (keys != keys[-1]).any() else 0
        if cut:
            yield _matches(waiting.slice(0, cut))
            waiting = waiting.slice(cut)
    if waiting is not None and waiting.num_rows:
        yield _matches(waiting)


def _counted(suffixes: DataFrame) -> DataFrame:
    """Matches (id, first, last) among any number of suffixes with equal first words, by counting every passage."""
    passages = suffixes.mapInArrow(_passages, "id long, at int, passages array<long>")
    each = passages.select("id", "at", F.posexplode("passages").alias("before", "passage"))
    repeated = each.groupBy("passage").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    found = each.join(repeated, "passage", "left_semi").groupBy("id", "at")
    # All of them hold the suffix's first words, so together they are one span.
    return found.agg(F.max("before").alias("most"), F.min("before").alias("least")).select(
        "id", (F.col("at") - F.col("most")).cast("long").alias("first"), (F.col("at") - F.col("least") + PASSAGE).cast("long").alias("last")
    )


def repeated_passages(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(id, first, last) of the passages of PASSAGE words or more that occur elsewhere too.

    first and last are word numbers, from 0, last not included; overlapping
    passages of a document are one.  Words are split at ASCII white space and
    compared as they are written.  docs needs an integer column key, and text.
    Null and short texts have no passages; rows without id are left out, and
    repeated rows count as one.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), "text").filter("id is not null")
    starts = texts.mapInArrow(_starts, "id long, at int, gram long")
    often = starts.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").checkpoint()

    def suffixes(grams: DataFrame) -> DataFrame:
        kept = starts.join(grams, "gram").groupBy("id").agg(F.collect_set(F.struct("at", "gram")).alias("kept"))
        both = texts.join(kept, "id").dropDuplicates(["id"]).select("id", "kept", "text")
        return both.mapInArrow(_suffixes, "id long, at int, gram long, right binary, left binary")

    together = suffixes(often.filter(F.col("n") <= SORTED_TOGETHER)).repartition("gram").sortWithinPartitions("gram")
    spans = together.mapInArrow(_compared, "id long, first long, last long").distinct()
    crowded = often.filter(F.col("n") > SORTED_TOGETHER)
    if not crowded.isEmpty():
        spans = spans.union(_counted(suffixes(crowded).checkpoint()))

    order = Window.partitionBy("id").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.when(F.col("first") <= reached, 0).otherwise(1))
    spans = spans.withColumn("passage", F.sum("new").over(order))
    return spans.groupBy("id", "passage").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("passage")
