"""Paragraphs that repeat, exactly or nearly, anywhere in a corpus.

Each paragraph's shingle set gets a MinHash signature, cut into BANDS bands of
ROWS values.  Two sets with a Jaccard similarity of 0.75 agree in a whole band
with a probability of 1 - (1 - 0.75 ** ROWS) ** BANDS, over 99.9 %.  Paragraphs
that collide in a band form candidate groups, in which every link is verified
by exact Jaccard similarity; linked paragraphs form classes, of which one
occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planlake.llm.components import connected_components
from planlake.llm.ngram_join import search_links, set_key
from planlake.llm.words import shingle_set, utf8_texts, word_hashes

BANDS = 9
ROWS = 2
THRESHOLD = 75
SHINGLE = 5
#: Shingles hashed at once, and shingles per task when links are verified.
BATCH_SHINGLES = 200_000
GROUP_SHINGLES = 2_000_000
#: Bits of the filter that picks the texts to read again: at most a 64th as many rows, whatever the number of texts.
FILTER_BITS = 1 << 24

_ROW = "id long, paragraph int, n_words int, node long, bands array<long>"
_MULTIPLIERS = np.random.default_rng(1).integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _paragraphs(text: bytes) -> Iterator[tuple[int, int, np.ndarray]]:
    """(number, words, shingle set) of the lines of a text that hold a word."""
    for number, line in enumerate(text.lower().split(b"\n")):
        words = word_hashes(line)
        if len(words):
            yield number, len(words), shingle_set(words, SHINGLE)


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """A hash per set and band of MinHash values."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    joined = np.concatenate(sets)
    joined = joined ^ (joined >> np.uint64(31))
    least = np.stack([np.minimum.reduceat(joined * m, starts) for m in _MULTIPLIERS])
    # A band's hash: the sum of its values, each times an odd number of its own, so that bands don't mix.
    turned = least * _MULTIPLIERS[::-1, None]
    return np.stack([turned[i : i + ROWS].sum(axis=0) for i in range(0, BANDS * ROWS, ROWS)], axis=1)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, sets, held = [], [], 0

    def out() -> pa.RecordBatch:
        ids, numbers, words, nodes = zip(*rows, strict=True)
        bands = pa.array(_bands(sets).view(np.int64).ravel())
        ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BANDS)
        columns = [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(words, pa.int32())]
        columns += [pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(ends, bands)]
        return pa.RecordBatch.from_arrays(columns, ["id", "paragraph", "n_words", "node", "bands"])

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1)), strict=True):
            for number, words, shingles in _paragraphs(text):
                rows.append((key, number, words, set_key(shingles)))
                sets.append(shingles)
                held += len(shingles)
            if held > BATCH_SHINGLES:
                yield out()
                rows, sets, held = [], [], 0
    if rows:
        yield out()


def _wanted_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, size, tokens) of the paragraphs named by their numbers."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part, rows = batch.slice(at, 1000), []
            for numbers, text in zip(part.column(0).to_pylist(), utf8_texts(part.column(1)), strict=True):
                lines = text.lower().split(b"\n")
                for number in numbers:
                    shingles = shingle_set(word_hashes(lines[number]), SHINGLE)
                    rows.append((set_key(shingles), len(shingles), shingles.tobytes()))
            nodes, sizes, tokens = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(tokens, pa.binary())],
                ["node", "size", "tokens"],
            )


def _named_texts(texts: DataFrame, where: DataFrame) -> DataFrame:
    """The texts whose ids where has, and a few others: those whose bit in a filter of fixed size is set too."""
    bit = f"pmod(xxhash64(id), {FILTER_BITS})"
    word, mask = F.expr(f"{bit} div 64").alias("word"), F.expr(f"shiftleft(1L, int({bit} % 64))")
    marks = where.groupBy(word).agg(F.bit_or(mask).alias("marks"))
    found = texts.withColumns({"word": word, "mask": mask}).join(F.broadcast(marks), "word")
    return found.filter(F.col("marks").bitwiseAND(F.col("mask")) != 0).select(*texts.columns)


def repeated_paragraphs(docs: DataFrame, key: str = "doc_id", threshold: int = THRESHOLD) -> DataFrame:
    """(id, paragraph, n_words, class, kept) of every paragraph that has an exact or near copy.

    A paragraph is a line with at least one word; paragraph is its number in the
    text, from 0.  In each class the occurrence with the smallest id and number
    is kept.  Headings and other short lines repeat often: whoever removes copies
    can spare them by n_words.  docs needs an integer column key, and text.  Null and empty
    texts have no paragraphs; rows without id are left out; repeated rows count
    as one.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), "text").filter("id is not null")
    signed = texts.mapInArrow(_signed, _ROW).checkpoint()
    found = signed.select("id", "paragraph", "n_words", "node")

    # Equal sets are one node, which stands in a band once.
    nodes = signed.select("node", "bands").dropDuplicates(["node"])
    entries = nodes.select("node", F.explode("bands").alias("entry"))
    entries = entries.withColumn("first", F.min("node").over(Window.partitionBy("entry")))
    groups = connected_components(entries.filter("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")))

    where = found.join(groups.select("node"), "node", "left_semi").groupBy("node").agg(F.min(F.struct("id", "paragraph")).alias("at"))
    where = where.groupBy("at.id").agg(F.collect_list("at.paragraph").alias("numbers")).checkpoint()
    one_each = _named_texts(texts, where).join(where, "id").dropDuplicates(["id"]).select("numbers", "text")
    sets = one_each.mapInArrow(_wanted_sets, "node long, size int, tokens binary").checkpoint()
    classes = connected_components(search_links(sets, groups, threshold, GROUP_SHINGLES))

    placed = found.distinct().join(classes, "node", "left").withColumn("class", F.coalesce("root", "node"))
    totals = placed.groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "paragraph")).alias("first"))
    repeated = placed.join(totals.filter("n > 1"), "class")
    kept = (F.col("id") == F.col("first.id")) & (F.col("paragraph") == F.col("first.paragraph"))
    return repeated.select("id", "paragraph", "n_words", "class", kept.alias("kept"))
