"""Mine phrases whose words stand together far more often than their parts do.

Only the longest windows are counted: at every word, the word itself and those
that follow it in its piece of text, as columns w1 to w4, padded at the end.  A
ROLLUP over these columns then sums the windows that begin alike, which gives
the counts of all shorter phrases as well, and of all words, from one count.

Most windows occur once and would still be shuffled.  So runs of one, two and
three words are counted first, by hash: where a hash value occurs too rarely, no
frequent phrase can hold the run, and windows leave it out.  Runs that share a
hash value only make some windows longer than needed; no count that matters
changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planlake.llm.words import utf8_texts

LONGEST = 4
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
#: Fills windows that end early; no word is empty.
PAD = ""
NO_LANGUAGE = "und"

#: Phrases of a language are first ranked in so many parts.
RANKED_IN = 64

#: Byte values as they are compared: a-z for A-Z, a line break for all that ends a piece, a space for a tab.
_COMPARED = bytes(
    c + 32 if 65 <= c <= 90 else 10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256)
)
_BREAK = b"."


@dataclass(frozen=True)
class Mining:
    """Which phrases count: how often they occur, and when a longer phrase takes the place of a part of it.

    Results don't depend on the last two.  One bit for each hash value goes to
    the tasks, twice 16 MB; more of them keep windows short in a larger corpus.
    Within a task, texts are taken together up to so many bytes.
    """

    min_count: int = 30
    within_percent: int = 80
    top: int = 2000
    hash_bits: int = 27
    bytes_together: int = 1_000_000


@dataclass
class _Coded:
    """The words of some texts in order: place in a list of distinct words, and in one of languages.

    The breaks between pieces of text are in it too, as place 0.
    """

    words: pa.Array
    place: np.ndarray
    langs: pa.Array
    lang: np.ndarray

    def runs(self, frequent: list[np.ndarray], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of 1, 2, ... words from each place on: their hash values, and whether they may be frequent.

        frequent has one bit per hash value, for runs of 1, 2, ... words as far
        as known.  A run with a break in it, or with a rarer run, is not frequent.
        """
        word, lang = (
            np.array([xxhash.xxh3_64_intdigest(value.as_py()) for value in values], dtype=np.uint64)
            for values in (self.words, self.langs)
        )
        word = word[self.place] + lang[self.lang]
        run, may = word, self.place > 0
        for n in range(1, LONGEST + 1):
            if n > 1:
                run, may = run[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[n - 1 :], may[:-1] & may[1:]
            value = (run * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - bits)).astype(np.int64)
            if n <= len(frequent):
                may = may & (frequent[n - 1][value >> 3] >> (value & 7) & 1).astype(bool)
            yield value, may


def _coded(batch: pa.RecordBatch, bytes_together: int) -> Iterator[_Coded]:
    """The words of a batch of (lang, text), some texts at a time."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(size // bytes_together)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        part = batch.slice(start, end - start)
        texts = [text.translate(_COMPARED).replace(b"\n", b" . ").split() + [_BREAK] for text in utf8_texts(part.column(1))]
        words = pa.array([_BREAK, *(word for text in texts for word in text)], pa.binary()).dictionary_encode()
        langs = part.column(0).dictionary_encode()
        lang = np.repeat(langs.indices.to_numpy(), [len(text) for text in texts])
        yield _Coded(words.dictionary, words.indices.to_numpy()[1:], langs.dictionary, lang)


def _frequent_hashes(texts: DataFrame, how: Mining, lengths: range, known: list[Broadcast]) -> Broadcast:
    """One bit per hash value: whether runs of these numbers of words occur often enough with it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = [table.value for table in known]
        for batch in batches:
            for coded in _coded(batch, how.bytes_together):
                runs = islice(coded.runs(frequent, how.hash_bits), lengths.start - 1, lengths.stop - 1)
                values, n = np.unique(np.concatenate([value[may] for value, may in runs]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values + 1), pa.array(n)], ["hash", "n"])

    counted = texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    # Spark's bitmaps have 32,768 bits; the value 1 is the first bit of bitmap 1.
    blocks = counted.filter(F.col("n") >= how.min_count).groupBy(F.bitmap_bucket_number("hash").alias("block"))
    bits = np.zeros(((1 << how.hash_bits) // 32_768, 4096), dtype=np.uint8)
    for block, part in blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("hash"))).collect():
        bits[block - 1] = np.frombuffer(part, dtype=np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bits.ravel())


def longest_windows(texts: DataFrame, how: Mining) -> DataFrame:
    """(lang, w1 to w4, n): how often each window of words occurs.

    A window ends with its piece of text, or where the words from its start on
    occur less often than min_count together.
    """
    short = _frequent_hashes(texts, how, range(1, 3), [])
    known = [short, short, _frequent_hashes(texts, how, range(3, 4), [short, short])]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = [table.value for table in known]
        for batch in batches:
            for coded in _coded(batch, how.bytes_together):
                columns = {"lang": coded.lang}
                for i, (_, may) in enumerate(coded.runs(frequent, how.hash_bits)):
                    columns[WORDS[i]] = np.zeros_like(coded.place)
                    columns[WORDS[i]][: len(may)] = np.where(may, coded.place[i:], 0)
                starts = pa.table(columns).filter(pa.array(coded.place > 0))
                same = starts.group_by(list(columns), use_threads=False).aggregate([([], "count_all")]).combine_chunks()
                words = pa.concat_arrays([pa.array([PAD.encode()]), coded.words[1:]]).cast(pa.string())
                window = pc.binary_join_element_wise(*[words.take(same[w].combine_chunks()) for w in WORDS], " ")
                found = [coded.langs.take(same["lang"].combine_chunks()), window, same["count_all"].combine_chunks()]
                yield pa.RecordBatch.from_arrays(found, ["lang", "window", "n"])

    # One text per window crosses the network; its columns are made once it is counted.
    counted = texts.mapInArrow(windows, "lang string, window string, n long").groupBy("lang", "window").agg(F.sum("n").alias("n"))
    words = F.split("window", " ")
    return counted.select("lang", *[words[i].alias(w) for i, w in enumerate(WORDS)], "n")


def phrase_counts(docs: DataFrame, how: Mining) -> DataFrame:
    """(lang, words, f): every run of 1 to 4 words that occurs often enough, and all words of a language as []."""
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string"))
    sums = longest_windows(texts, how).rollup("lang", *WORDS).agg(F.sum("n").alias("f")).filter("lang is not null")
    counted = sums.select("lang", F.array_compact(F.array(*WORDS)).alias("words"), "f")
    whole = ~F.array_contains("words", PAD) & (F.col("f") >= how.min_count)
    return counted.filter((F.size("words") == 0) | whole)


def _scored(counts: DataFrame) -> DataFrame:
    """(lang, words, a, l, r, score) of phrases of 2 words or more, at their lowest-scoring cut."""
    whole = counts.filter(F.size("words") > 1).withColumnRenamed("f", "a")
    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, LONGEST)})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("words").alias(part), F.col("f").alias(name)), ["lang", part])
    cuts = cuts.withColumn("score", F.expr("2000000 * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r)"))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "words", "a").agg(lowest).select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def _without_parts(phrases: DataFrame, percent: int) -> DataFrame:
    """phrases without those that mostly occur within one longer phrase."""
    def runs(n: int) -> DataFrame:
        starts = F.sequence(F.lit(1), F.size("words") - (n - 1))
        parts = F.explode(F.transform(starts, lambda at: F.slice("words", at, n)))
        return phrases.filter(F.size("words") > n).select("lang", parts.alias("words"), F.col("a").alias("longer"))

    inner = [runs(n) for n in range(2, LONGEST)]
    around = reduce(DataFrame.union, inner).groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    mostly_within = F.coalesce(100 * F.col("longer") >= percent * F.col("a"), F.lit(False))
    return phrases.join(around, ["lang", "words"], "left").filter(~mostly_within).drop("longer")


def collocations(docs: DataFrame, how: Mining | None = None) -> DataFrame:
    """The highest-scoring phrases of every language: lang, rank, phrase, a, l, r, n, score.

    a counts the phrase, l and r the two parts of its weakest cut, n all words
    of the language; score is 2,000,000 a / (l + r), rounded down.  docs needs
    lang and text; other columns are left out.  A-Z count as a-z; punctuation
    and line breaks end a phrase.  A null text has no words, a null language is
    "und", and repeated rows count each time.  Ties go to the more frequent
    phrase, then to the one that comes first in byte order.  An empty table
    gives an empty result.

    Phrases that occur often are written to the checkpoint folder, as several
    joins read them.
    """
    how = how or Mining()
    counts = phrase_counts(docs, how).checkpoint()
    kept = _without_parts(_scored(counts), how.within_percent).withColumn("phrase", F.array_join("words", " "))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_IN))
    for keys in (["lang", part], ["lang"]):  # a language may hold nearly all phrases
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).filter(F.col("rank") <= how.top)
    sizes = counts.filter(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return kept.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
