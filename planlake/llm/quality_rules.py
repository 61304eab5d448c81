"""Quality rules whose limits follow the corpus: per language and source, from mergeable quantile sketches.

Text measures are taken once per document.  Fixed base rules reject texts that
are too short or mostly repeat themselves.  For the rest, a quantile sketch of
each measure is kept per (language, source) and merged upwards to languages and
to the whole corpus; a document is rejected when a measure lies far outside of
what is usual where it comes from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from planlake.llm.words import free_name, utf8_texts, window_hashes, word_hashes

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

#: Per measure, how far outside of the usual range a value may lie at least.
SLACK = {"symbol_share": 0.05, "dup_line_share": 0.4, "echo_share": 0.2, "word_length": 0.75}
#: Measures of which too small a value is unusual as well.
TWO_SIDED = {"word_length"}
#: A limit is the upper quartile plus REACH times its distance from the median, plus the slack; downwards likewise.
REACH = 4.0
#: A language, or a source within it, has limits of its own if it holds at least so many judged documents.
MIN_DOCS = 50
#: Limits of up to so many groups are sent to every executor; more are joined by a shuffle.
BROADCAST_GROUPS = 50_000

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echoes"]


def _repeated_words(words: np.ndarray) -> int:
    """Words inside windows that occur twice or more in the text."""
    windows = window_hashes(words, REPEAT_WINDOW)
    if len(windows) < 2:
        return 0
    _, kind, count = np.unique(windows, return_inverse=True, return_counts=True)
    if len(count) == len(windows):
        return 0
    starts = np.flatnonzero(count[kind] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + REPEAT_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _measure(text: bytes) -> tuple[int, ...]:
    words = text.split()
    letters = b"".join(words)
    continuation = len(letters) - len(letters.decode(errors="replace")) if not letters.isascii() else 0
    lines = [line for line in text.split(b"\n") if line.strip()]
    hashes = word_hashes(text)
    return (
        len(words),
        len(letters) - continuation,
        len(letters) - len(letters.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(hashes),
        int(np.count_nonzero(hashes[1:] == hashes[:-1])),
    )


def _measure_batch(texts: pa.Array) -> pa.Array:
    rows = np.array([_measure(text) for text in utf8_texts(texts)], dtype=np.int64)
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.reshape(-1, len(MEASURES)).T], names=MEASURES)


#: Marked nondeterministic so that a filter on its result does not run it a second time.
text_measures = F.arrow_udf(
    _measure_batch, StructType([StructField(name, LongType()) for name in MEASURES])
).asNondeterministic()


def _shares(m: Column) -> dict[str, Column]:
    return {
        "symbol_share": m["n_symbols"] / F.greatest(m["word_chars"], F.lit(1)),
        "dup_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "echo_share": m["n_echoes"] / F.greatest(m["n_words"], F.lit(1)),
        "word_length": m["word_chars"] / F.greatest(m["n_words"], F.lit(1)),
    }


def _base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def _limits(sketches: DataFrame) -> DataFrame:
    def limit(name: str) -> Column:
        low, middle, high = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.25, 0.5, 0.75))
        least = low - REACH * (middle - low) - SLACK[name] if name in TWO_SIDED else F.lit(float("-inf"))
        return F.struct(least.alias("least"), (high + REACH * (high - middle) + SLACK[name]).alias("most"))

    return sketches.withColumns({name: limit(name) for name in SLACK})


def adaptive_limits(measured: DataFrame) -> list[tuple[list[str], DataFrame]]:
    """Limits (least, most) per (lang, source), per lang and for the whole corpus, most specific first.

    measured has lang, source and one column per measure, of documents that the
    base rules keep.  Each level merges the sketches of the level below.
    """
    merged = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(name, 400).alias(name) for name in SLACK]
    )
    merged = merged.checkpoint()
    total = merged.groupBy(F.lit(0).alias("all")).agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in SLACK]
    )
    by_lang = merged.groupBy("lang").agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in SLACK]
    )
    large = F.col("n") >= MIN_DOCS
    return [(["lang", "source"], _limits(merged.filter(large))), (["lang"], _limits(by_lang.filter(large))), ([], _limits(total))]


def judge(docs: DataFrame, result: str = "quality") -> DataFrame:
    """docs with a struct column of the text measures, base_failed and kept.

    docs needs text, lang and source; further columns pass through, except one
    named as result, which is replaced.  A null text has no words and fails the
    base rules; a null language or source is a group like any other.  Repeated
    rows are judged alike.  An empty table gives an empty result.
    """
    m = text_measures("text")
    measured = docs.select("lang", "source", m.alias("m")).filter(~_base_failed(F.col("m")))
    levels = adaptive_limits(measured.select("lang", "source", *[c.alias(k) for k, c in _shares(F.col("m")).items()]))

    own = free_name(docs, "measures")
    out = docs.withColumn(own, m)
    found = []
    for keys, limits in levels:
        names = {k: free_name(out, f"{k}_key") for k in [*keys, "all"]}
        limit = free_name(out, "limits")
        side = limits.select(
            F.lit(0).alias(names["all"]),
            *[F.col(k).alias(names[k]) for k in keys],
            F.struct(*SLACK).alias(limit),
        )
        on = F.lit(0) == F.col(names["all"])
        if keys:
            on = F.lit(True)
            for k in keys:
                on = on & F.col(k).eqNullSafe(F.col(names[k]))
        few = not keys or limits.select(*keys).limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
        out = out.join(F.broadcast(side) if few else side, on, "left").drop(*names.values())
        found.append(limit)

    shares = _shares(F.col(own))
    usual = F.coalesce(*[F.col(c) for c in found])
    far_off = F.lit(False)
    for name, value in shares.items():
        far_off = far_off | ~F.coalesce(value.between(usual[name]["least"], usual[name]["most"]), F.lit(True))
    failed = _base_failed(F.col(own))
    verdict = F.struct(F.col(f"{own}.*"), failed.alias("base_failed"), (~failed & ~far_off).alias("kept"))
    return out.withColumn(result, verdict).drop(own, *found)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with their own columns."""
    verdict = free_name(docs, "quality")
    return judge(docs, verdict).filter(F.col(verdict)["kept"]).select(*[F.col(f"`{c}`") for c in docs.columns])
