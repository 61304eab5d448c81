"""Text quality by ordinal regression: one set of weights, ordered thresholds between the grades.

P(grade > k) = sigmoid(score - threshold[k]): a cumulative-link model in which
all grades share the hashed-text weights.  It is fitted to a bounded sample of
graded documents and then scores every document in one pass.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from planlake.llm.words import free_name, utf8_texts

BUCKETS = 1 << 20
#: Graded documents to fit, at most: the ones with the smallest hashed ids.
SAMPLE_DOCS = 12_000
#: A feature of less than this share of the sampled documents carries no weight.
MIN_SAMPLE_SHARE = 1 / 300
EPOCHS = 400
STEP = 0.1
PENALTY = 1e-3

_TERM = re.compile(rb"[a-z\x80-\xff]+|[^a-z\x80-\xff\s]+")


def _features(text: bytes) -> np.ndarray:
    """Sorted hashed features: which terms the text has, and how upper-cased, repetitive and broken up it is."""
    terms = _TERM.findall(text.lower())
    if not terms:
        return np.array([0], dtype=np.int32)
    distinct = set(terms)
    letters = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    signs = sum(not (term[0] >= 128 or 97 <= term[0] <= 122) for term in terms)
    style = [
        b"terms per distinct term %d" % min(20, 4 * (len(terms) - 1) // max(20, len(distinct))),
        b"upper case %d" % (10 * letters // len(text)),
        b"signs %d" % (10 * signs // len(terms)),
        b"length %d" % len(terms).bit_length(),
    ]
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, [*distinct, *style]), dtype=np.uint64)
    return np.unique(hashed % np.uint64(BUCKETS)).astype(np.int32)


def _feature_lists(texts: pa.Array) -> pa.Array:
    lists = [_features(text) for text in utf8_texts(texts)]
    ends = np.cumsum([0, *map(len, lists)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*lists, np.zeros(0, np.int32)])))


@dataclass(frozen=True)
class OrdinalModel:
    """weights per feature bucket; thresholds[k] lies between grade k and grade k + 1."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit(lists: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
    """Maximum penalised likelihood by gradient steps on all sampled documents at once.

    Grades are 0, 1, ...; with fewer than two of them the model gives every text the same grade.
    """
    n_thresholds = max(1, int(grades.max(initial=0)))
    counts = np.bincount(np.concatenate([*lists, np.zeros(0, np.int32)]), minlength=BUCKETS)
    used = np.flatnonzero(counts >= max(2, MIN_SAMPLE_SHARE * len(lists)))
    at = np.full(BUCKETS, -1)
    at[used] = np.arange(len(used))
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    column = at[np.concatenate([*lists, np.zeros(0, np.int32)])]
    owner, column = owner[column >= 0], column[column >= 0]

    weights, model = np.zeros(len(used)), OrdinalModel(np.zeros(0), np.arange(n_thresholds, dtype=float))
    above = grades[:, None] > np.arange(n_thresholds)
    square, square_t = np.full(len(used), 1e-8), np.full(n_thresholds, 1e-8)
    thresholds = model.thresholds
    for _ in range(EPOCHS if len(lists) else 0):
        scores = np.bincount(owner, weights[column], minlength=len(lists))
        cumulative = np.hstack([np.ones((len(lists), 1)), OrdinalModel(weights, thresholds).tails(scores), np.zeros((len(lists), 1))])
        # With P(grade) = lower - upper, the log-likelihood has the slope 1 - lower - upper in the score.
        lower, upper = (np.take_along_axis(cumulative, grades[:, None] + i, 1)[:, 0] for i in (0, 1))
        slope = 1 - lower - upper
        gap = np.maximum(lower - upper, 1e-9)
        to_weight = np.bincount(column, slope[owner], minlength=len(used)) / len(lists) - PENALTY * weights
        inner = cumulative[:, 1:-1] * (1 - cumulative[:, 1:-1]) / gap[:, None]
        levels = np.arange(n_thresholds)
        to_threshold = (inner * ((grades[:, None] == levels) * 1.0 - (grades[:, None] == levels + 1))).mean(axis=0)
        square += to_weight**2
        square_t += to_threshold**2
        weights = weights + STEP * to_weight / np.sqrt(square)
        thresholds = np.maximum.accumulate(thresholds + STEP * to_threshold / np.sqrt(square_t))
    full = np.zeros(BUCKETS, dtype=np.float32)
    full[used] = weights
    return OrdinalModel(full, thresholds)


def fit_sample(docs: DataFrame, grades: DataFrame, key: str = "doc_id", sample: int = SAMPLE_DOCS) -> OrdinalModel:
    """A model of grades (key, grade), fitted to at most sample documents with a grade and an id."""
    graded = grades.select(key, F.col("grade").cast("int")).dropna().dropDuplicates([key])
    chosen = graded.orderBy(F.xxhash64(key), key).limit(sample)
    # At most `sample` ids, so this side has a fixed largest size.
    joined = docs.select(key, "text").join(F.broadcast(chosen), key).dropDuplicates([key])
    features = F.arrow_udf(_feature_lists, ArrayType(IntegerType()))
    rows = joined.select(features("text").alias("features"), "grade").toArrow()
    return fit([x.values.to_numpy() for x in rows["features"]], rows["grade"].to_numpy().astype(np.int64))


def grade(docs: DataFrame, model: OrdinalModel, wanted: int, least: float = 0.5, result: str = "grade") -> DataFrame:
    """docs with a struct: expected (grade), tail (probability of at least the wanted grade) and selected.

    docs needs text; other columns pass through, except one named as result,
    which is replaced.  A null text is graded as an empty one.  Repeated rows
    get equal grades.  selected is tail >= least.
    """
    weights = model.weights

    def score(texts: pa.Array) -> pa.Array:
        scores = np.array([weights[_features(text)].sum() for text in utf8_texts(texts)], dtype=np.float64)
        tails = model.tails(scores)
        columns = [tails.sum(axis=1), tails[:, min(wanted, tails.shape[1]) - 1]]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["expected", "tail"])

    own = free_name(docs, "scored")
    fields = StructType([StructField("expected", DoubleType()), StructField("tail", DoubleType())])
    scored = docs.withColumn(own, F.arrow_udf(score, fields)("text"))
    return scored.withColumn(result, F.struct(f"{own}.*", (F.col(own)["tail"] >= least).alias("selected"))).drop(own)
