"""Importance resampling against a plain restatement, on small invented rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from planlake.llm import importance

SCHEMA = "doc_id long, text string, score string, drawn string"


def words(text, most=1):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return found, [" ".join(found[i : i + n]) for n in range(1, most + 1) for i in range(len(found) - n + 1)]


def invented(seed, n):
    draw = random.Random(seed)
    return draw.choice([" ", ", ", "\n--"]).join("".join(draw.choices("abcdeäß7", k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts of many lengths, two equal rows, one very long text, and texts without words."""
    made = [(i, invented(i, 5 + i), "x", "y") for i in range(60)]
    return [*made, made[50], (90, invented(1, 40_000), None, None), (91, None, "x", None), (92, " .. ", None, "y"), (93, "z" * 70_000, "", "")]


def expected(rows, target, how):
    def buckets(text):
        return [zlib.crc32(gram.encode()) % how.buckets for gram in words(text, how.longest)[1]]

    s, t = Counter(), Counter()
    for _, text, *_ in rows:
        s.update(buckets(text))
    for text in target:
        t.update(buckets(text))
    size, wanted = sum(s.values()) + how.buckets, sum(t.values()) + how.buckets
    out = []
    for key, text, *_ in rows:
        own = buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * wanted))) for b in own)
        h = int(hashlib.sha256(f"{how.seed}:{key}".encode()).hexdigest()[:8], 16)
        out.append([key, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = [r for r, (_, text, *_) in zip(out, rows, strict=True) if len(words(text)[0]) >= how.min_words]
    for rank, row in enumerate(sorted(able, key=lambda r: (-r[3], r[0]))[: len(able) * how.percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, out), key=str)


@pytest.mark.parametrize("how", [importance.Resampling(), importance.Resampling(longest=3, buckets=500, percent=50, seed=1)])
def test_draws_the_highest_scores(spark, rows, how):
    target = [invented(3, 200), None, ""]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), how)
    assert found.columns == ["doc_id", "score", "drawn"]
    got = [(r.doc_id, r.drawn.n_features, r.drawn.weight, r.drawn.score, r.drawn.rank) for r in found.collect()]
    assert sorted(got, key=str) == expected(rows, target, how)


def test_ngram_hashes_equal_direct_ones():
    text = "One two\tTHREE,four äöü " + "y" * 3000 + " x"
    n, crcs = importance.ngram_crcs(text.encode(), 4)
    assert (n, crcs.tolist()) == (7, [zlib.crc32(gram.encode()) for gram in words(text, 4)[1]])
    assert importance.ngram_crcs(b"", 3)[1].size == 0


def test_empty_tables(spark, rows):
    docs, none = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], "text string")
    assert importance.resample(docs.limit(0), none).count() == 0
    assert importance.resample(docs, none).count() == len(rows)
