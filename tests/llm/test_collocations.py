"""Phrase mining against a plain restatement, on small invented texts."""

import random
import re
from collections import Counter, defaultdict

import pytest
from planlake.llm import collocations
from planlake.llm.collocations import Mining

SCHEMA = "lang string, text string, n long, rank string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts of few words, so that phrases repeat, with punctuation, tabs and odd rows."""
    draw = random.Random(5)
    between = [" "] * 12 + ["\t", ", ", ".", "\n", "  ", " - "]
    texts = ["".join(draw.choice(["Red", "fox", "ÄB", "x1", "of"]) + draw.choice(between) for _ in range(draw.randint(0, 90))) for _ in range(60)]
    texts += ["new york city hall " * 40, "a b. " * 30, "same " * 50_000]
    rows = [(draw.choice(["en", "de", None]), text, 1, "x") for text in texts]
    return [*rows, rows[0], ("en", None, 1, "x"), ("fr", "", None, None), ("fr", ". ,", None, None), ("es", "une fois", 2, "")]


def expected(rows, how):
    counts, sizes = Counter(), Counter()
    for lang, text, *_ in rows:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(w)
            counts.update((lang, *w[i : i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    phrases = {k: v for k, v in counts.items() if len(k) > 2 and v >= how.min_count}
    longest = defaultdict(int)
    for (lang, *w), a in phrases.items():
        for n in range(2, len(w)):
            for i in range(len(w) - n + 1):
                longest[lang, *w[i : i + n]] = max(longest[lang, *w[i : i + n]], a)
    best = defaultdict(list)
    for (lang, *w), a in phrases.items():
        if 100 * longest[lang, *w] < how.within_percent * a:
            parts = [(counts[lang, *w[:k]], counts[lang, *w[k:]]) for k in range(1, len(w))]
            score, _, (left, right) = min((2_000_000 * a // sum(p), k, p) for k, p in enumerate(parts))
            best[lang].append((-score, -a, " ".join(w).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
        for lang, found in best.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[: how.top], 1)
    )


@pytest.mark.parametrize("how", [Mining(), Mining(3, 60, 15, bytes_together=3000), Mining(min_count=1)])
def test_phrases_equal_direct_counts(spark, rows, how):
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA), how)
    assert sorted(map(tuple, found.collect())) == expected(rows, how) != []


def test_colliding_hashes_change_nothing(spark, rows):
    how = Mining(min_count=5, hash_bits=15)
    assert sorted(map(tuple, collocations.collocations(spark.createDataFrame(rows, SCHEMA), how).collect())) == expected(rows, how)


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
