"""The jobs over whole corpus tables, and the pipeline, on small invented tables."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from planlake.llm import queries
from tokenizers import Tokenizer

FOOTER = "all rights reserved by the owners of this site"


def words(seed: int, n: int) -> list[str]:
    """Invented words."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(3, 6))) for _ in range(n)]


PASSAGE = " ".join(words(900, 14))
CLEAN = {i: " ".join(words(i, 70)) for i in range(12)}
TEXTS = {i: f"{text}\n{FOOTER}" for i, text in CLEAN.items()} | {
    20: " ".join(["Other", *words(0, 70)[1:]]),
    21: CLEAN[3],
    30: " ".join([*words(30, 40), PASSAGE.upper(), *words(31, 40)]),
    40: "spam " * 50,
    41: " ".join(f"{w}%%%" for w in words(41, 60)),
    42: None,
    43: "",
    44: "a b\n\na b\n a b",
    50: " ".join(words(50, 20_000)),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en" if i != 42 else None, f"site{i}", len(t or ""), "x") for i, t in TEXTS.items()]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long, `a.b` string"),
        "benchmark": ([(7, PASSAGE), (10, PASSAGE + " end"), (11, None)], "item_id long, text string"),
        "pages": (
            [(1, "http://A.example.com/en/1?q", "<p>x</p>"), (2, "https://b.net/es/", None), (3, None, None)],
            "page_id long, url string, html string",
        ),
        "labels": ([(i, int(i < 20), i % 2) for i in TEXTS], "doc_id long, quality int, toxic int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def token_ids(text: str | None) -> np.ndarray:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")


def assert_packed(rows, texts: dict) -> None:
    """Every text's tokens stand in pieces of up to 2,048, and the pieces fill their sequences without gaps."""
    expected = {}
    for key, text in texts.items():
        ids = token_ids(text)
        for n, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected[key, n] = (start, len(piece), zlib.crc32(piece.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048


def test_quality_verdicts(spark, folder):
    found = queries.quality_verdicts(spark, folder).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        text = TEXTS[r.doc_id] or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        repeated = {j for i in range(len(own) - 7) if windows[tuple(own[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if line.strip()]
        counts = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own))
        assert r.kept == (r.doc_id not in (40, 41, 42, 43, 44))


def test_packed_sequences(spark, folder):
    assert_packed(queries.packed_sequences(spark, folder).collect(), TEXTS)


def test_linked_documents(spark, folder):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.linked_documents(spark, folder).collect()}
    for key, text in TEXTS.items():
        own = lowered(text).split()
        size = len({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))}) if own else 0
        assert found[key] == (size, {20: 0, 21: 3}.get(key, key))


def test_benchmark_leaks(spark, folder):
    found = {r.doc_id: r for r in queries.benchmark_leaks(spark, folder).collect()}
    for key, text in TEXTS.items():
        r, items = found[key], "10,7" if key == 30 else ""
        n = len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)))
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == ((n, 14, 2, True) if key == 30 else (n, 0, 0, False))
        assert r.items_sha256 == hashlib.sha256(items.encode()).hexdigest()


def test_page_url_verdicts(spark, folder):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.page_url_verdicts(spark, folder).collect()}
    assert found == {
        1: ("a.example.com", "/en/1", "example.com/en/", "block"),
        2: ("b.net", "/es/", "net/es/", "block"),
        3: ("", "", None, "allow"),
    }


def test_reports_on_copies_and_boilerplate(spark, folder):
    cleaned = {r.doc_id: (r.text, r.lines_removed) for r in queries.documents_without_boilerplate(spark, folder).collect()}
    assert cleaned == {i: (CLEAN[i], 1) if i in CLEAN else (t, 0) for i, t in TEXTS.items()}
    paragraphs = {(r.doc_id, r.paragraph): r.kept for r in queries.paragraph_copies(spark, folder).collect()}
    assert {(0, 0), (20, 0), (3, 0), (21, 0), *((i, 1) for i in CLEAN)} <= set(paragraphs)
    assert paragraphs[0, 0] and not paragraphs[20, 0] and sum(paragraphs[i, 1] for i in CLEAN) == 1
    passages = {r.doc_id: (r.first, r.last) for r in queries.passage_copies(spark, folder).collect()}
    assert passages == {0: (1, 70), 20: (1, 70), 3: (0, 70), 21: (0, 70)}


def test_reports_with_one_row_per_document(spark, folder):
    replaced = {r.doc_id: (r.text, r.n_replaced) for r in queries.documents_with_surrogates(spark, folder).collect()}
    assert replaced == {i: (t, 0) for i, t in TEXTS.items()}
    graded = queries.document_grades(spark, folder).collect()
    drawn = queries.documents_like_benchmark(spark, folder).collect()
    assert sorted(r.doc_id for r in graded) == sorted(r.doc_id for r in drawn) == sorted(TEXTS)
    assert [r.rank for r in drawn if r["rank"]] == [1]  # a tenth of 17 texts with 20 words


def test_pipeline(spark, folder):
    assert_packed(corpus_pipeline.run(spark, folder).collect(), CLEAN | {50: TEXTS[50]})
