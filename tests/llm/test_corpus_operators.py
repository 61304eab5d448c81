"""Each corpus operator against a plain restatement of what it returns, on small invented rows."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from planlake.llm import (
    decontaminate,
    line_spread,
    ngram_join,
    ordinal_quality,
    packing,
    paragraph_dedup,
    quality_rules,
    suffix_dedup,
    surrogates,
    tokens,
    url_templates,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string"
ODD = [(None, "a row without id", None, None, None, None), (900, None, None, "s1", 0, "x"), (901, "", "en", None, 0, "x")]


def words(seed: int, n: int) -> list[str]:
    """Invented words."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: exact and near copies, a shared passage, junk, one very long text, and odd rows."""
    base, passage = words(1, 120), " ".join(words(2, 60))
    texts = {i: " ".join(words(10 + i, 80)) for i in range(8)}
    texts |= {20: " ".join(base), 21: " ".join(base), 22: " ".join([*base[:60], "Changed", *base[61:]])}
    texts |= {23: " ".join(["x", *base[:100], "other", *base[101:]]), 24: "\n".join([texts[0], passage]), 25: f"{passage}\n{texts[1]}"}
    texts |= {30: " ".join(words(3, 30_000)), 31: "one two", 32: "One  two", 33: "spam " * 50, 34: " ".join(f"{w}%%%" for w in words(4, 60))}
    made = [(i, t, "en", f"s{i % 3}", len(t), "x") for i, t in texts.items()]
    return [*made, made[3], *ODD]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def linked(rows, threshold=75):
    """(id, size, smallest linked id) by comparing all pairs."""
    sets = []
    for _, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= threshold * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (key, *_), g in zip(rows, group, strict=True):
        if key is not None:
            least[g] = min(key, least.get(g, key))
    return [(key, len(s), least.get(g)) for (key, *_), s, g in zip(rows, sets, group, strict=True)]


@pytest.mark.parametrize("sizes", [{}, {"part_size": 500, "group_size": 300}])
def test_similar_documents_equal_all_pairs(docs, rows, sizes):
    found = [tuple(r) for r in ngram_join.similar_documents(docs, **sizes).collect()]
    assert sorted(found, key=str) == sorted(linked(rows), key=str)
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_links_over_words_that_many_documents_share(spark):
    common = words(1, 100)
    made = [(i, " ".join([*common, *words(500 + i, i)]), "en", "s", 0, "x") for i in range(45)]
    made += [(100 + i, " ".join([*common[i:], *words(700 + i, 12)]), "en", "s", 0, "x") for i in range(0, 60, 4)]
    found = [tuple(r) for r in ngram_join.similar_documents(spark.createDataFrame(made, SCHEMA), part_size=700).collect()]
    assert sorted(found) == sorted(linked(made)) and len({c for _, _, c in found}) > 1


def test_one_document_of_each_group_stays(docs, rows):
    kept = {r.doc_id for r in ngram_join.keep_one_each(docs).collect()}
    assert kept == {c if key is not None else None for key, _, c in linked(rows)}


def test_quality_measures_and_columns(docs, rows):
    found = {r.doc_id: r for r in quality_rules.judge(docs, "verdict").collect()}
    for key, text, *_ in rows:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        repeated = {j for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        v = found[key].verdict
        assert (v.n_words, v.word_chars, v.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert v.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
    assert found[0].verdict.kept and not found[33].verdict.kept and not found[34].verdict.kept
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and kept.filter("doc_id = 0 and quality = 'x'").count() == 1
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_what_is_usual_in_one_source_is_rejected_in_another(spark):
    def text(seed: int, marked: int) -> str:
        return " ".join(f"{w}%" if i < marked else w for i, w in enumerate(words(seed, 60)))

    made = [(i, text(i, i % 30), "en", "tables") for i in range(90)] + [(100 + i, text(i, 0), "en", "prose") for i in range(90)]
    made += [(1000, text(999, 25), "en", "tables"), (1001, text(999, 25), "en", "prose")]
    judged = quality_rules.judge(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in judged.filter("not quality.kept").collect()] == [1001]


def test_small_sources_of_a_large_corpus_have_own_limits(spark):
    source = "case when id < 50 then 'small' else 'large' end as source"
    measured = spark.range(600_000).selectExpr("'en' as lang", source, *[f"0.1D as {name}" for name in quality_rules.SLACK])
    keys, limits = quality_rules.adaptive_limits(measured)[0]
    assert keys == ["lang", "source"] and {r.source for r in limits.collect()} == {"small", "large"}


def test_quality_verdicts_do_not_depend_on_the_join(docs, monkeypatch):
    monkeypatch.setattr(quality_rules, "MIN_DOCS", 2)
    expected = sorted(map(str, quality_rules.judge(docs).collect()))
    monkeypatch.setattr(quality_rules, "BROADCAST_GROUPS", 0)
    assert sorted(map(str, quality_rules.judge(docs).collect())) == expected


def test_lines_on_many_sites_go(spark):
    unique = [" ".join(words(100 + i, 30)) for i in range(12)]
    made = [(i, f"{text}\nall rights reserved\nseen twice {i % 6}", f"site{i}") for i, text in enumerate(unique)]
    made += [(50 + i, "all rights reserved", f"site{i}") for i in range(2)] + [(None, None, None), (60, "", None)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    found = {r.doc_id: (r.text, r.lines_removed) for r in line_spread.remove_boilerplate(docs).collect()}
    assert all(found[i] == (f"{text}\nseen twice {i % 6}", 1) for i, text in enumerate(unique))
    assert found[50] == ("all rights reserved", 0)  # nothing would be left of it
    assert found[None] == (None, 0) and found[60] == ("", 0)


def test_boilerplate_goes_from_short_pages_but_copies_stay(spark):
    menu, copied = "home news contact imprint privacy terms", "\n".join(" ".join(words(i, 12)) for i in range(3))
    made = [(i, f"{menu}\nitem {i}", f"site{i}") for i in range(40)] + [(100 + i, copied, f"site{i}") for i in range(40)]
    made.append((200, f"{copied}\nan addition", "site1"))
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    found = {r.doc_id: (r.text, r.lines_removed) for r in line_spread.remove_boilerplate(docs).collect()}
    assert all(found[i] == (f"item {i}", 1) and found[100 + i] == (copied, 0) for i in range(40))
    assert found[200] == (f"{copied}\nan addition", 0)


def test_leaks_equal_a_search_of_every_window(spark, docs, rows):
    long = " ".join(words(2, 60)[20:45])
    items = [(1, long), (2, long.upper()), (3, "One, TWO!"), (4, " ".join(words(99, 30))), (5, None), (6, "..."), (None, long)]
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r.leak for r in decontaminate.contamination(docs, asked).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t or ""))
    for key, text, *_ in rows:
        own, hit, ids = split(text), set(), set()
        for item, asked_text in items:
            w = split(asked_text)
            n = min(10, len(w))
            for i in range(len(w) - n + 1 if n else 0):
                for j in range(len(own) - n + 1):
                    if own[j : j + n] == w[i : i + n]:
                        hit.update(range(j, j + n))
                        ids.add(item)
        assert (found[key].n_words, found[key].n_hit) == (len(own), len(hit))
        assert found[key]["items"] == sorted(str(i) for i in ids if i is not None)
    assert decontaminate.without_leaks(docs, asked.limit(0)).count() == docs.count()
    assert {r.doc_id for r in decontaminate.without_leaks(docs, asked).collect()}.isdisjoint({24, 25, 31, 32})


def test_packing_is_a_round_trip(docs, rows, monkeypatch):
    import os

    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokens.token_pieces(docs, file, 128)
    assert pieces.columns == ["id", "piece", "start", "length", "ids"]
    packed = packing.pack(pieces, 128).toPandas()
    whole = Tokenizer.from_file(file)
    expected = Counter()
    for key, text, *_ in rows:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        expected.update((key, i // 128, zlib.crc32(ids[i : i + 128].tobytes())) for i in range(0, len(ids), 128))
    found = Counter((None if np.isnan(r.id) else int(r.id), r.piece, zlib.crc32(r.ids)) for r in packed.itertuples())
    assert found == expected
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 128 and list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 128) + 1
    assert packing.pack(pieces.limit(0), 128).count() == 0


def test_unusual_characters_are_tokenized_as_by_the_tokenizer(spark):
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encode = tokens.word_cached_encoder(f.read())
    for text in ["It's MY dog's 42nd “Été” — straße", "ΟΔΟΣ Σ", "été", "a\x1cb c", "<|endoftext|> x", "İstanbul ǅ", "x²½ª don't"]:
        whole = tokens.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_words_go_to_the_model_alone(monkeypatch):
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    text = "Rare wörds, l'été's (don't) 42nd\xa0x—y\n ''s " + "ab1," * 40
    expected = tokens.Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    tokens.word_cached_encoder.cache_clear()
    monkeypatch.setattr(tokens, "_ids", None)  # the slow way, for whole texts
    for _ in range(2):
        assert np.frombuffer(tokens.word_cached_encoder(definition)(text), "<u4").tolist() == expected


@pytest.mark.parametrize("sorted_together", [suffix_dedup.SORTED_TOGETHER, 2, 1])
def test_repeated_passages_equal_repeated_windows(docs, rows, monkeypatch, sorted_together):
    monkeypatch.setattr(suffix_dedup, "SORTED_TOGETHER", sorted_together)
    windows = defaultdict(set)
    texts = {key: (text or "").split() for key, text, *_ in rows if key is not None}
    for key, w in texts.items():
        for i in range(len(w) - 49):
            windows[tuple(w[i : i + 50])].add((key, i))
    expected = {(key, j) for at in windows.values() if len(at) > 1 for key, i in at for j in range(i, i + 50)}
    found = suffix_dedup.repeated_passages(docs).collect()
    assert {(r.id, j) for r in found for j in range(r.first, r.last)} == expected
    assert suffix_dedup.repeated_passages(docs.limit(0)).count() == 0


def test_passages_between_partial_copies_are_found(spark):
    """Invented texts: two share 50 words, and 80 others share the middle of these and one side only."""
    left, middle, right = words(50, 15), words(51, 20), words(52, 15)
    both = [*left, *middle, *right]
    made = [(900, " ".join([*words(1, 40), *both, *words(2, 40)])), (901, " ".join([*words(3, 40), *both, *words(4, 40)]))]
    for i in range(80):
        n = i % 14 + 1
        part = [*words(100 + i, 40), *left[-n:], *middle, *right] if i % 2 else [*left, *middle, *right[:n], *words(200 + i, 40)]
        made.append((i, " ".join([*words(300 + i, 20), *part, *words(400 + i, 20)])))
    found = suffix_dedup.repeated_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {(r.id, r.first, r.last) for r in found if r.id >= 900} == {(900, 40, 90), (901, 40, 90)}


def test_repeated_paragraphs(docs):
    found = {(r.id, r.paragraph): r for r in paragraph_dedup.repeated_paragraphs(docs).collect()}
    long = {(0, 0), (24, 0), (24, 1), (25, 0), (1, 0), (25, 1), (20, 0), (21, 0), (22, 0), (23, 0)}
    assert set(found) == {*long, (31, 0), (32, 0)}
    assert {k for k, r in found.items() if r.kept} == {(0, 0), (1, 0), (24, 1), (20, 0), (31, 0)}


def test_only_texts_with_candidates_are_read_again(spark, docs, monkeypatch):
    texts = spark.range(1000).selectExpr("id", "'a text' AS text")
    found = [r.id for r in paragraph_dedup._named_texts(texts, spark.createDataFrame([(7,), (900,)], "id long")).collect()]
    assert {7, 900} <= set(found) and len(found) < 10
    whole = {tuple(r) for r in paragraph_dedup.repeated_paragraphs(docs).collect()}
    monkeypatch.setattr(paragraph_dedup, "FILTER_BITS", 64)  # so few that most texts pass
    assert {tuple(r) for r in paragraph_dedup.repeated_paragraphs(docs).collect()} == whole


def test_short_paragraphs_repeat_too(spark):
    made = [(1, "Contents\n\na line of seven words in all"), (2, "a line of seven words in all\n \nother"), (3, "contents")]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    found = {(r.id, r.paragraph, r.n_words, r.kept) for r in paragraph_dedup.repeated_paragraphs(docs).collect()}
    assert found == {(1, 0, 1, True), (3, 0, 1, False), (1, 2, 7, True), (2, 0, 7, False)}


def test_surrogates_are_consistent_and_distinct(spark):
    # Personal data made up for the test.
    made = [(i, f"write to user{i % 7}@mail.com or +1 (017) 555-77{i % 7}0, Mrs. Anna Bell{'abcdefg'[i % 7]}") for i in range(14)]
    docs = spark.createDataFrame([*made, (20, None), (21, "nothing here")], "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert found[20].text is None and found[21].text == "nothing here" and found[0].n_replaced == 3
    assert all(found[i].text == found[i + 7].text for i in range(7)) and len({found[i].text for i in range(7)}) == 7
    assert not any(re.search("user|555-77|Anna Bell", found[i].text) for i in range(14))
    assert re.fullmatch(r"write to \S+@\S+ or \+1 \(\d{3}\) \d{3}-\d{4}, Mrs\. [A-Z]\w+ [A-Z]\w+", found[0].text)


def test_more_names_than_short_surrogates(spark, monkeypatch):
    monkeypatch.setitem(surrogates._SYLLABLES, "latin", "ba lo")
    made = [("name", f"Name{a}{b}", None) for a in "abcdefghij" for b in "abcdefghij"]
    found = surrogates.assign_surrogates(spark.createDataFrame(made, "kind string, canon string, gender string"), "key").collect()
    assert len({r.surrogate for r in found}) == len({r.canon for r in found}) == 100


def test_names_are_followed_through_a_text(spark):
    # People made up for the test.
    made = [
        (1, "Dr Anna Weber came. Weber said that Anna, or Frau Weber, will stay. Weberei"),
        (2, "Mr Will Smith will go. Will Mr Smith return? Smith's will."),
        (3, "Weber is no name here"),
    ]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    given, family = re.match(r"Dr (\w+) (\w+) came", found[1].text).groups()
    assert found[1].text == f"Dr {given} {family} came. {family} said that {given}, or Frau {family}, will stay. Weberei"
    assert (given, family) != ("Anna", "Weber") and found[1].n_replaced == 4
    given, family = re.match(r"Mr (\w+) (\w+) will", found[2].text).groups()
    assert found[2].text == f"Mr {given} {family} will go. Will Mr {family} return? {family}'s will."
    assert found[3].text == made[2][1]


def test_phones_of_many_countries_are_replaced(spark):
    # Numbers made up for the test.
    phones = ["+44 20 7946 0958", "+49 30 12345678", "06 12 34 56 78", "+44 (0)20 7946 0958", "030 12345678", "555.123.4567"]
    docs = spark.createDataFrame([(p, f"call {p} now") for p in phones], "phone string, text string")
    for r in surrogates.replace_personal_data(docs, "key").collect():
        assert r.n_replaced == 1 and r.phone not in r.text
        assert re.sub(r"\d", "0", r.text) == re.sub(r"\d", "0", f"call {r.phone} now")


def test_url_rules_and_templates(spark):
    rules = [("allow", "com/"), ("block", "bad.com/x/"), ("allow", "www.bad.com/x/")]
    urls = ["http://A.com/x", "https://m.bad.com/x/1?y", "http://www.bad.com/x/2", "http://bad.org", "no url", None, "http://com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.url_check for r in url_templates.judge_urls(pages, rules).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(7)] == [
        ("a.com", "/x", "com/"),
        ("m.bad.com", "/x/1", "bad.com/x/"),
        ("www.bad.com", "/x/2", "www.bad.com/x/"),
        ("bad.org", "", None),
        ("", "", None),
        ("", "", None),
        ("com", "", None),
    ]
    assert [found[i].verdict for i in range(5)] == ["allow", "block", "allow", "allow", "allow"]


def test_urls_are_blocked_only_by_labels_of_their_own_template(spark):
    urls = [*[f"http://a.net/es/{i}" for i in range(40)], "http://a.net/en/1", "http://a.net/de/x/2"]
    urls += [*[f"http://b.net/p/1{i}" for i in range(40)], "http://b.net/p/2"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r.url: r.url_check for r in url_templates.judge_urls(pages, [("block", "net/es/"), ("block", "b.net/p/1")]).collect()}
    assert [found[u].verdict for u in ("http://a.net/en/1", "http://a.net/de/x/2", "http://b.net/p/2")] == ["allow", "allow", "block"]
    assert found["http://a.net/en/1"].blocked_share == url_templates.PRIOR_SHARE


def smoothed(levels: list[tuple[int, int]]) -> float:
    """The blocked share of a template from (blocked, labelled) of its host, its first segment and itself."""
    share = url_templates.PRIOR_SHARE
    for bad, n in levels:
        own = (bad + 5 * share) / (n + 5)
        if abs(own - share) > 2 * ((share * (1 - share) / n) ** 0.5 + 1 / (n + 1)):
            share = own
    return min(share, levels[-1][0] / levels[-1][1])


def test_templates_of_poor_pages_are_blocked(spark):
    def page(i: int, poor: bool) -> str:
        text = "buy now" if poor else " ".join(words(i, 60))
        return f"<html><script>var a = '{' '.join(words(i, 40))}';</script><STYLE>p {{}}</STYLE><p class='x'>{text}</p>"

    made = [(f"http://a.org/tag/{i}", page(i, i % 10 > 0)) for i in range(40)]
    made += [(f"http://a.org/news/{i}", page(i, i % 10 == 0)) for i in range(60)]
    made += [("http://a.org/tag/900", None), ("http://a.org/news/900", None), ("http://a.org/other/1", None)]
    made += [("http://a.org/news/901", f"<p>{'the same eight words over and over again ' * 9}</p>")]
    pages = spark.createDataFrame(made, "url string, html string")
    found = {r.url: r.url_check for r in url_templates.judge_urls(pages, [], html="html").collect()}
    tag, news = found["http://a.org/tag/900"], found["http://a.org/news/900"]
    assert (tag.verdict, news.verdict, found["http://a.org/other/1"].verdict) == ("block", "allow", "allow")
    assert tag.blocked_share == pytest.approx(smoothed([(43, 101), (36, 40), (36, 40)]))
    assert news.blocked_share == pytest.approx(smoothed([(43, 101), (7, 61), (7, 61)]))
    assert url_templates.judge_urls(pages.limit(0), [], html="html").count() == 0


def test_grades_on_held_out_texts(spark):
    marks = {0: "awful", 1: "fair", 2: "fine"}
    made = [(i, " ".join([*words(i, 30), *[marks[i % 3]] * 2]), i % 3) for i in range(2400)]
    docs = spark.createDataFrame([*made, (5000, None, None)], "doc_id long, text string, grade int")
    model = ordinal_quality.fit_sample(docs.filter("doc_id < 2000"), docs.select("doc_id", "grade"))
    assert (np.diff(model.thresholds) >= 0).all()
    graded = ordinal_quality.grade(docs.filter("doc_id >= 2000").withColumnRenamed("grade", "truth"), model, wanted=2)
    found = graded.select("truth", "grade.*").toPandas()
    known = found.dropna()
    assert (known.selected == (known.truth == 2)).mean() > 0.95 and len(found) == 401
