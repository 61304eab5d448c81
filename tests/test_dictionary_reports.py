"""Dictionary, quarantine and cost-sharing reports against plain Python over the same tables."""

import re
from collections import Counter, defaultdict

import pytest

from compare import duck
from planlake.config import BENEFIT_TABLES, DICTIONARY_TABLE, LANDING_TABLES
from planlake.plans import dictionary, gold, quality, runs, silver
from planlake.sources.tables import read_table_with_positions


def canon(text):
    if text is None:
        return None
    text = text.strip(" ").upper()
    return f"0{text}" if re.fullmatch("[0-9]", text) else text


@pytest.fixture(scope="module")
def tables(odd):
    """Table name -> (columns, rows as text)."""
    con, found = duck(odd), {}
    for name in BENEFIT_TABLES:
        rows = con.sql(f"SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {name}")
        found[name] = (con.sql(f"SELECT * FROM {name}").columns, rows.fetchall())
    return found


@pytest.fixture(scope="module")
def entries(odd):
    rel = duck(odd).sql(f"SELECT * FROM {DICTIONARY_TABLE}")
    return [dict(zip(rel.columns, row)) for row in rel.fetchall()]


def value_places(columns):
    return [(i, c) for i, c in enumerate(columns) if c.lower() not in ("bid_id", "filename")]


def test_coverage_and_header_drift(spark, odd, tables, entries):
    described = {(e["file"].lower(), e["name"]) for e in entries if e["file"] and e["name"]}
    coded = {e["name"] for e in entries if e["codes"] is not None}
    covered, drift = set(), set()
    for t, (columns, rows) in tables.items():
        names = {c for _, c in value_places(columns)}
        for i, c in value_places(columns):
            covered.add((t, c, (f"{t}.txt", c) in described, c in coded, len(rows), sum(r[i] is not None for r in rows)))
        known = {n for f, n in described if f == f"{t}.txt" and n.lower() not in ("bid_id", "filename")}
        drift |= {(t, n, n in names, n in known) for n in names | known}
    assert {tuple(r) for r in dictionary.coverage(spark, odd).collect()} == covered
    assert Counter(map(tuple, dictionary.header_drift(spark, odd).collect())) == Counter(drift)


def test_fanout_counts_every_matching_entry(spark, odd, tables, entries):
    meanings = defaultdict(list)
    for e in entries:
        if e["name"] is not None and e["codes"] is not None:
            meanings[e["name"], canon(e["codes"])].append(e["code_values"])
    cells = Counter((t, c, canon(r[i])) for t, (columns, rows) in tables.items() for i, c in value_places(columns) for r in rows)
    expected = {
        (f"{t}.txt", c, v, n, n * len(m), len(m), len(set(m) - {None}))
        for (t, c, v), n in cells.items() if len(m := meanings.get((c, v), [])) >= 2
    }
    assert expected and {tuple(r) for r in dictionary.fanout(spark, odd).collect()} == expected


def test_limits_stand_with_their_periods(spark, odd, tables, entries):
    periods = defaultdict(set)
    for e in entries:
        if e["codes"] is not None and e["code_values"] is not None:
            periods[e["name"], canon(e["codes"])].add(e["code_values"])
    expected = Counter()
    for t, (columns, rows) in tables.items():
        bid = [c.lower() for c in columns].index("bid_id")
        for i, c in value_places(columns):
            partner = "_per".join(c.rsplit("_num", 1))
            if "_num" not in c or partner not in columns:
                continue
            j = columns.index(partner)
            for r in rows:
                if r[i] is not None or r[j] is not None:
                    times = int(r[i]) if r[i] and re.fullmatch(" *[0-9]+ *", r[i]) else None
                    code = canon(r[j])
                    expected[t, r[bid], c, times, code, min(periods.get((partner, code), {None}))] += 1
    assert expected and Counter(map(tuple, dictionary.limits_with_period(spark, odd).collect())) == expected


def test_metadata_comes_whole_from_one_entry(spark, odd, tables, entries):
    texts = defaultdict(set)
    for e in entries:
        texts[e["file"] and e["file"].lower(), e["name"]].add((e["title"], e["field_title"], e["json_question"]))
    found = [tuple(r) for r in silver.metadata_lookup(spark, odd).collect()]
    assert len(found) == len({r[:2] for r in found}) and all(r[2:] in texts[r[:2]] for r in found)
    assert {r[:2] for r in found if None not in r[:2]} == {k for k in texts if None not in k}

    upper, lower = (dictionary.field_search(spark, odd, term).collect() for term in ("COPAY", "copay"))
    assert Counter(upper) == Counter(lower) == Counter(r for r in found if any("copay" in (x or "").lower() for x in r[2:]))

    joined = silver.rows_with_metadata(spark, odd)
    counts = joined.groupBy("filename", "col_name", "bendict_title", "bendict_field_title", "bendict_json_question").count().collect()
    lookup = {r[:2]: r[2:] for r in found if None not in r[:2]}
    expected = {(f"{t}.txt", c, *lookup.get((f"{t}.txt", c), (None,) * 3), len(rows)) for t, (columns, rows) in tables.items() for _, c in value_places(columns)}
    assert {tuple(r) for r in counts} == expected


def test_malformed_ids_are_set_apart(spark, odd):
    def valid(bid):
        return bid is not None and re.fullmatch("[HRE][0-9]{4}_[0-9]{3}_[0-9]{1,3}", bid)

    expected = set()
    for t in LANDING_TABLES:
        df = read_table_with_positions(spark, odd, t)
        bid = next(c for c in df.columns if c.lower() == "bid_id")
        for line, text in df.select("line_no", bid).collect():
            if not valid(text):
                mended = text.strip(" ").upper() if text is not None and valid(text.strip(" ").upper()) else None
                expected.add((t, line, text, mended, "null" if text is None else "format" if mended else "incomplete"))
    columns = ("table_name", "line_no", "bid_id", "normalised", "reason")
    assert expected and {tuple(r) for r in runs.bid_id_quarantine(spark, odd).select(*columns).collect()} == expected


def test_views_of_cost_sharing(spark, odd):
    everything = gold.costsharing_rows(spark, odd).select(*gold.contract_copay_lookup(spark, odd).columns).checkpoint()
    header = everything.filter("service_category = 'pbp_section_a_enriched'")
    benefits = gold.benefit_section_costsharing(spark, odd).select(*everything.columns)
    assert header.count() and benefits.union(header).exceptAll(everything).isEmpty()
    assert benefits.count() + header.count() == everything.count()

    sizes = Counter({r.contract_id: r["count"] for r in everything.groupBy("contract_id").count().collect() if r.contract_id is not None})
    busiest = min(c for c in sizes if sizes[c] == max(sizes.values()))
    of_one = everything.filter((everything.contract_id == busiest) & (everything.coverage_type == "copay"))
    assert Counter(gold.contract_copay_lookup(spark, odd).collect()) == Counter(of_one.collect())


def test_unpivot_keeps_every_cell(spark, odd):
    assert {r.status for r in quality.unpivot_parity(spark, odd).collect()} == {"PASS"}
