"""Retrieval and approximate reports against brute-force statements."""

import math
import re
from collections import Counter
from planlake.plans import market, silver

# Made-up narrative texts for the test.
DOCS = [
    ("a", "Routine cleanings are covered twice per year in network."),
    ("b", "Dental cleanings cost $25 per visit; dentures need prior authorization."),
    ("c", "Meals are delivered after a hospital stay."),
    ("d", "Routine routine CLEANINGS, covered."),
    ("e", "Transportation to pharmacies is covered up to 12 trips."),
]
QUERY = "routine dental cleanings covered"


def brute_force(docs, query):
    toks = {d: [t for t in re.split(r"[^\w]+", text.lower()) if t] for d, text in docs}
    n = len(docs)
    df = Counter(t for ts in toks.values() for t in set(ts))
    idf = {t: math.log((n + 1) / (c + 1)) + 1 for t, c in df.items()}

    def vec(ts):
        tf = Counter(ts)
        w = {t: tf[t] * idf[t] for t in tf if t in idf}
        norm = math.sqrt(sum(v * v for v in w.values()))
        return {t: v / norm for t, v in w.items()}

    q = vec([t for t in re.split(r"[^\w]+", query.lower()) if t])
    scores = {d: sum(q.get(t, 0) * v for t, v in vec(ts).items()) for d, ts in toks.items()}
    return {d: s for d, s in scores.items() if s > 0}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_approximate_counts_are_within_five_percent(spark, sf001):
    exact = {(x.state, x.county_code): x.plans for x in market.county_plan_counts(spark, sf001).collect()}
    approx = {(x.state, x.county_code): x.plans for x in market.county_plan_counts_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    exact_p = {(x.source_table, x.col_name): x.distinct_values for x in silver.field_profile(spark, sf001).collect()}
    approx_p = {(x.source_table, x.col_name): x.distinct_values for x in silver.field_profile_approx(spark, sf001).collect()}
    assert set(exact_p) == set(approx_p)
    assert all(abs(approx_p[k] - v) <= 0.05 * v for k, v in exact_p.items())


def test_percentiles_are_within_one_percent_of_rank(spark, sf001):
    from planlake.functions.classify import coverage_type_py, unit_py
    from planlake.functions.values import amount
    from planlake.plans.gold import costsharing_rows

    rows = costsharing_rows(spark, sf001, keep=lambda c: coverage_type_py(c) == "copay" and unit_py(c) == "amount")
    values = {}
    for x in rows.select("service_category", "col_name", amount("raw_value").alias("v")).filter("v IS NOT NULL").collect():
        values.setdefault((x.service_category, x.col_name), []).append(float(x.v))
    for x in market.copay_percentiles_approx(spark, sf001).collect():
        vs = sorted(values[(x.service_category, x.col_name)])
        assert x.n == len(vs)
        for p, got in ((0.5, x.p50), (0.9, x.p90)):
            ranks = [i for i, v in enumerate(vs, start=1) if v == got]
            target = p * len(vs)
            assert ranks and min(abs(rk - target) for rk in range(min(ranks) - 1, max(ranks) + 1)) <= 0.01 * len(vs) + 1
