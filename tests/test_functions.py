"""Column functions on small inline inputs, including odd values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from planlake.functions.classify import (
    coverage_type, coverage_type_py, metric, metric_py, unit, unit_py, value_kind, value_kind_py,
)
from planlake.functions.ids import normalise_bid_id, split_bid_id
from planlake.functions.values import amount, canon, clean_col_name, parse_date


def one_col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_canon(spark):
    cases = {" 1 ": "01", "01": "01", "a": "A", "\t1": "\t1", "10": "10", "": "", None: None, " y ": "Y", "ä": "Ä"}
    got = dict(one_col(spark, list(cases)).select("x", canon(F.col("x")).alias("c")).collect())
    assert got == cases


def test_canon_is_idempotent(spark):
    df = one_col(spark, [" 1 ", "7", "x", None, " 2 ", "007"])
    once = df.select(canon(F.col("x")).alias("c"))
    assert once.select(canon(F.col("c"))).collect() == once.collect()


def test_amount(spark):
    cases = {
        "$1,250": Decimal("1250.00"), "20%": Decimal("20.00"), " 50 ": Decimal("50.00"), "50.00": Decimal("50.00"),
        "N/A": None, "1,25": None, "novalue": None, None: None, "varies": None, "2.0": Decimal("2.00"),
        "$12,345,678.5": Decimal("12345678.50"), "1.234": None, "-5": None,
    }
    got = dict(one_col(spark, list(cases)).select("x", amount("x").alias("v")).collect())
    assert got == cases


def test_parse_date(spark):
    import datetime as dt

    cases = {
        "2025-03-04": dt.date(2025, 3, 4), "03/04/2025": dt.date(2025, 3, 4), "2025-03-04 00:00:00": dt.date(2025, 3, 4),
        " 2025-03-04 ": dt.date(2025, 3, 4), "2025-02-30": None, "13/01/2025": None, "2025-03-04 10:00:00": None,
        "soon": None, None: None,
    }
    got = dict(one_col(spark, list(cases)).select("x", parse_date("x").alias("d")).collect())
    assert got == cases


def test_split_bid_id(spark):
    df = one_col(spark, ["H0028_001_0", "H0028_001", "H0028", None, " h1234_017_0 ", "H1_2_3_4"], "bid_id")
    got = {r.full_bid_id: (r.contract_id, r.plan_number, r.segment_id) for r in df.select(*split_bid_id("bid_id")).collect()}
    assert got == {
        "H0028_001_0": ("H0028", "001", "0"), "H0028_001": ("H0028", "001", None), "H0028": ("H0028", None, None),
        None: (None, None, None), " h1234_017_0 ": (" h1234", "017", "0 "), "H1_2_3_4": ("H1", "2", "3"),
    }


def test_normalise_bid_id(spark):
    df = one_col(spark, [" h1234_017_0 ", "H1234_017", None, "X1234_017_0", "H1234_017_0"])
    got = dict(df.select("x", normalise_bid_id(F.col("x")).alias("n")).collect())
    assert got == {" h1234_017_0 ": "H1234_017_0", "H1234_017": None, None: None, "X1234_017_0": None, "H1234_017_0": "H1234_017_0"}


NAMES = [
    "admin", "x_admin", "_min", "min", "pbp_MIN_x", "xamt", "amt", "a_per_d", "a_perxd", "byn", "yn", "a_min_max_yn",
    "x_COPAY", "a_needed_yn", "excluded", "limit_copay", "limit_ded", "coins_limit", "maxplan", "zzz",
    "PBP_B10A_COINS_MIN_PCT", "pbp_b10_limit_unit_per_d", "pbp_b10_maxenr_per", "pbp_d_maxenr_oopc_amt",
]


def test_classifiers_match_python_statements(spark):
    df = one_col(spark, NAMES, "col_name")
    rows = df.select(
        "col_name", coverage_type().alias("c"), metric().alias("m"), unit().alias("u"), value_kind().alias("k")
    ).collect()
    for r in rows:
        assert r.c == coverage_type_py(r.col_name)
        assert r.m == metric_py(r.col_name)
        assert r.u == unit_py(r.col_name)
        assert r.k == value_kind_py(r.col_name)


@pytest.mark.parametrize("name,expected", [
    ("PBP_B10A_COINS_MIN_PCT", ("coinsurance", "value", "other")),
    ("pbp_b10_admin_code", ("other", "min", "other")),
    ("pbp_b10_auth_yn", ("other", "yn", "flag")),
    ("pbp_b10_copay_max_amt", ("copay", "max", "amount")),
    ("pbp_b10_excluded_note", ("deductible", "value", "other")),
    ("pbp_b10_limit_pct", ("limit", "value", "percent")),
    ("pbp_b10_limit_unit_per_d", ("limit", "value", "per_day")),
    ("pbp_b10_maxenr_per", ("max_plan", "max", "per")),
    ("limit_copay", ("copay", "value", "other")),
    ("yn", ("other", "value", "other")),
    ("byn", ("other", "yn", "flag")),
    ("amt", ("other", "value", "other")),
])
def test_classification_examples(name, expected):
    assert (coverage_type_py(name), metric_py(name), unit_py(name)) == expected


def test_clean_col_name(spark):
    df = one_col(spark, ["pbp_b10b_limit_trips_num", "PBP_B13C_MEAL_DESC", "other_name"], "c")
    got = [r[0] for r in df.select(clean_col_name("c")).collect()]
    assert got == ["limit trips num", "meal desc", "other name"]
