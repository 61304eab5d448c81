"""Enrichment joins on small inline frames: fan-out, NULL keys, placeholders, plans."""

from pyspark.sql import functions as F

from planlake.operators.enrich import enrich_table, lookups
from planlake.operators.gold import field_classes, plan_costsharing, plan_limits, with_field_classes
from planlake.operators.silver import silver_rows

DICT_SCHEMA = "file string, name string, title string, field_title string, json_question string, codes string, code_values string"


def dictionary(spark):
    rows = [
        ("PBP_X.txt", "pbp_x_type", "Type", "T", "What type?", "1", "HMO"),
        ("PBP_X.txt", "pbp_x_type", "Type B", "T", "What type?", "02", "PPO"),
        ("pbp_other.txt", "pbp_x_type", "Other", "O", "Other?", "1", "HMO-other"),
        ("pbp_x.txt", "pbp_x_flag_yn", "Flag", None, None, " 2 ", "No"),
        ("pbp_x.txt", "pbp_x_notes", "Notes", None, None, None, None),
    ]
    return spark.createDataFrame(rows, DICT_SCHEMA)


def wide(spark):
    rows = [("H0001_001_0", " 1 ", "2", "a note"), (None, "01", None, None), ("H0002_001_0", "3", " 2 ", None)]
    return spark.createDataFrame(rows, "bid_id string, pbp_x_type string, pbp_x_flag_yn string, pbp_x_notes string")


def test_fanout_null_keys_and_placeholder(spark):
    lk = lookups(dictionary(spark))
    out = enrich_table(wide(spark), "pbp_x", lk).collect()
    # 3 rows x 3 fields = 9 long rows; ' 1 ' and '01' each match two code entries (file ignored): +2
    assert len(out) == 11
    types = sorted((r.raw_value, r.bendict_value_decoded) for r in out if r.col_name == "pbp_x_type")
    assert types == [(" 1 ", "HMO"), (" 1 ", "HMO-other"), ("01", "HMO"), ("01", "HMO-other"), ("3", "novalue")]
    # metadata comes from one entry per (lower(file), name), never multiplying
    assert {r.bendict_title for r in out if r.col_name == "pbp_x_type"} <= {"Type", "Type B"}
    notes = [r for r in out if r.col_name == "pbp_x_notes"]
    assert all(r.bendict_code == "novalue" for r in notes)  # a NULL code never matches
    assert sorted(r.raw_value for r in notes) == ["a note", "novalue", "novalue"]


def test_placeholder_off_keeps_nulls(spark):
    lk = lookups(dictionary(spark))
    off = enrich_table(wide(spark), "pbp_x", lk, use_placeholder=False)
    on = enrich_table(wide(spark), "pbp_x", lk)
    filled = off.select(*[F.coalesce(c, F.lit("novalue")).alias(c) if c.startswith("bendict_") or c == "raw_value" else F.col(c) for c in off.columns])
    assert sorted(map(str, filled.collect())) == sorted(map(str, on.collect()))
    assert off.filter(F.col("raw_value").isNull()).count() == 3


def test_dictionary_joins_are_broadcast_and_native(spark, tmp_path):
    stored = str(tmp_path / "dictionary")  # a stored table has a known size
    dictionary(spark).write.parquet(stored)
    lk = lookups(spark.read.parquet(stored))
    silver = silver_rows({"pbp_x": wide(spark)}, lk)
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    costs = plan_costsharing(silver)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in costs and "ArrowEvalPython" not in costs


def test_classes_joined_by_field_equal_per_row_classes(spark):
    # Made-up silver rows: repeated field names, a NULL field name, mixed case.
    rows = [
        ("H0001_001_0", "pbp_b7_copay_amt_min", "10", "pbp_b7_enriched"),
        ("H0002_001_0", "pbp_b7_copay_amt_min", None, "pbp_b7_enriched"),
        ("H0001_001_0", "PBP_B16_COINS_PCT_MAX", "20", "pbp_b16_enriched"),
        ("H0001_001_0", "pbp_b16_maxenr_per_yn", "1", "pbp_b16_enriched"),
        ("H0003_002_1", None, "x", "pbp_b16_enriched"),
        ("H0003_002_1", "pbp_b16_limit_days", "3", "pbp_b16_enriched"),
    ]
    silver = spark.createDataFrame(rows, "bid_id string, col_name string, raw_value string, source_table string")
    joined = with_field_classes(silver, field_classes(silver))
    assert joined.count() == silver.count()
    assert plan_limits(joined).count() == 1
    for build in (plan_costsharing, plan_limits):
        per_row = sorted(map(str, build(silver).collect()))
        assert sorted(map(str, build(joined).collect())) == per_row
