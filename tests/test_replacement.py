"""Table replacement, change detection and landing listing."""

import pytest
from planlake.plans import pipeline as p
from planlake.plans.lake import new_lake
from planlake.sources.landing import list_landing
from pyspark.sql import functions as F


def test_a_failed_rewrite_keeps_the_old_table(spark):
    lake = new_lake(spark, "replace")
    lake.overwrite("silver", "t", spark.range(3).toDF("a"))
    with pytest.raises(Exception, match="broken on purpose"):
        lake.overwrite("silver", "t", spark.range(5).select(F.raise_error(F.lit("broken on purpose")).cast("int").alias("b")))
    assert lake.table("silver", "t").count() == 3
    lake.overwrite("silver", "t", spark.range(4).toDF("b"))
    assert lake.table("silver", "t").columns == ["b"] and lake.table("silver", "t").count() == 4
    assert lake.tables("silver") == ["t"]


def test_readers_never_miss_a_table_that_is_replaced(spark):
    lake = new_lake(spark, "versions")
    lake.overwrite("silver", "t", spark.range(3).toDF("a"))
    started = lake.table("silver", "t")
    assert lake.overwrite("silver", "t", lake.table("silver", "t").union(started)) == 6
    assert started.count() == 3 and lake.table("silver", "t").count() == 6
    lake.overwrite("silver", "t", spark.range(2).toDF("a"))
    assert len([t for t in lake.tables("store") if t.startswith("silver_t__")]) == 2


def test_tables_are_stored_in_little_space(spark):
    lake = new_lake(spark, "codec")
    lake.overwrite("silver", "t", spark.range(3).toDF("a"))
    lake.append("silver", "t", spark.range(3).toDF("a"))
    lake.append("gold", "plan_master", spark.createDataFrame([("H1", "x")], "contract_id string, source_table string"))
    lake.replace_part("gold", "u", spark.range(3).toDF("a"), "part", "x")
    lake.replace_part("gold", "u", spark.range(4).toDF("a"), "part", "x")
    files = [f for t in (("silver", "t"), ("gold", "plan_master"), ("gold", "u")) for f in lake.table(*t).inputFiles()]
    assert len(files) > 3 and all(".zstd." in f for f in files)


def test_appended_columns_leave_old_files_as_they_are(spark):
    lake = new_lake(spark, "append")
    lake.overwrite("gold", "t", spark.createDataFrame([(1, "x")], "a int, part string"), partition_by=["part"])
    before = set(lake.table("gold", "t").inputFiles())
    assert lake.append("gold", "t", spark.createDataFrame([("new", "y", 2)], "b string, part string, A int")) == 1
    assert before < set(lake.table("gold", "t").inputFiles())
    assert lake.append("gold", "t", spark.createDataFrame([(3,)], "a int")) == 1
    assert {(r.a, r.b, r.part) for r in lake.table("gold", "t").collect()} == {(1, None, "x"), (2, "new", "y"), (3, None, None)}


def test_gold_tables_have_their_documented_columns(spark):
    lake = new_lake(spark, "order")
    ids = ["contract_id", "plan_number", "segment_id", "full_bid_id"]
    assert lake.table("gold", "plan_limits").columns == [*ids, "service_category", "col_name", "limit_type", "raw_value", "last_updated"]
    lake.overwrite("gold", "plan_limits", lake.table("gold", "plan_limits"), partition_by=["service_category"])
    assert lake.table("gold", "plan_limits").columns[4] == "service_category"


def test_a_rewritten_table_counts_as_changed(spark):
    lake = new_lake(spark, "changes")
    for name in ("pbp_a", "pbp_b"):
        lake.overwrite("bronze", name, spark.createDataFrame([("H1_001_0", "1")], "bid_id string, pbp_x string"))
    p.record_sources(lake, p.bronze_versions(lake, ["pbp_a", "pbp_b"]))
    assert p.changed_tables(lake) == []
    lake.overwrite("bronze", "pbp_b", lake.table("bronze", "pbp_b"))
    lake.overwrite("bronze", "pbp_c", lake.table("bronze", "pbp_b"))
    assert p.changed_tables(lake) == ["pbp_b", "pbp_c"]


def test_empty_landing_files_are_listed(spark, tmp_path):
    for name, text in (("a.txt", "bid_id\tx\n1\t2\n"), ("empty.txt", ""), ("b.TXT", "x"), ("c.csv", "x")):
        (tmp_path / name).write_text(text)
    assert sorted(r.path.rsplit("/", 1)[1] for r in list_landing(spark, str(tmp_path)).collect()) == ["a.txt", "empty.txt"]
