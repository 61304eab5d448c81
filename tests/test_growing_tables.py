"""Tables that grow over loads: changed landing files, plan years, profiles, the load log and published gold."""

from datetime import datetime

from planlake.operators.profile import merged_profile
from planlake.plans import history
from planlake.plans import pipeline as p
from planlake.plans.audit import LOAD_LOG, LOAD_LOG_SCHEMA, load_history
from planlake.plans.lake import new_lake

DICTIONARY = "file string, name string, title string, field_title string, json_question string, codes string, code_values string"


def test_only_new_and_changed_files_are_loaded(spark, tmp_path):
    lake = new_lake(spark, "files")
    for name in ("a", "b", "c"):
        (tmp_path / f"{name}.txt").write_text("bid_id\tx\n1\t2\n")
    (tmp_path / "bad.txt").write_text("")

    def load():
        return dict(map(tuple, p.ingest_changed(lake, str(tmp_path)).collect()))

    assert load() == dict.fromkeys(("a", "b", "c", "bad"), "new")
    (tmp_path / "a.txt").write_text("bid_id\tx\n1\t2\n3\t4\n")
    (tmp_path / "b.txt").unlink()
    (tmp_path / "D.txt").write_text("bid_id\tx\n1\t2\n")
    assert load() == {"a": "changed", "b": "gone", "c": "unchanged", "d": "new", "bad": "new"}
    assert lake.table("bronze", "a").count() == 2 and lake.table("bronze", "b").count() == 1
    before = lake.table("audit", LOAD_LOG).filter("status = 'SUCCESS'").count()
    assert load() == {"a": "unchanged", "b": "gone", "c": "unchanged", "d": "unchanged", "bad": "new"}
    assert lake.table("audit", LOAD_LOG).filter("status = 'SUCCESS'").count() == before == 5


def test_load_history(spark):
    def entry(day, table, status, rows):
        return (datetime(2025, 1, day), "bronze_ingest", f"{table}.txt", table, "overwrite", status, rows, None)

    log = [entry(1, "a", "SUCCESS", 10), entry(2, "a", "SUCCESS", 0), entry(3, "a", "SUCCESS", 5), entry(1, "b", "SUCCESS", 4)]
    log += [entry(3, "b", "FAILED", 0), entry(1, "c", "SUCCESS", 4), entry(2, "c", "SUCCESS", 5), entry(3, "d", "FAILED", 0)]
    found = {tuple(r) for r in load_history(spark.createDataFrame(log, LOAD_LOG_SCHEMA)).collect()}
    assert found == {
        ("a", True, "SUCCESS", 5, 0, None), ("b", True, "FAILED", 4, None, None),
        ("c", False, "SUCCESS", 5, 4, 0.25), ("d", True, "FAILED", None, None, None),
    }


def test_a_year_loaded_again_replaces_its_rows_only(spark):
    lake = new_lake(spark, "years")
    history.load_year(lake, {"t": spark.createDataFrame([("1", "x"), ("1", "x")], "BID_ID string, gone string")}, 2025)
    old = {f for f in lake.table("history", "t").inputFiles()}
    for rows in ([("1", "y"), ("2", None), ("3", None)], [("9", "z")]):
        history.load_year(lake, {"t": spark.createDataFrame(rows, "bid_id string, `new one` string")}, 2026)
    assert old < set(lake.table("history", "t").inputFiles())
    assert {tuple(r) for r in history.column_counts(lake).collect()} == {
        ("t", 2025, "bid_id", 2, 2), ("t", 2025, "gone", 2, 2), ("t", 2025, "new one", 2, 0),
        ("t", 2026, "bid_id", 1, 1), ("t", 2026, "gone", 1, 0), ("t", 2026, "new one", 1, 1),
    }
    log = lake.table("audit", LOAD_LOG)
    assert [r.row_count for r in log.orderBy("timestamp").collect()] == [2, 3, 1]


def test_profiles_of_loads_add_up(spark):
    lake = new_lake(spark, "profiles")
    first = {"t": spark.createDataFrame([("1", "a", None), ("2", "b", None)], "bid_id string, x string, y string")}
    second = {"t": spark.createDataFrame([("1", "a"), ("2", "C"), ("2", None)], "bid_id string, x string")}
    for load, tables in (("one", first), ("two", second), ("two", second)):
        history.add_to_profile(lake, tables, load)
    found = {tuple(r) for r in merged_profile(lake.table("audit", history.PROFILES)).collect()}
    assert found == {("t", "x", 2, 5, 1, 3), ("t", "y", 1, 2, 2, 0)}


def test_a_table_that_cannot_be_opened_is_skipped(spark):
    lake = new_lake(spark, "broken")
    for name in ("good", "broken"):
        lake.overwrite("bronze", name, spark.createDataFrame([("1",)], "bid_id string"))
    spark.sql(f"DROP TABLE {lake.stored('bronze', 'broken')}")
    assert lake.try_table("bronze", "broken") is None
    assert {r.table_name for r in p.validate_bronze(lake).collect()} == {"good"}
