"""Resuming a stopped silver run and loading repaired landing files."""

from datetime import datetime

from planlake.plans import pipeline as p
from planlake.plans.lake import new_lake
from planlake.streaming.landing import ingest_arrivals
from pyspark.sql import functions as F

DICTIONARY = "file string, name string, title string, field_title string, json_question string, codes string, code_values string"


def _statuses(lake, step):
    rows = lake.table("audit", p.LOAD_LOG).filter(F.col("step") == step).orderBy("timestamp").collect()
    return [(r.source_file.rsplit(".", 1)[-1] if step == p.SILVER_STEP else r.source_file, r.status) for r in rows]


def test_resume_finishes_a_stopped_run_and_then_has_nothing_to_do(spark):
    lake = new_lake(spark, "resume")
    names = ["pbp_b1a_inpat_hosp", "pbp_b4_emerg_urgent", "pbp_section_d"]
    rows = spark.createDataFrame([("H1_001_0", "1")], "bid_id string, pbp_x string")
    for name in names:
        lake.overwrite("bronze", name, rows)
    dictionary = spark.createDataFrame([], DICTIONARY)
    p.enrich_bronze(lake, dictionary, run_ts=datetime(2025, 1, 1))
    # A second run that stops after its first table.
    p.enrich_bronze(lake, dictionary, names[:1], run_ts=datetime(2025, 1, 2))
    resumed = p.resume_enrich(lake, dictionary).collect()
    assert sorted(r.source_file.split(".", 1)[1] for r in resumed) == names[1:]
    assert p.resume_enrich(lake, dictionary).count() == 0
    assert sorted(_statuses(lake, p.SILVER_STEP)) == sorted((n, "SUCCESS") for n in names * 2)


def test_a_repaired_landing_file_is_loaded_once(spark, tmp_path):
    lake = new_lake(spark, "landing")
    folder, progress = tmp_path / "landing", str(tmp_path / "progress")
    folder.mkdir()
    (folder / "good.txt").write_text("bid_id\tx\n1\t2\n")
    (folder / "late.txt").write_text("")
    ingest_arrivals(lake, str(folder), progress)
    assert sorted(_statuses(lake, p.BRONZE_STEP)) == [("good.txt", "SUCCESS"), ("late.txt", "FAILED")]
    (folder / "late.txt").write_text("bid_id\tx\n1\t2\n3\t4\n")
    for _ in range(2):
        ingest_arrivals(lake, str(folder), progress)
    loads = _statuses(lake, p.BRONZE_STEP)
    assert loads.count(("good.txt", "SUCCESS")) == 1
    assert loads.count(("late.txt", "SUCCESS")) == 1
    assert lake.table("bronze", "late").count() == 2
