"""Side effects of the jobs: idempotent re-runs, failure isolation, append mode, partial rebuilds, landing."""

from pyspark.sql import functions as F

from planlake.operators.gold import GOLD_BUILDERS
from planlake.plans import pipeline as p
from planlake.plans.audit import LOAD_LOG
from planlake.plans.lake import new_lake
from planlake.sources.landing import raw_cells
from planlake.sources.tables import benefit_tables, dictionary_table
from planlake.streaming.landing import ingest_arrivals, loaded_files


def gold_rows(lake, name):
    return sorted(map(str, lake.table("gold", name).drop("last_updated").collect()))


def test_rerun_is_idempotent(spark, small):
    lake = new_lake(spark)
    tables, d = benefit_tables(spark, small), dictionary_table(spark, small)
    p.enrich_bronze(lake, d, tables=tables)
    p.build_gold(lake)
    first = {t: gold_rows(lake, t) for t in GOLD_BUILDERS}
    silver_first = {t: lake.table("silver", t).count() for t in lake.tables("silver")}
    p.enrich_bronze(lake, d, tables=tables)
    p.build_gold(lake)
    assert {t: gold_rows(lake, t) for t in GOLD_BUILDERS} == first
    assert {t: lake.table("silver", t).count() for t in lake.tables("silver")} == silver_first
    log = lake.table("audit", LOAD_LOG)
    assert log.filter(F.col("step") == "silver_enrich").count() == 16
    assert log.filter(F.col("step") == "gold_build").count() == 8


def test_failure_is_isolated(spark, small):
    lake = new_lake(spark)
    tables = dict(benefit_tables(spark, small))
    tables["pbp_zz_broken"] = spark.createDataFrame([("K",)], "plan_key string")  # made up: a table without bid_id
    log = {r.source_file: r for r in p.enrich_bronze(lake, dictionary_table(spark, small), tables=tables).collect()}
    assert log["bronze.pbp_zz_broken"].status == "FAILED"
    assert log["bronze.pbp_zz_broken"].row_count == 0
    assert 0 < len(log["bronze.pbp_zz_broken"].error_message) <= 4000
    assert sum(r.status == "SUCCESS" for r in log.values()) == 8
    assert len(lake.tables("silver")) == 8


def test_append_mode_adds_rows(spark, small):
    lake = new_lake(spark)
    p.enrich_bronze(lake, dictionary_table(spark, small), tables=benefit_tables(spark, small))
    p.build_gold(lake, mode="append")
    one = {t: lake.table("gold", t).count() for t in GOLD_BUILDERS}
    p.build_gold(lake, mode="append")
    two = {t: lake.table("gold", t).count() for t in GOLD_BUILDERS}
    assert two["plan_master"] == one["plan_master"]
    for t in ("plan_services_long", "plan_costsharing", "plan_limits"):
        assert two[t] == 2 * one[t]


def test_single_source_rebuild_equals_full_build(spark, small):
    tables, d = benefit_tables(spark, small), dictionary_table(spark, small)
    changed = tables["pbp_b16_dental"].withColumn("pbp_b16a_copay_min_amt", F.lit("0"))
    partial = new_lake(spark)
    p.enrich_bronze(partial, d, tables=tables)
    p.build_gold(partial)
    p.enrich_bronze(partial, d, tables={"pbp_b16_dental": changed})
    p.build_gold(partial, sources=["pbp_b16_dental_enriched"])
    full = new_lake(spark)
    p.enrich_bronze(full, d, tables={**tables, "pbp_b16_dental": changed})
    p.build_gold(full)
    for t in GOLD_BUILDERS:
        assert gold_rows(partial, t) == gold_rows(full, t)


def test_landing_ingest_lists_txt_only_and_keeps_text(spark, tmp_path):
    # made-up landing files for the test
    (tmp_path / "PBP_Section_X.txt").write_text("bid_id\tpbp_x_code\tpbp_x_amt\nH0001_001_0\t01\t 50 \nH0002_001_0\t\t$1,250\n")
    (tmp_path / "notes.csv").write_text("a\tb\n1\t2\n")
    (tmp_path / "old.TXT").write_text("a\tb\n1\t2\n")
    lake = new_lake(spark)
    log = p.ingest_landing(lake, str(tmp_path)).collect()
    assert [(r.source_file, r.output_table, r.status, r.row_count) for r in log] == [
        ("PBP_Section_X.txt", "pbp_section_x", "SUCCESS", 2)
    ]
    raw = new_lake(spark)
    p.ingest_landing(raw, str(tmp_path), infer=False)
    rows = sorted(map(tuple, raw.table("bronze", "pbp_section_x").collect()), key=str)
    assert rows == [("H0001_001_0", "01", " 50 "), ("H0002_001_0", None, "$1,250")]


def test_part_files_land_as_one_table(spark, tmp_path):
    # made-up landing files for the test
    landing = tmp_path / "landing"
    parts = landing / "pbp_x.txt"
    parts.mkdir(parents=True)
    (parts / "part-0.csv").write_text("bid_id\tpbp_x_code\nH0001_001_0\ta\nH0002_001_0\tb\n")
    (parts / "part-1.csv").write_text("bid_id\tpbp_x_code\nH0003_001_0\tc\n")
    cells = raw_cells(spark, [str(parts)]).filter("col_name = 'pbp_x_code'")
    assert sorted((r.line_no, r.cell) for r in cells.collect()) == [(1, "a"), (2, "b"), (3, "c")]
    log = p.ingest_landing(new_lake(spark), str(landing)).collect()
    assert [(r.source_file, r.status, r.row_count) for r in log] == [("pbp_x.txt", "SUCCESS", 3)]
    lake = new_lake(spark)
    ingest_arrivals(lake, str(landing), str(tmp_path / "progress"))
    assert [(r.source_file, r.row_count) for r in loaded_files(lake).collect()] == [("pbp_x.txt", 3)]
    (parts / "part-2.csv").write_text("bid_id\tpbp_x_code\nH0004_001_0\td\n")
    ingest_arrivals(lake, str(landing), str(tmp_path / "progress"))
    assert [(r.source_file, r.row_count) for r in loaded_files(lake).collect()] == [("pbp_x.txt", 4)]


def test_a_rebuilt_source_without_limits_loses_its_limit_rows(spark, small):
    tables, d = {"pbp_b16_dental": benefit_tables(spark, small)["pbp_b16_dental"]}, dictionary_table(spark, small)
    lake = new_lake(spark)
    p.enrich_bronze(lake, d, tables=tables)
    p.build_gold(lake)
    assert lake.table("gold", "plan_limits").count() > 0
    p.enrich_bronze(lake, d, tables={"pbp_b16_dental": tables["pbp_b16_dental"].select("bid_id", "pbp_b16a_copay_min_amt")})
    p.build_gold(lake, sources=["pbp_b16_dental_enriched"])
    assert lake.table("gold", "plan_limits").count() == 0 and lake.table("gold", "plan_costsharing").count() > 0
