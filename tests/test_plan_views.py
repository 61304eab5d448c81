"""Plan documents, numbered series, dictionary completion and gold options on hand-worked rows."""

import pytest
from planlake.functions.classify import coverage_type, metric, unit
from planlake.operators.dictionary import field_titles, unexplained_codes
from planlake.operators.enrich import enrich_table, lookups
from planlake.operators.gold import embedding_text, narrative_services, narrative_with_question, plan_documents, plan_master_wide
from planlake.operators.series import numbered_fields
from planlake.operators.unpivot import unpivot_long
from planlake.operators.years import replacements, value_changes
from planlake.plans import pipeline as p
from planlake.plans.lake import new_lake

DICTIONARY = "file string, name string, title string, field_title string, json_question string, codes string, code_values string"
ENTRIES = [
    ("pbp_x.txt", "pbp_x_auth_yn", "Authorization", None, "Needed?", "1", "Yes"),
    ("pbp_x.txt", "pbp_x_auth_yn", "Authorization", None, "Needed?", "1", "Yes"),
    ("PBP_X", "pbp_x_auth_yn", None, None, None, "01", "On request"),
    ("pbp_x", "pbp_x_auth_yn", None, None, None, " 2 ", None),
    ("pbp_common.txt", "pbp_x_auth_yn", "Common", None, None, "2", "No"),
    ("pbp_common.txt", "pbp_x_note", "Note", None, None, None, None),
]


@pytest.fixture(scope="module")
def dictionary(spark):
    return spark.createDataFrame(ENTRIES, DICTIONARY)


def test_documents_hold_each_fact_once_in_order(spark):
    columns = "source_table string, bid_id string, col_name string, raw_value string, bendict_value_decoded string"
    rows = [
        ("b", "H1_002_0", "c", "1", "Yes"), ("b", "H1_002_0", "c", "1", "Yes"), ("b", "H1_002_0", "c", "1", "Maybe"),
        ("a", "H1_002_0", "z", " 5 ", "novalue"), ("b", "H1_002_0", "d", "novalue", "novalue"),
        ("a", "h1_002", "c", "novalue", "novalue"), ("a", None, "c", "1", "Yes"),
    ]
    found = {r.full_bid_id: r for r in plan_documents(spark.createDataFrame(rows, columns)).collect()}
    assert set(found) == {"H1_002_0", "h1_002"} and found["h1_002"].facts == [] and found["h1_002"].segment_id is None
    facts = [tuple(f) for f in found["H1_002_0"].facts]
    assert facts == [("a", "z", " 5 ", None), ("b", "c", "1", "Maybe"), ("b", "c", "1", "Yes")]


def test_numbered_fields_stand_side_by_side(spark):
    table = spark.createDataFrame(
        [("H1", "9", "5", None, "7", "x"), ("H1", "9", "5", None, "7", "x"), (None, None, None, None, None, "x")],
        "BID_ID string, pbp_b_copay_int2 string, pbp_a_days_int2 string, pbp_a_days_int10 string, pbp_tier_3 string, pbp_b10_note string",
    )
    found = [(r.bid_id, r.series, r.number, [tuple(f) for f in r.fields]) for r in numbered_fields(table, "t").collect()]
    both = [("H1", "", 3, [("pbp_tier", "7")]), ("H1", "int", 2, [("pbp_a_days", "5"), ("pbp_b_copay", "9")])]
    assert sorted(found) == sorted(both * 2)


def test_titles_come_from_the_own_file_first(spark, dictionary):
    fields = spark.createDataFrame([("pbp_x.txt", n) for n in ("pbp_x_auth_yn", "pbp_x_note", "pbp_x_day_num")], "file string, name string")
    found = {r.name: (r.title, r.title_source) for r in field_titles(fields, dictionary).collect()}
    assert found == {"pbp_x_auth_yn": ("Authorization", "file"), "pbp_x_note": ("Note", "other file"), "pbp_x_day_num": ("day num", "name")}


def test_codes_without_a_meaning_are_listed_once(spark, dictionary):
    cells = spark.createDataFrame([("f", "pbp_x_auth_yn", v) for v in ("1", " 2", "y", "Y ", "3", None)], "filename string, col_name string, raw_value string")
    assert [tuple(r) for r in unexplained_codes(cells, dictionary).collect()] == [("f", "pbp_x_auth_yn", ["03", "Y"])]


def test_a_field_is_decoded_by_its_own_file_once(spark, dictionary):
    rows = spark.createDataFrame([("H1", "1", "a"), ("H1", "2", "b")], "bid_id string, pbp_x_auth_yn string, pbp_x_note string")
    own = enrich_table(rows, "pbp_x", lookups(dictionary, own_file=True))
    assert own.count() == 4
    assert {(r.raw_value, r.bendict_value_decoded, r.bendict_title) for r in own.collect()} == {
        ("1", "On request", own.filter("raw_value = '1'").first().bendict_title), ("2", "novalue", own.filter("raw_value = '2'").first().bendict_title),
        ("a", "novalue", "novalue"), ("b", "novalue", "novalue"),
    }
    assert enrich_table(rows, "pbp_x", lookups(dictionary)).filter("raw_value = '1'").count() == 3


def test_strict_classes_need_whole_words(spark):
    names = [("pbp_a_excluded_yn",), ("pbp_a_ded_amt",), ("pbp_b10_admin_code",), ("pbp_a_min_byn",), ("DED",)]
    df = spark.createDataFrame(names, "col_name string")
    classed = df.select("col_name", *[f(strict=s).alias(f"{f.__name__}_{s}") for f in (coverage_type, metric, unit) for s in (False, True)])
    found = {r[0]: tuple(r[1:]) for r in classed.collect()}
    assert found["pbp_a_excluded_yn"] == ("deductible", "other", "yn", "yn", "flag", "flag")
    assert found["pbp_a_ded_amt"][:2] == ("deductible", "deductible") == found["DED"][:2]
    assert found["pbp_b10_admin_code"][2:4] == ("min", "value")
    assert found["pbp_a_min_byn"][4:] == ("flag", "other")


def test_gold_with_another_prefix_and_chosen_sections(spark, dictionary):
    lake = new_lake(spark, "options", prefix="dict_")
    table = spark.createDataFrame([("H1_001_0", "1", "5")], "bid_id string, pbp_x_auth_yn string, pbp_x_limit_num string")
    p.enrich_bronze(lake, dictionary, {"pbp_section_a": table, "pbp_x": table})
    p.build_gold(lake, sections={"plan_limits": ["pbp_x"]})
    services = lake.table("gold", "plan_services_long")
    assert services.filter("source_table = 'pbp_x_enriched' AND bendict_json_question = 'Needed?'").count() > 0
    assert lake.table("gold", "plan_master").count() > 0
    assert {r.service_category for r in lake.table("gold", "plan_limits").collect()} == {"pbp_x_enriched"}
    assert {r.service_category for r in lake.table("gold", "plan_costsharing").collect()} == {"pbp_x_enriched", "pbp_section_a_enriched"}


def test_wide_plans_take_the_greatest_value(spark):
    ids = ("H1", "001", "0", "H1_001_0")
    master = spark.createDataFrame([(*ids, "a", "1"), (*ids, "a", "2"), (None,) * 4 + ("b", "x")],
                                   "contract_id string, plan_number string, segment_id string, full_bid_id string, col_name string, raw_value string")
    assert {tuple(r) for r in plan_master_wide(master, ["a", "b"]).collect()} == {(*ids, "2", None), (None, None, None, None, None, "x")}


def test_narrative_rows_and_their_texts(spark):
    columns = "source_table string, bid_id string, col_name string, raw_value string, bendict_json_question string"
    rows = [("t", "H1_001_0", "pbp_b13_meal_desc", v, q) for v, q in (("Meals.", "What?"), ("Meals.", "novalue"), ("$50", "What?"), ("novalue", "What?"))]
    rows.append(("t", "H1_001_0", "pbp_b13_copay_desc", "words", "What?"))
    found = narrative_with_question(spark.createDataFrame(rows, columns))
    assert sorted(r.text for r in embedding_text(found).collect()) == ["What? meal desc Meals.", "meal desc Meals."]
    classed = found.selectExpr("*", "'other' AS coverage_type", "'value' AS metric")
    assert narrative_services(classed).count() == 2


def test_swapping_the_years_swaps_added_and_removed(spark):
    columns = "bid_id string, pbp_copay_amt string, pbp_note string"
    old = {"t": spark.createDataFrame([(" h1_001_0", "$50", "Yes"), ("H1_001_0", "$50", "yes "), (None, "1", "x")], columns)}
    new = {"t": spark.createDataFrame([("H1_001_0", "50.00", "no"), ("H2_001_0", "7", None)], columns)}
    there = {tuple(map(str, r)) for r in value_changes(old, new).collect()}
    assert there == {
        ("t", "H1_001_0", "pbp_note", "other", "changed", "['Yes', 'yes ']", "['no']"), ("t", "H2_001_0", "pbp_copay_amt", "copay", "added", "[]", "['7']"),
    }
    assert {r.change for r in value_changes(new, old).collect()} == {"changed", "removed"}


def test_ended_plans_without_counties_have_no_choice(spark):
    plans = spark.createDataFrame([("A", "ended", None, None), ("B", "ended", None, None), ("C", "renewed", 5, None), ("D", "renewed", 5, 9)],
                                  "plan_id string, status string, next_premium int, next_moop int")
    areas = spark.createDataFrame([(" a", "1"), ("c", "1"), ("D", "1"), ("D ", "1"), ("b", None)], "bid_id string, area_county_code string")
    assert {tuple(r) for r in replacements(plans, areas).collect()} == {("A", "1", 2, "D", 5), ("B", None, 0, None, None)}


def test_series_need_value_columns_only(spark):
    table = spark.createDataFrame([("H1", "v")], "bid_id string, pbp_a_x1 string")
    assert unpivot_long(table, "t").count() == numbered_fields(table, "t").count() == 1
