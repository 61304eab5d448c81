"""Market reports over the service area, plan costs and plan headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.config import SECTION_A
from planlake.functions.classify import coverage_type_py, unit_py
from planlake.functions.values import amount, canon, contract_text
from planlake.operators import area as a
from planlake.plans.gold import costsharing_rows
from planlake.sources.tables import area_table, dictionary_table, read_table


def _area(spark, folder) -> DataFrame:
    return a.area_rows(area_table(spark, folder))


def plan_cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct bid_id of section D: premium, deductible and out-of-pocket maximum.

    Each is the greatest parsed amount among the plan's rows; in_section_a
    tells whether the plan has a header.  Both sides are reduced to one row
    per plan before the join.
    """
    d = read_table(spark, folder, "pbp_section_d")
    costs = (
        d.filter(F.col("bid_id").isNotNull())
        .groupBy("bid_id")
        .agg(
            F.max(amount("pbp_d_mplusc_premium_amt")).alias("premium"),
            F.max(amount("pbp_d_ann_ded_amt")).alias("deductible"),
            F.max(amount("pbp_d_maxenr_oopc_amt")).alias("moop"),
        )
    )
    headers = read_table(spark, folder, SECTION_A).select(F.col("bid_id").alias("_a")).filter(F.col("_a").isNotNull()).distinct()
    joined = costs.join(headers, costs["bid_id"] == headers["_a"], "left")
    return joined.select("bid_id", "premium", "deductible", "moop", F.col("_a").isNotNull().alias("in_section_a"))


def county_plan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Plans and partly-serving plans per county."""
    return a.county_plan_counts(_area(spark, folder))


def county_plan_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated plans per county (HyperLogLog, 1% standard error)."""
    return a.county_plan_counts_approx(_area(spark, folder))


def _county_premiums(spark, folder) -> DataFrame:
    pairs = a.county_plans(_area(spark, folder))
    premiums = plan_cost_summary(spark, folder).select(F.col("bid_id").alias("_b"), "premium")
    return pairs.join(premiums, pairs["bid_id"] == premiums["_b"], "left").drop("_b")


def county_premium_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per county: plans, priced plans and min / mean / max premium."""
    return _county_premiums(spark, folder).groupBy("state", "county_code").agg(
        F.count(F.lit(1)).alias("plans"),
        F.count("premium").alias("priced_plans"),
        F.min("premium").alias("min_premium"),
        F.avg(F.col("premium").cast("double")).alias("avg_premium"),
        F.max("premium").alias("max_premium"),
    )


def county_cheapest_plans(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` lowest-premium priced plans of each county (ties by bid_id)."""
    priced = _county_premiums(spark, folder).filter(F.col("premium").isNotNull())
    top = a.top_k_per_group(priced, ["state", "county_code"], "premium", "bid_id", k)
    return top.select("state", "county_code", F.col("rank").cast("int").alias("rank"), "bid_id", "premium")


def plan_area_zip_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Zip codes of partly served counties, one row per plan, county and zip."""
    return a.zip_codes(_area(spark, folder))


def plan_service_area_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per plan: states, counties and partly served counties of its service area."""
    return a.plan_area_summary(_area(spark, folder))


def state_market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: plans, counties, contracts and special-needs plans offered.

    Works on distinct (state, plan) and (state, county) pairs; the
    special-needs flag is reduced to one row per plan before it is joined.
    """
    rows = _area(spark, folder)
    snp = (
        read_table(spark, folder, SECTION_A)
        .select(F.trim("bid_id").alias("_b"), canon(F.col("pbp_a_snp_yn")).isin("01", "Y").alias("_snp"))
        .filter(F.col("_b").isNotNull())
        .groupBy("_b")
        .agg(F.max("_snp").alias("_snp"))
    )
    plans = rows.select("state", "bid_id").distinct()
    flagged = plans.join(snp, plans["bid_id"] == snp["_b"], "left")
    per_plan = flagged.groupBy("state").agg(
        F.count(F.lit(1)).alias("plans"),
        F.count_if(F.coalesce("_snp", F.lit(False))).alias("snp_plans"),
        F.count_distinct(F.upper(contract_text("bid_id"))).alias("contracts"),
    )
    counties = rows.select("state", "county_code").distinct().groupBy("state").agg(F.count(F.lit(1)).alias("counties"))
    return per_plan.join(counties, "state").select("state", "plans", "counties", "contracts", "snp_plans")


def organization_key(c) -> F.Column:
    """Organization name trimmed, inner white space collapsed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def organization_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Per organization: contracts, plans and states reached by its plans."""
    sa = read_table(spark, folder, SECTION_A).select(
        organization_key(F.col("pbp_a_org_name")).alias("org"),
        F.upper(F.trim("pbp_a_hnumber")).alias("contract"),
        F.trim("bid_id").alias("bid_id"),
    ).filter(F.col("org").isNotNull() & (F.col("org") != ""))
    contracts = sa.groupBy("org").agg(F.count_distinct("contract").alias("contracts"))
    org_plans = sa.filter(F.col("bid_id").isNotNull()).select("org", "bid_id").distinct()
    plans = org_plans.groupBy("org").agg(F.count(F.lit(1)).alias("plans"))
    plan_states = area_table(spark, folder).select(
        F.trim("bid_id").alias("_b"), F.upper(F.trim("area_state")).alias("state")
    ).distinct()
    states = (
        org_plans.join(plan_states, org_plans["bid_id"] == plan_states["_b"])
        .select("org", "state")
        .distinct()
        .groupBy("org")
        .agg(F.count(F.lit(1)).alias("states"))
    )
    return (
        contracts.join(plans, "org", "left")
        .join(states, "org", "left")
        .select(
            "org",
            "contracts",
            F.coalesce("plans", F.lit(0)).alias("plans"),
            F.coalesce("states", F.lit(0)).alias("states"),
        )
    )


def plan_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Plans per decoded plan type and special-needs flag."""
    sa = read_table(spark, folder, SECTION_A).filter(F.col("bid_id").isNotNull()).select(
        "bid_id",
        canon(F.col("pbp_a_plan_type")).alias("plan_type_code"),
        canon(F.col("pbp_a_snp_yn")).alias("snp"),
    )
    meaning = (
        dictionary_table(spark, folder)
        .filter(F.col("name") == "pbp_a_plan_type")
        .select(canon(F.col("codes")).alias("_code"), "code_values")
        .filter(F.col("_code").isNotNull())
        .groupBy("_code")
        .agg(F.min("code_values").alias("plan_type"))
    )
    typed = sa.join(meaning, sa["plan_type_code"] == meaning["_code"], "left")
    return typed.groupBy("plan_type_code", "plan_type", "snp").agg(F.count_distinct("bid_id").alias("plans"))


def _copay_amounts(spark, folder) -> DataFrame:
    rows = costsharing_rows(spark, folder, keep=lambda c: coverage_type_py(c) == "copay" and unit_py(c) == "amount")
    return rows.select("full_bid_id", "service_category", "col_name", amount("raw_value").alias("amount")).filter(
        F.col("amount").isNotNull()
    )


def copay_by_plan_type(spark: SparkSession, folder: str) -> DataFrame:
    """Copay amounts per service category and plan type: cells, plans, min / mean / max."""
    cells = _copay_amounts(spark, folder)
    types = (
        read_table(spark, folder, SECTION_A)
        .select(F.col("bid_id").alias("_b"), canon(F.col("pbp_a_plan_type")).alias("_t"))
        .filter(F.col("_b").isNotNull() & F.col("_t").isNotNull())
        .groupBy("_b")
        .agg(F.min("_t").alias("plan_type_code"))
    )
    # One row per plan and category before the join, so that cells without an id are one row there too.
    per_plan = cells.groupBy("service_category", "full_bid_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("amount").alias("low"),
        F.sum(F.col("amount").cast("double")).alias("total"),
        F.max("amount").alias("high"),
    )
    typed = per_plan.join(types, per_plan["full_bid_id"] == types["_b"], "left")  # one type row per plan
    return typed.groupBy("service_category", "plan_type_code").agg(
        F.sum("n").alias("cells"),
        F.count("full_bid_id").alias("plans"),
        F.min("low").alias("min_amount"),
        (F.sum("total") / F.sum("n")).alias("avg_amount"),
        F.max("high").alias("max_amount"),
    )


# Accuracy of the percentile sketch: rank error at most 1/ACCURACY of n.
PERCENTILE_ACCURACY = 10_000


def copay_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of each copay amount field."""
    cells = _copay_amounts(spark, folder)
    pct = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], PERCENTILE_ACCURACY)
    return cells.groupBy("service_category", "col_name").agg(F.count(F.lit(1)).alias("n"), pct.alias("p")).select(
        "service_category", "col_name", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90")
    )


def _plan_types(spark: SparkSession, folder: str, trimmed: bool = False) -> DataFrame:
    """Per section A bid_id: the smallest canonical plan type among its rows (NULL types ignored)."""
    bid = F.trim("bid_id") if trimmed else F.col("bid_id")
    return (
        read_table(spark, folder, SECTION_A)
        .select(bid.alias("_b"), canon(F.col("pbp_a_plan_type")).alias("_t"))
        .filter(F.col("_b").isNotNull() & F.col("_t").isNotNull())
        .groupBy("_b")
        .agg(F.min("_t").alias("plan_type_code"))
    )


def moop_by_plan_type(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-pocket maximum across plans of each plan type: plans, min, mean, max.

    Plans are section D's plans with a parsed maximum; a plan's type comes
    from its section A rows (same bid_id as stored); plans without one form
    the NULL group.  Both sides are one row per plan before the join.
    """
    costs = plan_cost_summary(spark, folder).filter(F.col("moop").isNotNull())
    typed = costs.join(_plan_types(spark, folder), costs["bid_id"] == F.col("_b"), "left")
    return typed.groupBy("plan_type_code").agg(
        F.count(F.lit(1)).alias("plans"),
        F.min("moop").alias("min_moop"),
        F.avg(F.col("moop").cast("double")).alias("avg_moop"),
        F.max("moop").alias("max_moop"),
    )


def county_snp_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Per county: plans offered and special-needs plans among them.

    A plan is special-needs when some section A row with the same trimmed
    bid_id has canon(pbp_a_snp_yn) '01' or 'Y'.  Works on distinct (county,
    plan) pairs, so the hot county is spread by plan before counting.
    """
    snp = (
        read_table(spark, folder, SECTION_A)
        .select(F.trim("bid_id").alias("_b"), canon(F.col("pbp_a_snp_yn")).isin("01", "Y").alias("_snp"))
        .filter(F.col("_b").isNotNull())
        .groupBy("_b")
        .agg(F.max("_snp").alias("_snp"))
    )
    pairs = a.county_plans(_area(spark, folder))
    flagged = pairs.join(snp, pairs["bid_id"] == snp["_b"], "left")
    return flagged.groupBy("state", "county_code").agg(
        F.count(F.lit(1)).alias("plans"),
        F.count_if(F.coalesce("_snp", F.lit(False))).alias("snp_plans"),
    )
