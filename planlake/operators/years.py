"""What changes from one plan year to the next: benefit values, costs, and where members can go.

Plans are matched by their id without surrounding spaces, in upper case, as the
two years' files write it differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlake.functions.classify import coverage_type
from planlake.functions.ids import plan_key
from planlake.functions.values import amount
from planlake.operators.unpivot import id_column, union_all, unpivot_long

COSTS = {"premium": "pbp_d_mplusc_premium_amt", "deductible": "pbp_d_ann_ded_amt", "moop": "pbp_d_maxenr_oopc_amt"}


def _meaning(value: Column) -> Column:
    """Equal for values that mean the same: the amount where a text is one, else the trimmed upper-case text."""
    number = amount(value)
    return F.struct(number.alias("number"), F.when(number.isNull(), F.upper(F.trim(value))).alias("text"))


def value_changes(old: dict[str, DataFrame], new: dict[str, DataFrame], placeholder: str = "novalue") -> DataFrame:
    """Per table, plan and field whose values differ between two years: change, old_values and new_values.

    ``old`` and ``new`` hold the years' wide benefit tables under common names.
    Empty cells, placeholders and rows without a plan id are left out.  A field
    changes when the two years' sets of values differ in meaning; '$50' and
    '50.00' are the same.  Repeated rows change nothing.

    Each task first reduces its rows to sets of distinct values, so a plan or a
    table that fills many rows sends few.
    """

    def rows(tables: dict[str, DataFrame], year: str) -> DataFrame:
        return union_all([unpivot_long(df, name) for name, df in tables.items()]).withColumn("year", F.lit(year))

    long = rows(old, "old").unionByName(rows(new, "new"))
    long = long.filter((F.col("raw_value") != placeholder) & F.col("bid_id").isNotNull())
    values = {year: F.sort_array(F.collect_set(F.when(F.col("year") == year, F.col("raw_value")))) for year in ("old", "new")}
    found = long.groupBy(F.col("filename").alias("source_table"), plan_key("bid_id").alias("plan_id"), "col_name").agg(
        values["old"].alias("old_values"), values["new"].alias("new_values")
    )
    was, is_now = (F.array_sort(F.array_distinct(F.transform(c, _meaning))) for c in ("old_values", "new_values"))
    change = F.when(F.size("old_values") == 0, "added").when(F.size("new_values") == 0, "removed").otherwise("changed")
    return found.filter(was != is_now).select(
        "source_table", "plan_id", "col_name", coverage_type("col_name").alias("coverage_type"),
        change.alias("change"), "old_values", "new_values",
    )


def renewals(headers: DataFrame, costs: DataFrame | None, next_headers: DataFrame, next_costs: DataFrame) -> DataFrame:
    """Per plan of either year: status renewed, ended or new, members, and both years' costs.

    Costs are the greatest amounts among a plan's rows; members the greatest
    number given for it this year.  ``costs`` may be left out.  All four tables
    meet in one aggregate over the plan id, which each task starts on its own rows.
    """

    def keyed(df: DataFrame, **columns: Column) -> DataFrame:
        return df.select(plan_key(id_column(df)).alias("plan_id"), *[c.alias(name) for name, c in columns.items()])

    def amounts(df: DataFrame, prefix: str) -> DataFrame:
        return keyed(df, **{prefix + name: amount(c) for name, c in COSTS.items()})

    members = F.trim("pbp_a_est_memb")
    members = F.when(members.rlike("^[0-9]{1,18}$"), members.try_cast("bigint"))
    parts = [keyed(headers, is_old=F.lit(True), members=members), keyed(next_headers, is_new=F.lit(True)), amounts(next_costs, "next_")]
    if costs is not None:
        parts.append(amounts(costs, ""))
    rows = union_all(parts).filter("plan_id IS NOT NULL")
    plans = rows.groupBy("plan_id").agg(*[F.max(c).alias(c) for c in rows.columns if c != "plan_id"])
    status = F.when(F.col("is_old") & F.col("is_new"), "renewed").when(F.col("is_old"), "ended").otherwise("new")
    return plans.filter("is_old OR is_new").withColumn("status", status).drop("is_old", "is_new")


def replacements(plans: DataFrame, areas: DataFrame) -> DataFrame:
    """Per ended plan and county of it: how many renewed plans with a premium are there, and the cheapest.

    ``plans`` are :func:`renewals`; ``areas`` has one row per plan and county.
    Equal premiums are decided by the lower out-of-pocket maximum, then by the
    plan id.  An ended plan without counties has one row without a choice.

    The choice depends on the county only, so it is made once per county from
    partial aggregates, however many plans a county has.
    """
    served = areas.select(plan_key(id_column(areas)).alias("plan_id"), "area_county_code")
    served = served.filter("plan_id IS NOT NULL AND area_county_code IS NOT NULL").distinct()
    offered = plans.filter("status = 'renewed' AND next_premium IS NOT NULL").join(served, "plan_id")
    order = F.struct("next_premium", F.col("next_moop").isNull().alias("no_moop"), "next_moop", "plan_id")
    best = offered.groupBy("area_county_code").agg(F.count(F.lit(1)).alias("choices"), F.min(order).alias("best"))
    ended = plans.filter("status = 'ended'").select("plan_id").join(served, "plan_id", "left")
    return ended.join(best, "area_county_code", "left").select(
        "plan_id", "area_county_code", F.coalesce("choices", F.lit(0)).alias("choices"),
        F.col("best.plan_id").alias("replacement_id"), F.col("best.next_premium").alias("replacement_premium"),
    )
