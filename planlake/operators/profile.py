"""Field profiles of silver rows and the header/dictionary comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlake.operators.unpivot import union_all, unpivot_long

# log2 of the sketch's registers: a standard error of 0.8%.  Up to some thousand
# values the sketch lists their hashes, so small counts are exact but for collisions.
SKETCH_BITS = 14


def profile_silver(silver: DataFrame, prefix: str = "bendict_", placeholder: str = "novalue") -> DataFrame:
    """Per (source_table, col_name): rows, placeholder rows, distinct values, decoded rows.

    The exact distinct count groups by the value first (one shuffle keyed by
    table, field and value, so a hot field is spread by its values), then
    sums per field after a partial aggregate.
    """
    p = F.lit(placeholder)
    per_value = silver.groupBy("source_table", "col_name", "raw_value").agg(
        F.count(F.lit(1)).alias("k"),
        F.count_if(F.col(f"{prefix}value_decoded") != p).alias("d"),
    )
    return per_value.groupBy("source_table", "col_name").agg(
        F.sum("k").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("raw_value") == p, F.col("k"))), F.lit(0)).alias("placeholder_rows"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum("d").alias("decoded_rows"),
    )


def profile_silver_approx(silver: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Per field: exact rows and a HyperLogLog estimate of distinct raw values.

    One aggregate with map-side partial sketches: no shuffle of the values.
    A NULL value (placeholders off) counts as one more distinct value.
    """
    return silver.groupBy("source_table", "col_name").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.hll_sketch_estimate(F.hll_sketch_agg("raw_value", bits)) + F.max(F.col("raw_value").isNull().cast("int"))).alias(
            "distinct_values"
        ),
    )


def field_sketches(tables: dict[str, DataFrame], bits: int = SKETCH_BITS) -> DataFrame:
    """What one load of wide tables adds to their profile: rows, null cells and a sketch of values per field."""
    long = union_all([unpivot_long(df, name) for name, df in tables.items()])
    return long.groupBy(F.col("filename").alias("table_name"), "col_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("raw_value").isNull()).alias("null_cells"),
        F.hll_sketch_agg("raw_value", bits).alias("sketch"),
    )


def merged_profile(loads: DataFrame) -> DataFrame:
    """The profile over all loads, from what each of them added; distinct values have a standard error of 0.8%."""
    return loads.groupBy("table_name", "col_name").agg(
        F.count(F.lit(1)).cast("int").alias("loads"),
        F.sum("rows").alias("rows"),
        F.sum("null_cells").alias("null_cells"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
    )


def header_drift(headers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Names in a table's header or in its dictionary entries, with where each occurs.

    ``headers`` has (table_name, name) per value column of each table.  Names
    compare case-sensitively; dictionary entries belong to a table when
    lower(file) = '<table>.txt'.
    """
    tables = headers.select("table_name").distinct()
    described = (
        dictionary.select(F.lower("file").alias("dict_file"), "name")
        .join(F.broadcast(tables), F.col("dict_file") == F.concat(F.col("table_name"), F.lit(".txt")))
        .select("table_name", "name")
        .filter(~F.lower("name").isin("bid_id", "filename"))
        .distinct()
        .withColumn("in_dictionary", F.lit(True))
    )
    in_file = headers.select("table_name", "name").distinct().withColumn("in_file", F.lit(True))
    return in_file.join(described, ["table_name", "name"], "full").select(
        "table_name",
        "name",
        F.coalesce("in_file", F.lit(False)).alias("in_file"),
        F.coalesce("in_dictionary", F.lit(False)).alias("in_dictionary"),
    )
