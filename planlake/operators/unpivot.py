"""Wide -> long reshaping of benefit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_COLUMN = "bid_id"
KEY_COLUMNS = {"bid_id", "filename"}


def id_column(df: DataFrame) -> str:
    """The table's plan id column, matched in any case (e.g. ``BID_ID``)."""
    for c in df.columns:
        if c.lower() == ID_COLUMN:
            return c
    raise ValueError(f"table has no {ID_COLUMN} column (columns: {df.columns[:10]})")


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def value_columns(df: DataFrame) -> list[str]:
    """Every column but bid_id and filename (any case), in header order."""
    return [c for c in df.columns if c.lower() not in KEY_COLUMNS]


def unpivot_long(df: DataFrame, file_tag: str, only=None, tags=None) -> DataFrame:
    """One row per input row and value column: bid_id, filename, col_name, raw_value.

    Every value is cast to text and NULL cells are kept, so the row count is
    rows x value columns.  ``filename`` is the constant ``file_tag`` (the
    table's landing file name), not the table's own filename column.
    ``only`` restricts the value columns (column names are a schema-bounded
    domain, so narrowing them here is the pushdown a filter on col_name after
    the reshape cannot get).  ``tags`` maps a column name to (name, value)
    pairs of constants that depend on the field only (e.g. its class); they
    become extra columns written as literals per field inside the reshape,
    so no per-row work computes them.
    """
    bid = id_column(df)
    cols = value_columns(df)
    if only is not None:
        wanted = set(only)
        cols = [c for c in cols if c in wanted]
    if not cols:
        raise ValueError("table has no value columns to unpivot")
    extra = [n for n, _ in tags(cols[0])] if tags else []

    def value(c):
        v = f"CAST({quote(c)} AS STRING)"
        if not tags:
            return f"{v} AS {quote(c)}"
        fields = ", ".join(f"'{n}', {sql_text(x)}" for n, x in tags(c))
        return f"named_struct({fields}, 'raw_value', {v}) AS {quote(c)}"

    # One expression list for the whole projection: a single call builds it,
    # however many columns the table has.
    base = df.selectExpr(f"CAST({quote(bid)} AS STRING) AS {ID_COLUMN}", *[value(c) for c in cols])
    long = base.unpivot([ID_COLUMN], cols, "col_name", "raw_value")
    if tags:
        return long.select(
            ID_COLUMN, F.lit(file_tag).alias("filename"), "col_name", "raw_value.raw_value",
            *[F.col(f"raw_value.{n}").alias(n) for n in extra],
        )
    return long.select(ID_COLUMN, F.lit(file_tag).alias("filename"), "col_name", "raw_value")


def union_all(parts) -> DataFrame:
    """UNION ALL by column name of a non-empty list of DataFrames."""
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
