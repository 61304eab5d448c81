"""Enrich benefit rows per arriving batch into the enriched tables, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from planlake.operators.enrich import enrich_table, enriched_columns, lookups
from planlake.operators.silver import enriched_name
from planlake.plans.lake import CODEC, STORE, Lake


def _stored(table: str) -> str:
    """The stored table that the stream adds its files to."""
    return f"silver_{enriched_name(table)}__stream"


def start_enrich_stream(lake: Lake, source: str, schema, table: str, lk, checkpoint: str):
    """Start enriching the parquet files arriving in ``source`` (rows of ``table``) into '<table>_enriched'.

    The enrichment is stateless per row — unpivot plus two joins against the
    static dictionary lookups ``lk`` — so it runs inside the stream as is.  The
    table's file sink commits each batch's files through its own log, so after
    a stop and restart every row is in the table exactly once.  The query
    processes what has arrived and stops.
    """
    cfg = lake.cfg
    rows = lake.spark.readStream.schema(schema).parquet(source)
    enriched = enrich_table(rows, table, lk, cfg.prefix, cfg.use_placeholder, cfg.placeholder).select(*enriched_columns(cfg.prefix))
    return (
        enriched.writeStream.option("checkpointLocation", checkpoint)
        .option("compression", CODEC)
        .trigger(availableNow=True)
        .toTable(lake.name(STORE, _stored(table)), format="parquet")
    )


def enrich_stream(lake: Lake, source: str, schema, table: str, dictionary: DataFrame, checkpoint: str) -> None:
    """Enrich what has arrived in ``source`` for one table, then stop."""
    start_enrich_stream(lake, source, schema, table, lookups(dictionary), checkpoint).awaitTermination()
    lake.spark.catalog.refreshTable(lake.name(STORE, _stored(table)))
    lake.show("silver", enriched_name(table), _stored(table))
