"""Where the layers live: one catalog database per layer under a shared root folder.

Tables are Spark-managed parquet tables in databases created with an explicit
LOCATION, so their files sit under ``Config.root`` (a shared folder on a
cluster) and survive the session.  Readers reach them through views.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from planlake.config import Config
from planlake.operators.unpivot import quote, sql_text
from planlake.sources.tables import list_tables, try_table

# The database of stored table versions.
STORE = "store"
# Benefit rows repeat long texts: zstd stores them in about 60 % of the space that the default codec takes, in the same time.
CODEC = "zstd"

_IDS = "contract_id string, plan_number string, segment_id string, full_bid_id string"
# The audit logs and gold tables: (layer, table, columns in the order that readers see, partition column).
FIXED_TABLES = (
    ("audit", "load_log", "timestamp timestamp, step string, source_file string, output_table string, "
     "action string, status string, row_count bigint, error_message string", None),
    ("audit", "validation_log", "timestamp timestamp, layer string, table_name string, test_name string, "
     "status string, details string", None),
    ("gold", "plan_master", f"{_IDS}, source_table string, col_name string, raw_value string, "
     "bendict_json_question string, last_updated timestamp", "source_table"),
    ("gold", "plan_services_long", f"{_IDS}, source_table string, col_name string, bendict_json_question string, "
     "raw_value string, last_updated timestamp", "source_table"),
    ("gold", "plan_costsharing", f"{_IDS}, service_category string, col_name string, coverage_type string, "
     "metric string, unit string, raw_value string, last_updated timestamp", "service_category"),
    ("gold", "plan_limits", f"{_IDS}, service_category string, col_name string, limit_type string, "
     "raw_value string, last_updated timestamp", "service_category"),
)
_ORDER = {(layer, table): [c.split()[0] for c in columns.split(", ")] for layer, table, columns, _ in FIXED_TABLES}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate data: ``spark.checkpoint.dir``.

    On a cluster it must be set; there is no fallback to a machine-local
    folder.  A session with a local master (one machine, where local disk is
    what every task sees) gets a fresh folder when none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the pipeline")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="planlake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_lake(spark: SparkSession, name: str = "planlake", **options) -> "Lake":
    """A lake in a fresh namespace and folder under the shared root (``options``: Config fields)."""
    run = uuid.uuid4().hex[:12]
    cfg = Config(root=f"{shared_root(spark)}/{name}-{run}", namespace=f"pl_{run}_", **options)
    lake = Lake(spark, cfg)
    lake.ensure()
    return lake


class Lake:
    """The bronze, silver, gold and audit databases of one configuration.

    Readers find a view per table in these databases.  The rows lie in a
    database of stored tables, one for each version of a table, and a view
    moves to a new version in a single step.
    """

    def __init__(self, spark: SparkSession, cfg: Config):
        self.spark = spark
        self.cfg = cfg

    def ensure(self) -> None:
        """Create the layer databases and the fixed-schema audit and gold tables, if absent."""
        for layer in (*self.cfg.layers, STORE):
            self._database(layer)
        for layer, table, columns, partition in FIXED_TABLES:
            if not self.exists(layer, table):
                part = f" PARTITIONED BY ({partition})" if partition else ""
                stored = self._new_version(layer, table)
                self.spark.sql(f"CREATE TABLE {self.name(STORE, stored)} ({columns}) USING parquet OPTIONS (compression '{CODEC}'){part}")
                self.show(layer, table, stored)

    def _database(self, layer: str) -> None:
        db = self.cfg.db(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.cfg.root}/{db}'")

    def try_table(self, layer: str, table: str) -> DataFrame | None:
        """The table, or None when it does not exist or cannot be opened."""
        return try_table(self.spark, self.name(layer, table))

    def name(self, layer: str, table: str) -> str:
        return f"`{self.cfg.db(layer)}`.`{table}`"

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def tables(self, layer: str) -> list[str]:
        return list_tables(self.spark, self.cfg.db(layer))

    def stored(self, layer: str, table: str) -> str:
        """The stored table that holds the rows readers see, for jobs that change it in place."""
        return self.name(STORE, self._versions(layer, table)["stored"])

    def overwrite(self, layer: str, table: str, df: DataFrame, partition_by=None) -> int:
        """Replace the table, schema included; the number of rows, counted as they are written.

        ``df`` may read the table that it replaces.  Readers see the old version
        until the new one is complete, and a write that fails leaves it as it
        was.  The version before stays until the next replacement, so that
        queries which have started on it can end.
        """
        self._database(layer)
        stored = self._new_version(layer, table)
        writer = {"partitionBy": partition_by} if partition_by else {}
        rows = _counted(df, lambda out: out.write.saveAsTable(self.name(STORE, stored), format="parquet", compression=CODEC, **writer))
        old = self._versions(layer, table)
        self.show(layer, table, stored, old.get("stored"))
        if old.get("previous"):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(STORE, old['previous'])}")
        return rows

    def append(self, layer: str, table: str, df: DataFrame) -> int:
        """Add rows, matching columns by name; the number of rows added.

        Columns that the table lacks are added to it, and are NULL in its older
        rows; those that ``df`` lacks are NULL in the new ones.
        """
        target = self.stored(layer, table)
        return _counted(self._fitted(layer, table, df), lambda out: out.write.insertInto(target))

    def replace_part(self, layer: str, table: str, df: DataFrame, column: str, value) -> int:
        """Replace the rows whose partition ``column`` has ``value`` by ``df``; the number of new rows.

        Other partitions stay untouched.  The table is created if it is not there
        yet; columns are matched and added as by :meth:`append`.
        """
        rows = df.withColumn(column, F.lit(value))
        if not self.exists(layer, table):
            return self.overwrite(layer, table, rows, partition_by=[column])
        fitted, target = self._fitted(layer, table, rows).drop(column), self.stored(layer, table)

        def insert(out: DataFrame) -> None:
            part = f"{quote(column)} = {sql_text(str(value))}"
            self.spark.sql(f"INSERT OVERWRITE TABLE {target} PARTITION ({part}) SELECT * FROM {{rows}}", rows=out)

        return _counted(fitted, insert)

    def _fitted(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """``df`` with the stored table's columns in its order, after adding those that it lacks to it."""
        versions = self._versions(layer, table)
        target = self.name(STORE, versions["stored"])
        known = {c.lower() for c in self.spark.table(target).columns}
        added = [f"{quote(f.name)} {f.dataType.simpleString()}" for f in df.schema if f.name.lower() not in known]
        if added:
            self.spark.sql(f"ALTER TABLE {target} ADD COLUMNS ({', '.join(added)})")
            self.show(layer, table, **versions)
        own = {c.lower(): quote(c) for c in df.columns}
        return df.select(*[
            (F.col(own[f.name.lower()]) if f.name.lower() in own else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.spark.table(target).schema
        ])

    def drop(self, layer: str, table: str) -> None:
        versions = self._versions(layer, table)
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name(layer, table)}")
        for stored in versions.values():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(STORE, stored)}")

    def _new_version(self, layer: str, table: str) -> str:
        return f"{layer}_{table}__{uuid.uuid4().hex[:8]}"

    def _versions(self, layer: str, table: str) -> dict[str, str]:
        """The stored tables of the current version and, if there is one, the previous."""
        if not self.exists(layer, table):
            return {}
        properties = dict(map(tuple, self.spark.sql(f"SHOW TBLPROPERTIES {self.name(layer, table)}").collect()))
        return {k: properties[k] for k in ("stored", "previous") if k in properties}

    def show(self, layer: str, table: str, stored: str, previous: str | None = None) -> None:
        """Point the table's view at a stored version, columns in their documented order."""
        columns = self.spark.table(self.name(STORE, stored)).columns
        first = [c for c in _ORDER.get((layer, table), []) if c in columns]
        columns = [*first, *(c for c in columns if c not in first)]
        properties = f"'stored' = '{stored}'" + (f", 'previous' = '{previous}'" if previous else "")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(layer, table)} TBLPROPERTIES ({properties}) "
            f"AS SELECT {', '.join(map(quote, columns))} FROM {self.name(STORE, stored)}"
        )


def _counted(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write ``df`` and return its number of rows, which the writing tasks count."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get["rows"]
