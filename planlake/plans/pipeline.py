"""The batch jobs: bronze ingest, silver enrichment, gold build, validation, full refresh.

Each job loops over tables on the driver (the loop is over table names, a
handful, never over rows), runs one Spark write per output table, isolates
per-table failures into FAILED load-log rows, and logs each table as it
finishes, so that a stopped run can be resumed.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlake.operators import quality as q
from planlake.operators.merge import replace_by_key
from planlake.operators.enrich import enrich_table, enriched_columns, lookups
from planlake.operators.gold import (
    CLASSIFIED,
    GOLD_BUILDERS,
    GOLD_SOURCE_COLUMN,
    QUESTION,
    field_classes,
    with_field_classes,
)
from planlake.operators.silver import enriched_name
from planlake.operators.unpivot import union_all
from planlake.plans.audit import LOAD_LOG, VALIDATION_LOG, error_text, load_rows, stamp_checks
from planlake.plans.integrity import is_quarantined, quarantine_rows
from planlake.plans.lake import Lake
from planlake.sources.catalog import bronze_name_of, enriched_tables, silver_candidates
from planlake.sources.landing import landed_versions, list_landing, read_tsv, table_name_of_file
from planlake.sources.tables import files_key

BRONZE_STEP, SILVER_STEP, GOLD_STEP = "bronze_ingest", "silver_enrich", "gold_build"
SILVER_START = "silver_enrich_start"


def _now() -> datetime:
    return datetime.now()


# Output tables of one job written at the same time: independent Spark jobs
# submitted from several driver threads share the cluster, so small tables
# do not leave executors idle while one write finishes.
CONCURRENT_WRITES = 4


def _each(tasks) -> list:
    """Run the zero-argument callables concurrently; results in input order."""
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(CONCURRENT_WRITES, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


# Appends to one table share its folder of unfinished files, so they take turns.
_LOGGING = Lock()


def _log(lake: Lake, entry: tuple, run_ts: datetime) -> None:
    with _LOGGING:
        lake.append("audit", LOAD_LOG, load_rows(lake.spark, [entry], run_ts))


def _run(lake: Lake, tasks, run_ts: datetime) -> DataFrame:
    """Run the tasks, log the entry that each returns when it ends, and return all log rows."""

    def logged(task):
        entry = task()
        _log(lake, entry, run_ts)
        return entry

    tasks = [lambda t=t: logged(t) for t in tasks]
    return load_rows(lake.spark, _each(tasks), run_ts)


def log_load(lake: Lake, step: str, loads: dict[str, Callable[[], int]], action: str = "overwrite", run_ts=None) -> DataFrame:
    """Run each table's load, which returns its number of rows, and log it; a load that fails stops no other."""

    def load(name: str) -> tuple:
        try:
            return (step, name, name, action, "SUCCESS", loads[name](), None)
        except Exception as exc:
            return (step, name, name, action, "FAILED", 0, error_text(exc))

    return _run(lake, [lambda n=n: load(n) for n in loads], run_ts or _now())


# ---------------------------------------------------------------- bronze


def landing_files(lake: Lake, folder: str) -> list[str]:
    """Paths of the landing folder's '.txt' files (a listing: one entry per file)."""
    return sorted(r.path for r in list_landing(lake.spark, folder).collect())


def ingest_landing(lake: Lake, folder: str, infer: bool = True, paths=None, run_ts=None) -> DataFrame:
    """Load each landing '.txt' file to a bronze table named after it, overwriting.

    Returns this run's load-log rows (also appended to the load log).
    """
    run_ts = run_ts or _now()

    def load(path):
        name = table_name_of_file(path)
        file_name = path.rstrip("/").split("/")[-1]
        try:
            n = lake.overwrite("bronze", name, read_tsv(lake.spark, path, infer=infer))
            return (BRONZE_STEP, file_name, name, "overwrite", "SUCCESS", n, None)
        except Exception as exc:  # one bad file must not stop the others
            return (BRONZE_STEP, file_name, name, "overwrite", "FAILED", 0, error_text(exc))

    todo = paths if paths is not None else landing_files(lake, folder)
    return _run(lake, [lambda p=p: load(p) for p in todo], run_ts)


LANDED_FILES = "landed_files"


def ingest_changed(lake: Lake, folder: str, infer: bool = True, run_ts=None) -> DataFrame:
    """Load only the landing files that are new or changed since their last successful load.

    Returns output_table and file_state ('new', 'changed', 'unchanged' or 'gone')
    for every file landed now or before.  A file is told by the names, sizes and
    times of its parts, which are kept beside the logs; no file is read to find
    out.  The table of a file that is gone keeps its rows, and a file that could
    not be loaded is tried again next time.
    """
    run_ts = run_ts or _now()
    seen = {}
    if lake.exists("audit", LANDED_FILES):
        files = lake.table("audit", LANDED_FILES).groupBy("source_file").agg(F.max_by("files_key", "loaded"))
        seen = dict(map(tuple, files.collect()))
    landed = landed_versions(lake.spark, folder)
    names = {path.rsplit("/", 1)[-1]: path for path in landed}
    states = dict.fromkeys(seen.keys() - names.keys(), "gone")
    for name, path in names.items():
        states[name] = "new" if name not in seen else "unchanged" if seen[name] == landed[path] else "changed"
    todo = [path for name, path in names.items() if states[name] in ("new", "changed")]
    log = ingest_landing(lake, folder, infer, sorted(todo), run_ts)
    done = [r.source_file for r in log.filter("status = 'SUCCESS'").select("source_file").collect()]
    if done:
        rows = [(name, landed[names[name]], run_ts) for name in done]
        loaded = lake.spark.createDataFrame(rows, "source_file string, files_key string, loaded timestamp")
        write = lake.append if lake.exists("audit", LANDED_FILES) else lake.overwrite
        write("audit", LANDED_FILES, loaded)
    rows = [(table_name_of_file(name), state) for name, state in states.items()]
    return lake.spark.createDataFrame(rows, "output_table string, file_state string")


def load_bronze(lake: Lake, tables: dict[str, DataFrame], run_ts=None) -> DataFrame:
    """Write already-read tables as bronze tables (for sources that are not landing files)."""
    loads = {n: lambda n=n, df=df: lake.overwrite("bronze", n, df) for n, df in tables.items()}
    return log_load(lake, BRONZE_STEP, loads, run_ts=run_ts)


# ---------------------------------------------------------------- silver


def enrich_bronze(lake: Lake, dictionary: DataFrame, tables=None, run_ts=None) -> DataFrame:
    """Enrich each candidate bronze table into '<table>_enriched', overwriting.

    ``tables`` is a list of bronze table names to restrict the run to, or a
    dict of name -> DataFrame to enrich tables read from elsewhere (default:
    every candidate of the bronze database).  The dictionary lookups are
    built once for every table's joins.  The log gets a row when the run starts
    and one as each table ends, all stamped ``run_ts``; the tables' rows are
    returned.
    """
    run_ts = run_ts or _now()
    cfg = lake.cfg
    _log(lake, (SILVER_START, None, None, "overwrite", "STARTED", None, None), run_ts)
    if isinstance(tables, dict):
        frames = dict(tables)
    else:
        names = silver_candidates(lake.tables("bronze")) if tables is None else list(tables)
        frames = {n: None for n in names}
    lk = lookups(dictionary, cfg.own_file)

    def enrich(name, df):
        out = enriched_name(name)
        source, target = f"bronze.{name}", f"silver.{out}"
        try:
            bronze = df if df is not None else lake.table("bronze", name)
            enriched = enrich_table(bronze, name, lk, cfg.prefix, cfg.use_placeholder, cfg.placeholder)
            n = lake.overwrite("silver", out, enriched)
            return (SILVER_STEP, source, target, "overwrite", "SUCCESS", n, None)
        except Exception as exc:  # one bad table must not stop the others
            return (SILVER_STEP, source, target, "overwrite", "FAILED", 0, error_text(exc))

    return _run(lake, [lambda n=n, d=d: enrich(n, d) for n, d in frames.items()], run_ts)


def silver_union(lake: Lake, sources=None) -> DataFrame | None:
    """All enriched tables (or ``sources``) unioned, each row tagged with its table.

    The question has the name that the gold tables give it, whatever the dictionary prefix.
    """
    names = enriched_tables(lake.tables("silver")) if sources is None else list(sources)
    parts = [lake.table("silver", n).withColumn("source_table", F.lit(n)) for n in names]
    return union_all(parts).withColumnRenamed(f"{lake.cfg.prefix}json_question", QUESTION) if parts else None


# ---------------------------------------------------------------- gold


def gold_rows(silver: DataFrame, tables=None, sections=None, strict: bool = False) -> dict[str, DataFrame]:
    """The rows of each gold table (or of ``tables``) from silver rows tagged with their source table.

    ``sections`` names the benefit files that a gold table takes (default: all).
    The classes of field names are computed once, stored in the checkpoint folder
    and shared by every table that needs them.
    """
    chosen = {n: b for n, b in GOLD_BUILDERS.items() if tables is None or n in tables}
    classified = silver
    if any(n in CLASSIFIED for n in chosen):
        classified = with_field_classes(silver, field_classes(silver, strict).checkpoint())

    def rows(name: str, build) -> DataFrame:
        source = classified if name in CLASSIFIED else silver
        if sections and name in sections:
            source = source.filter(F.col("source_table").isin(*map(enriched_name, sections[name])))
        return build(source)

    return {n: rows(n, b) for n, b in chosen.items()}


def build_gold(
    lake: Lake, mode: str = "overwrite", sources=None, tables=None, run_ts=None, sections=None, strict: bool = False, rows=None
) -> DataFrame:
    """Publish the four gold tables from the enriched tables.

    mode 'overwrite' (default) replaces each table, so a re-run leaves it as
    after one run; ``sources`` then replaces only those source tables' rows
    (gold tables are partitioned by their source column).  mode 'append' adds rows to plan_services_long, plan_costsharing
    and plan_limits on each run and overwrites plan_master; columns that a table
    lacks are added to it.  ``tables`` publishes only some of the four,
    ``sections`` and ``strict`` are those of :func:`gold_rows` and
    :func:`field_classes`.  ``rows`` gives tables' rows that are built already,
    by name.  Returns this run's load-log rows.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown gold mode {mode!r}")
    run_ts = run_ts or _now()
    spark = lake.spark
    names = [n for n in GOLD_BUILDERS if n in (rows or tables or GOLD_BUILDERS)]
    built, failure = dict(rows or {}), ValueError("no enriched tables to build from")
    try:
        silver = None if rows else silver_union(lake, sources)
        if silver is not None:
            built = gold_rows(silver, names, sections, strict)
    except Exception as exc:
        failure = exc  # logged for each table

    def publish(name):
        part = GOLD_SOURCE_COLUMN[name]
        action = "append" if mode == "append" and name != "plan_master" else "overwrite"
        try:
            if name not in built:
                raise failure
            stamped = built[name].withColumn("last_updated", F.lit(run_ts).cast("timestamp"))
            if action == "append":
                n = lake.append("gold", name, stamped)
            elif sources is not None:
                for source in sources:
                    lake.replace_part("gold", name, stamped.filter(F.col(part) == source), part, source)
                n = lake.table("gold", name).count()
            else:
                n = lake.overwrite("gold", name, stamped, partition_by=[part])
            return (GOLD_STEP, "silver", f"gold.{name}", action, "SUCCESS", n, None)
        except Exception as exc:
            return (GOLD_STEP, "silver", f"gold.{name}", action, "FAILED", 0, error_text(exc))

    with session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", CONCURRENT_FILE_WRITERS):
        return _run(lake, [lambda n=n: publish(n) for n in names], run_ts)


class session_setting:
    """Within the block, the session setting ``key`` has ``value``; the old value returns after."""

    def __init__(self, spark, key: str, value: str):
        self.spark, self.key, self.value = spark, key, value

    def __enter__(self):
        self.old = self.spark.conf.get(self.key, None)
        self.spark.conf.set(self.key, self.value)

    def __exit__(self, *exc):
        if self.old is None:
            self.spark.conf.unset(self.key)
        else:
            self.spark.conf.set(self.key, self.old)


# Open file writers per write task.  Silver splits each come from one source
# table, so a gold write task meets one partition value and needs no sort of
# its rows; a task that meets more values than this sorts the rest.
CONCURRENT_FILE_WRITERS = "16"


# ---------------------------------------------------------------- validation


def log_checks(lake: Lake, checks: DataFrame | None, run_ts) -> DataFrame:
    """Add check rows to the validation log under this run's time, and return them as logged."""
    if checks is None:
        return lake.spark.createDataFrame([], "layer string, table_name string, test_name string, status string, details string")
    stamped = stamp_checks(checks, run_ts)
    lake.append("audit", VALIDATION_LOG, stamped)
    return lake.table("audit", VALIDATION_LOG).filter(F.col("timestamp") == F.lit(run_ts).cast("timestamp")).drop("timestamp")


def validate_bronze(lake: Lake, tables: dict | None = None, run_ts=None) -> DataFrame:
    """Bronze checks of every bronze table (or of ``tables``), appended to the validation log.

    Returns this run's check rows.
    """
    run_ts = run_ts or _now()
    if tables is None:
        tables = {t: lake.try_table("bronze", t) for t in lake.tables("bronze")}
    parts = [q.bronze_checks(df, t) for t, df in tables.items() if df is not None]
    return log_checks(lake, union_all(parts) if parts else None, run_ts)


def validate_silver(lake: Lake, bronze: dict | None = None, run_ts=None) -> DataFrame:
    """Silver checks of every enriched table, with parity against its bronze table.

    ``bronze`` supplies bronze tables read from elsewhere, by name; otherwise
    the bronze database's table of that name is used when it exists.
    """
    run_ts = run_ts or _now()
    parts = []
    for t in enriched_tables(lake.tables("silver")):
        enriched = lake.try_table("silver", t)
        if enriched is None:  # a table that cannot be opened gets no rows
            continue
        b = bronze_name_of(t)
        if bronze is not None:
            bronze_df = bronze.get(b)
        else:
            bronze_df = lake.table("bronze", b) if lake.exists("bronze", b) else None
        parts.append(q.silver_checks(enriched, t, bronze_df, lake.cfg.prefix))
    return log_checks(lake, union_all(parts) if parts else None, run_ts)


def validate_gold(lake: Lake, run_ts=None) -> DataFrame:
    """table_not_empty of each gold table."""
    run_ts = run_ts or _now()
    gold = {t: lake.try_table("gold", t) for t in GOLD_BUILDERS}
    parts = [q.table_not_empty(df, "gold", t) for t, df in gold.items() if df is not None]
    return log_checks(lake, union_all(parts) if parts else None, run_ts)


# ---------------------------------------------------------------- whole runs


def full_refresh(lake: Lake, landing: str, dictionary: DataFrame) -> DataFrame:
    """Bronze ingest, silver enrichment, gold build and all validations, in order.

    Returns the run's validation rows.
    """
    ingest_landing(lake, landing)
    enrich_bronze(lake, dictionary)
    build_gold(lake)
    return union_all([validate_bronze(lake), validate_silver(lake), validate_gold(lake)])


def gold_counts(lake: Lake) -> DataFrame:
    """Rows per gold table and source table, as the gold tables hold them."""
    parts = [
        lake.table("gold", name).groupBy(F.col(GOLD_SOURCE_COLUMN[name]).alias("source_table")).agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("gold_table"), "source_table", "row_count")
        for name in GOLD_BUILDERS
        if lake.exists("gold", name)
    ]
    return union_all(parts)


def gold_class_counts(lake: Lake, strict: bool = False) -> DataFrame:
    """Rows per gold table, source table and the three classes of their field.

    Rows are counted per field name first, so that only names are classed.
    """
    parts = [
        lake.table("gold", name).groupBy(F.col(GOLD_SOURCE_COLUMN[name]).alias("source_table"), "col_name").agg(
            F.count(F.lit(1)).alias("n")
        ).withColumn("gold_table", F.lit(name))
        for name in GOLD_BUILDERS
    ]
    counts = union_all(parts)
    classed = with_field_classes(counts, field_classes(counts, strict))
    return classed.groupBy("gold_table", "source_table", "coverage_type", "metric", "unit").agg(F.sum("n").alias("row_count"))


def enriched_union(lake: Lake) -> DataFrame:
    """The rows of every enriched table, eleven silver columns, no source tag."""
    return union_all([lake.table("silver", t).select(*enriched_columns(lake.cfg.prefix)) for t in enriched_tables(lake.tables("silver"))])


def last_silver_run(lake: Lake) -> datetime | None:
    """When the latest silver run started, or None."""
    return lake.table("audit", LOAD_LOG).filter(F.col("step") == SILVER_START).agg(F.max("timestamp")).first()[0]


def enriched_in(lake: Lake, run_ts: datetime) -> set[str]:
    """Names of the bronze tables that the silver run of that start has enriched."""
    log = lake.table("audit", LOAD_LOG).filter((F.col("step") == SILVER_STEP) & (F.col("status") == "SUCCESS"))
    rows = log.filter(F.col("timestamp") == F.lit(run_ts).cast("timestamp")).select("source_file").collect()
    return {r.source_file.split(".", 1)[1] for r in rows}


# ---------------------------------------------------------------- keyed and partial re-runs

SOURCE_STATE = "silver_sources"


def upsert_bronze(lake: Lake, table: str, update: DataFrame, key: str = "bid_id", run_ts=None) -> DataFrame:
    """Merge a resubmitted file into a bronze table: every resubmitted plan's rows are replaced."""
    run_ts = run_ts or _now()
    n = lake.overwrite("bronze", table, replace_by_key(lake.table("bronze", table), update, key))
    return _run(lake, [lambda: (BRONZE_STEP, table, table, "merge", "SUCCESS", n, None)], run_ts)


def bronze_versions(lake: Lake, tables) -> dict[str, str]:
    """The key of each bronze table's files: it changes whenever the table is written."""
    return {t: files_key(lake.table("bronze", t)) for t in tables}


def record_sources(lake: Lake, versions: dict[str, str], run_ts=None) -> None:
    """Remember which versions of the bronze tables silver was last built from."""
    rows = [(t, key, run_ts or _now()) for t, key in versions.items()]
    recorded = lake.spark.createDataFrame(rows, "table_name string, files_key string, recorded timestamp")
    write = lake.append if lake.exists("audit", SOURCE_STATE) else lake.overwrite
    write("audit", SOURCE_STATE, recorded)


def changed_tables(lake: Lake) -> list[str]:
    """Candidate bronze tables written since silver was built from them, told by their files' names alone."""
    current = bronze_versions(lake, silver_candidates(lake.tables("bronze")))
    seen = {}
    if lake.exists("audit", SOURCE_STATE):
        latest = lake.table("audit", SOURCE_STATE).groupBy("table_name").agg(F.max_by("files_key", "recorded"))
        seen = dict(map(tuple, latest.collect()))
    return sorted(t for t, key in current.items() if seen.get(t) != key)


def enrich_and_record(lake: Lake, dictionary: DataFrame, tables=None) -> DataFrame:
    """:func:`enrich_bronze`, then record the versions of the tables enriched successfully.

    The versions are taken first: a table written meanwhile counts as changed.
    """
    versions = bronze_versions(lake, silver_candidates(lake.tables("bronze")) if tables is None else tables)
    log = enrich_bronze(lake, dictionary, tables)
    done = {r.source_file.split(".", 1)[1] for r in log.filter(F.col("status") == "SUCCESS").select("source_file").collect()}
    if done:
        record_sources(lake, {t: key for t, key in versions.items() if t in done})
    return log


def refresh_changed(lake: Lake, dictionary: DataFrame) -> list[str]:
    """Re-enrich only the bronze tables that changed since the last silver run; their names."""
    changed = changed_tables(lake)
    if changed:
        enrich_and_record(lake, dictionary, changed)
    return changed


def resume_enrich(lake: Lake, dictionary: DataFrame) -> DataFrame:
    """Finish the latest silver run: enrich the candidates that it has not enriched, as part of that run.

    Resuming a run that is complete does nothing.
    """
    run_ts = last_silver_run(lake)
    done = enriched_in(lake, run_ts) if run_ts else set()
    left = [n for n in silver_candidates(lake.tables("bronze")) if n not in done]
    return enrich_bronze(lake, dictionary, left, run_ts)


QUARANTINE_TABLE = "bid_id_quarantine"


def load_with_quarantine(
    lake: Lake, tables: dict[str, DataFrame], positioned: dict[str, DataFrame], run_ts=None
) -> DataFrame:
    """Load tables to bronze, malformed-id rows kept apart; ``positioned``: the same tables with a ``line_no`` column.

    Each bronze table receives its rows with a well-formed bid_id; all other
    rows go, with table_name, line_no, bid_id, normalised id and reason, to
    one quarantine table beside the logs.  Returns this run's load-log rows.
    """
    run_ts = run_ts or _now()
    lake.overwrite("audit", QUARANTINE_TABLE, union_all([quarantine_rows(df, t) for t, df in positioned.items()]))
    valid = {t: df.filter(~is_quarantined(df)) for t, df in tables.items()}
    return load_bronze(lake, valid, run_ts)
