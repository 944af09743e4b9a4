"""Jobs that derive, stage and check change events against source snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import paths as P
from tidemark.operators import capture as X
from tidemark.operators import envelope as E
from tidemark.operators import stateful as S
from tidemark.plans.apply import APPLY_CHANGES_SQL, apply_changes, catch_up
from tidemark.schemas import PRODUCTS, TARGET_COLUMNS
from tidemark.session import scratch_dir
from tidemark.sinks import changelog
from tidemark.sinks.archive import LineArchive
from tidemark.sinks.snapshots import SnapshotStore
from tidemark.sources import staging, tables
from tidemark.streaming.apply import ApplyBatch, run_to_end

# Pinned clock standing for "now": it names the day folder of staged files.
CLOCK = "2026-03-30T00:00:00Z"
STAGED_FOLDER = "public_products"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, name)


def backfill_events(spark: SparkSession, tables_dir: str, seq: int = 0) -> DataFrame:
    """Every current source row as an INSERT event with the snapshot's seq."""
    return X.backfill_events(spark, _table(spark, tables_dir, "products_src"), seq)


def snapshot_change_events(spark: SparkSession, tables_dir: str, seq: int = 1) -> DataFrame:
    """Net INSERT, UPDATE and DELETE events between the previous and the current source snapshot."""
    old = _table(spark, tables_dir, "products_src_prev")
    new = _table(spark, tables_dir, "products_src")
    return X.snapshot_changes(spark, old, new, seq)


def stage_events(spark: SparkSession, events: DataFrame, staging_root: str, clock_iso_utc: str = CLOCK) -> list[str]:
    """Write events as ``.jsonl`` change files under ``<staging_root>/public_products/<day>/``."""
    return changelog.write_change_log(spark, events, staging_root, STAGED_FOLDER, clock_iso_utc)


def write_change_log(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, clock_iso_utc: str = CLOCK
) -> DataFrame:
    """Stage the snapshot changes as JSON Lines files, then read them back through the parser.

    Returns the parsed events with ``folder``, the path part from the table folder to the day.
    """
    work = work_dir or scratch_dir(spark, "change-log")
    root = f"{work}/cdc-staging"
    stage_events(spark, snapshot_change_events(spark, tables_dir), root, clock_iso_utc)
    parsed = E.parse_changes(staging.read_change_files(spark, root), PRODUCTS)
    return parsed.select(P.folder_to_day(F.col("file_path"), PRODUCTS.folder).alias("folder"), *X.EVENT_COLUMNS)


def archive_change_log(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The staged lines of all captured tables in one columnar archive, each text once per table."""
    archive = LineArchive(spark, f"{work_dir or scratch_dir(spark, 'archive')}/archive")
    return archive.add(tables.change_lines(spark, tables_dir))


def reconcile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror against the previous source snapshot, key by key."""
    source = X.source_as_target(spark, _table(spark, tables_dir, "products_src_prev"))
    mirror = _table(spark, tables_dir, "mirror_products").select(*TARGET_COLUMNS)
    return X.reconcile(source, mirror)


def reconcile_after_apply(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The mirror after the whole change log against the current source; the report is written first."""
    work = work_dir or scratch_dir(spark, "reconcile")
    source = X.source_as_target(spark, _table(spark, tables_dir, "products_src"))
    report = X.reconcile(source, apply_changes(spark, tables_dir))
    report.write.parquet(f"{work}/report")
    return spark.read.parquet(f"{work}/report")


def backfill_target_table(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, clock_iso_utc: str = CLOCK
) -> DataFrame:
    """Re-send every source row as an INSERT through the normal staging, parsing and apply path.

    The backfill takes a seq newer than every change the mirror has stored, so it
    wins over them; it carries no deletes, so keys absent from the source stay.
    """
    work = work_dir or scratch_dir(spark, "backfill")
    store = SnapshotStore(spark, f"{work}/mirror", S.state_schema(PRODUCTS.target_schema))
    mirror = _table(spark, tables_dir, "mirror_products").select(*TARGET_COLUMNS)
    if store.refresh().latest_version() == 0:
        store.commit(S.initial_state(mirror), source="initial", count_where="NOT deleted")
    newest = store.read().agg(F.max("seq")).first()[0]
    events = X.backfill_events(spark, _table(spark, tables_dir, "products_src"), (newest or 0) + 1)
    root = f"{work}/after-{store.latest_version()}/cdc-staging"  # each run stages its own files
    stage_events(spark, events, root, clock_iso_utc)
    catch_up(spark, staging.read_change_files(spark, root), store, PRODUCTS, f"{work}/catch-up")
    return S.visible(store.read())


def capture_round_trip(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, clock_iso_utc: str = CLOCK
) -> DataFrame:
    """Diff two snapshots, stage the changes, stream them into the old snapshot, reconcile with the new.

    Every key of the current source comes back ``equal``.
    """
    work = work_dir or scratch_dir(spark, "round-trip")
    old = X.source_as_target(spark, _table(spark, tables_dir, "products_src_prev"))
    new = X.source_as_target(spark, _table(spark, tables_dir, "products_src"))
    root = f"{work}/cdc-staging"
    stage_events(spark, snapshot_change_events(spark, tables_dir), root, clock_iso_utc)
    store = SnapshotStore(spark, f"{work}/mirror", S.state_schema(PRODUCTS.target_schema))
    store.commit(S.initial_state(old), source="initial", count_where="NOT deleted")
    apply = ApplyBatch(store, PRODUCTS, quarantine=f"{work}/quarantine", reports=f"{work}/reports")
    run_to_end(staging.change_file_stream(spark, root), apply, f"{work}/checkpoint")
    report = X.reconcile(new, S.visible(store.refresh().read()))
    report.write.parquet(f"{work}/report")
    return spark.read.parquet(f"{work}/report")



# SQL (DuckDB dialect, tables as views under their names) restating each job's result;
# tests compare the jobs with it.
def _as_target_sql(table: str) -> str:
    return (
        f"SELECT id, name, CAST(price AS DOUBLE) AS price, timezone('UTC', updated_at) AS updated_at FROM {table}"
    )


def _reconcile_sql(source: str, target: str) -> str:
    """Key-by-key status of ``target`` against ``source`` (both SELECTs in target types)."""
    return f"""
    WITH s AS ({source}), t AS ({target}),
    sa AS (SELECT id, count(*) AS n, first(name) AS name, first(price) AS price, first(updated_at) AS ts
           FROM s GROUP BY id),
    ta AS (SELECT id, count(*) AS n, first(name) AS name, first(price) AS price, first(updated_at) AS ts
           FROM t GROUP BY id),
    j AS (SELECT coalesce(sa.id, ta.id) AS id, coalesce(sa.n, 0) AS n_source, coalesce(ta.n, 0) AS n_target,
                 sa.name IS DISTINCT FROM ta.name OR sa.price IS DISTINCT FROM ta.price
                 OR sa.ts IS DISTINCT FROM ta.ts AS differs
          FROM sa FULL OUTER JOIN ta ON sa.id IS NOT DISTINCT FROM ta.id)
    SELECT id, n_source, n_target,
        CASE WHEN n_target > 1 THEN 'duplicate' WHEN n_target = 0 THEN 'missing' WHEN n_source = 0 THEN 'extra'
             WHEN differs THEN 'different' ELSE 'equal' END AS status
    FROM j
    """


_SNAPSHOT_CHANGES = f"""
    WITH o AS ({_as_target_sql("products_src_prev")}), n AS ({_as_target_sql("products_src")})
    SELECT CASE WHEN o.id IS NULL THEN 'INSERT' WHEN n.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS op,
           CAST(1 AS BIGINT) AS seq, coalesce(n.id, o.id) AS id, n.name, n.price, n.updated_at
    FROM o FULL OUTER JOIN n ON o.id = n.id
    WHERE o.id IS NULL OR n.id IS NULL OR o.name IS DISTINCT FROM n.name OR o.price IS DISTINCT FROM n.price
          OR o.updated_at IS DISTINCT FROM n.updated_at
"""

BACKFILL_EVENTS_SQL = (
    "SELECT 'INSERT' AS op, CAST(0 AS BIGINT) AS seq, * FROM (" + _as_target_sql("products_src") + ")"
)
SNAPSHOT_CHANGE_EVENTS_SQL = _SNAPSHOT_CHANGES
WRITE_CHANGE_LOG_SQL = f"SELECT 'public_products/2026/03/30' AS folder, * FROM ({_SNAPSHOT_CHANGES})"
RECONCILE_TABLES_SQL = _reconcile_sql(
    _as_target_sql("products_src_prev"), "SELECT id, name, price, updated_at FROM mirror_products"
)
RECONCILE_AFTER_APPLY_SQL = _reconcile_sql(
    _as_target_sql("products_src"), f"SELECT * FROM ({APPLY_CHANGES_SQL})"
)
BACKFILL_TARGET_TABLE_SQL = (
    _as_target_sql("products_src")
    + " UNION ALL SELECT id, name, price, updated_at FROM mirror_products "
    "WHERE id IS NULL OR id NOT IN (SELECT id FROM products_src)"
)
CAPTURE_ROUND_TRIP_SQL = (
    "SELECT id, CAST(1 AS BIGINT) AS n_source, CAST(1 AS BIGINT) AS n_target, 'equal' AS status FROM products_src"
)


def reconcile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many keys fall in each status after applying the whole log, against the current source."""
    source = X.source_as_target(spark, _table(spark, tables_dir, "products_src"))
    return X.status_counts(X.reconcile(source, apply_changes(spark, tables_dir)))


RECONCILE_SUMMARY_SQL = f"SELECT status, count(*) AS n_keys FROM ({RECONCILE_AFTER_APPLY_SQL}) GROUP BY status"

ARCHIVE_CHANGE_LOG_SQL = r"""
WITH staged AS (
    SELECT *, regexp_extract(file_path, '.*/cdc-staging/([^/]*)', 1) AS source_table FROM change_lines
    WHERE contains(file_path, '/cdc-staging/')
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY source_table, line) AS n_copies,
           row_number() OVER (PARTITION BY source_table, line ORDER BY file_path DESC, line_no DESC) AS rn
    FROM staged
)
SELECT source_table, CAST(try_strptime(nullif(regexp_extract(file_path,
           '.*/cdc-staging/[^/]*/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), ''), '%Y/%m/%d') AS DATE) AS day,
       file_path, line_no, n_copies, line
FROM placed WHERE rn = 1
"""
