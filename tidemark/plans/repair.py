"""Jobs that bring the mirror back in step: missed files, quarantined changes, and differences from the source.

Each keeps its mirror, with one version per commit, under its work folder. Run again with the same
folder, a job finds its earlier work there and has nothing left to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import capture as X
from tidemark.operators import envelope as E
from tidemark.operators import merge as M
from tidemark.operators import stateful as S
from tidemark.plans.apply import catch_up
from tidemark.plans.capture import CLOCK, RECONCILE_AFTER_APPLY_SQL, stage_events
from tidemark.plans.parsing import CLASSIFIED_PRODUCT_LINES_SQL
from tidemark.schemas import PRODUCTS, TARGET_COLUMNS, UNKNOWN_OP
from tidemark.session import scratch_dir
from tidemark.sinks.snapshots import SnapshotStore
from tidemark.sources import staging, tables
from tidemark.streaming.apply import commit_batch

KEY = PRODUCTS.key


def _opened(spark: SparkSession, tables_dir: str, work: str) -> SnapshotStore:
    """The mirror kept under ``work``, which starts as ``mirror_products``."""
    store = SnapshotStore(spark, f"{work}/mirror", S.state_schema(PRODUCTS.target_schema))
    if store.refresh().latest_version() == 0:
        mirror = tables.read_table(spark, tables_dir, "mirror_products").select(*TARGET_COLUMNS)
        store.commit(S.initial_state(mirror), source="initial", count_where="NOT deleted")
    return store


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.source_as_target(spark, tables.read_table(spark, tables_dir, "products_src"))


class AppliedFiles:
    """The files that a mirror's versions have applied, one folder of paths per version.

    A folder is written just before its version is committed and counts only once that version
    exists, so files and version take effect together. A failed run's folder is written anew.
    """

    def __init__(self, store: SnapshotStore, root: str):
        self.store, self.root = store, root

    def read(self) -> DataFrame:
        spark = self.store.spark
        if self.store.refresh().latest_version() < 2:
            return spark.createDataFrame([], "file_path string")
        recorded = spark.read.schema("file_path string, version int").parquet(self.root)
        return recorded.where(F.col("version") <= self.store.latest_version()).select("file_path").distinct()

    def record_next(self, files: DataFrame) -> None:
        version = self.store.refresh().latest_version() + 1
        files.select("file_path").distinct().write.mode("overwrite").parquet(f"{self.root}/version={version}")


def apply_new_files(lines: DataFrame, store: SnapshotStore, applied: AppliedFiles, work: str) -> int | None:
    """Apply the product files among ``lines`` that ``applied`` does not list, as one version; returns it, or None if there are none.

    Rejected lines go to ``<work>/quarantine`` with their reasons. Files without a valid change stay
    unlisted; looking at them again changes nothing.
    """
    missed = E.feed_lines(lines, PRODUCTS).join(applied.read(), "file_path", "left_anti")
    applied.record_next(missed)
    return catch_up(store.spark, missed, store, PRODUCTS, work)


def catch_up_missed_files(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply the product files that the notification-driven job never did; lists each product this changes, as it is afterwards."""
    work = work_dir or scratch_dir(spark, "missed-files")
    store = _opened(spark, tables_dir, work)
    applied = AppliedFiles(store, f"{work}/applied-files")
    lines = tables.change_lines(spark, tables_dir)
    if store.latest_version() == 1:
        known = tables.read_table(spark, tables_dir, "applied_files").select("file_path")
        apply_new_files(lines.join(known, "file_path", "left_semi"), store, applied, f"{work}/known")
    before = store.latest_version()
    run = f"{work}/after-{before}"
    if apply_new_files(lines, store, applied, run) is None:
        return spark.createDataFrame([], "id long, effect string, name string, price double, updated_at timestamp")
    touched = M.touched_keys(E.valid_changes(spark.read.parquet(f"{run}/classified")))
    old, new = (S.visible(store.read(v)).join(touched, KEY, "left_semi") for v in (before, store.latest_version()))
    return X.changed_rows(old, new, KEY)


def repair_mirror(spark: SparkSession, tables_dir: str, work_dir: str | None = None, clock_iso_utc: str = CLOCK) -> DataFrame:
    """The corrections that make the mirror, after the whole log, equal its source; they are applied as the newest changes.

    They take the way of all changes: staged as files, parsed, and merged into one new version.
    Afterwards the mirror is compared with the source again (``<work>/reconciliation-<version>``).
    """
    work = work_dir or scratch_dir(spark, "repair")
    store = _opened(spark, tables_dir, work)
    if store.latest_version() == 1:
        catch_up(spark, tables.change_lines(spark, tables_dir), store, PRODUCTS, f"{work}/log")
    run = f"{work}/repair-{store.latest_version()}"
    source = _source(spark, tables_dir)
    X.corrections(source, S.visible(store.read()), KEY).write.parquet(f"{run}/corrections")
    corrections = spark.read.parquet(f"{run}/corrections")
    newest = store.read().agg(F.max("seq")).first()[0] or 0
    stage_events(spark, corrections.withColumn("seq", F.lit(newest + 1)), f"{run}/cdc-staging", clock_iso_utc)
    if not corrections.isEmpty():
        catch_up(spark, staging.read_change_files(spark, f"{run}/cdc-staging"), store, PRODUCTS, run)
    X.reconcile(source, S.visible(store.read())).write.mode("overwrite").parquet(f"{work}/reconciliation-{store.latest_version()}")
    return corrections


def explain_differences(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every product whose mirror rows differ from the source after the whole log, and whether a rejected change explains it.

    ``cause`` is ``rejected`` if a change newer than the product's last valid one was rejected (with
    the reason of the newest), ``untouched`` if it has no valid change, else ``unexplained``.
    """
    path = f"{work_dir or scratch_dir(spark, 'differences')}/classified"
    lines = E.feed_lines(tables.change_lines(spark, tables_dir), PRODUCTS)
    E.classify(lines, PRODUCTS).drop("line").write.parquet(path)
    classified = spark.read.parquet(path)
    valid = E.valid_changes(classified, PRODUCTS)
    mirror = tables.read_table(spark, tables_dir, "mirror_products").select(*TARGET_COLUMNS)
    report = X.reconcile(_source(spark, tables_dir), M.apply_changes(mirror, valid, KEY))
    rejected = classified.where(F.col("reject_reason").isNotNull() & F.col("seq").isNotNull() & F.col(KEY).isNotNull())
    return X.explained(report.where("status <> 'equal'"), M.latest_per_key(valid, KEY), M.latest_per_key(rejected, KEY), KEY)


def sweep_after_backfill(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, read_method: str = "postgresql-backfill"
) -> DataFrame:
    """Mirror rows that a backfill of the whole table did not send again, so whose deletion was lost; removes them.

    A row is stale if its newest change is older than the backfill's first. ``removed`` is false for all rows if the
    backfill is incomplete: one of its lines was rejected, or one of its folders has a compressed file, which is not read.
    Removed rows stay as tombstones of the backfill's instant, so that late changes from before it cannot revive them.
    """
    work = work_dir or scratch_dir(spark, "sweep")
    store = _opened(spark, tables_dir, work)
    path = f"{work}/classified"
    if store.latest_version() == 1:
        lines = E.feed_lines(tables.change_lines(spark, tables_dir), PRODUCTS)
        E.classify(lines, PRODUCTS, texts={"read_method": "$.read_method"}).drop("line").write.mode("overwrite").parquet(path)
        commit_batch(store, E.valid_changes(spark.read.parquet(path), PRODUCTS), KEY, source="log")
    backfill = spark.read.parquet(path).where(F.col("read_method") == read_method)
    first, rejected = backfill.agg(
        F.min(F.when(F.col("reject_reason").isNull(), F.col("seq"))), F.count("reject_reason")
    ).first()
    folder = F.regexp_extract("path", "^(.*)/", 1).alias("folder")
    compressed = tables.read_table(spark, tables_dir, "staged_objects").where(F.col("path").endswith(PRODUCTS.suffix + ".gz")).select(folder)
    complete = rejected == 0 and compressed.join(backfill.select(F.col("file_path").alias("path")).select(folder), "folder", "left_semi").isEmpty()

    state = store.read()
    older = F.col("seq").isNull() | (F.col("seq") < F.lit(first))
    stale = F.lit(first is not None) & ~F.col("deleted") & F.col(KEY).isNotNull() & older
    if complete and first is not None:
        swept = {
            "seq": F.lit(first),
            "deleted": F.lit(True),
            "change_file": F.coalesce("change_file", F.lit("")),
            "change_line": F.coalesce("change_line", F.lit(0)),
        }
        marked = state.withColumn("stale", stale)
        after = marked.withColumns({c: F.when(F.col("stale"), v).otherwise(F.col(c)) for c, v in swept.items()})
        store.commit(after.drop("stale"), source="sweep", count_where="NOT deleted")
    return state.where(stale).select(*TARGET_COLUMNS, F.col("seq").alias("last_seq"), F.lit(complete).alias("removed"))


def replay_quarantine(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Recover quarantined changes whose type is only misspelled in case or misplaced, and apply them as one new version.

    ``applied`` tells whether a recovered change is its product's newest: the mirror remembers each
    product's last change, so an older one has no effect. ``<work>/quarantine`` holds what stays rejected.
    """
    work = work_dir or scratch_dir(spark, "replay-quarantine")
    store = _opened(spark, tables_dir, work)
    if store.latest_version() == 1:
        catch_up(spark, tables.change_lines(spark, tables_dir), store, PRODUCTS, f"{work}/log")
    rejected = spark.read.parquet(f"{work}/log/quarantine")
    again = E.classify(rejected.where(F.col("reject_reason") == UNKNOWN_OP).drop("reject_reason"), PRODUCTS, lenient=True)
    E.valid_changes(again, PRODUCTS).write.mode("overwrite").parquet(f"{work}/recovered")
    recovered = spark.read.parquet(f"{work}/recovered")
    if not recovered.isEmpty():
        commit_batch(store, recovered, KEY, source="quarantine")
    rejected.join(recovered, ["file_path", "line_no"], "left_anti").write.mode("overwrite").parquet(f"{work}/quarantine")
    last = store.read().select(KEY, F.col("change_file").alias("file_path"), F.col("change_line").alias("line_no"), F.lit(True).alias("applied"))
    return recovered.join(last, [KEY, "file_path", "line_no"], "left").select(
        "file_path", "line_no", "seq", "op", *TARGET_COLUMNS, F.coalesce("applied", F.lit(False)).alias("applied")
    )


# SQL (DuckDB dialect, tables as views under their names) restating each job's result;
# tests compare the jobs with it.
def _applied_sql(changes: str) -> str:
    """The mirror after the winning changes among ``changes``, a condition on valid ones."""
    return f"""
    SELECT id, name, price, updated_at FROM mirror_products
    WHERE id IS NULL OR id NOT IN (SELECT id FROM valid WHERE {changes})
    UNION ALL SELECT id, name, price, updated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST, file_path DESC, line_no DESC) AS rn
        FROM valid WHERE {changes}) WHERE rn = 1 AND op <> 'DELETE'
    """


CATCH_UP_MISSED_FILES_SQL = f"""
WITH {CLASSIFIED_PRODUCT_LINES_SQL}, old AS ({_applied_sql("file_path IN (SELECT file_path FROM applied_files)")}),
new AS ({_applied_sql("true")}), changed AS (
    SELECT DISTINCT id FROM ((SELECT * FROM old EXCEPT ALL SELECT * FROM new) UNION ALL (SELECT * FROM new EXCEPT ALL SELECT * FROM old))
    WHERE id IS NOT NULL
)
SELECT c.id, CASE WHEN c.id NOT IN (SELECT id FROM old WHERE id IS NOT NULL) THEN 'added' WHEN n.id IS NULL THEN 'removed'
                  ELSE 'changed' END AS effect, n.name, n.price, n.updated_at
FROM changed c LEFT JOIN new n USING (id)
"""

_DIFFERENCES = f"SELECT * FROM ({RECONCILE_AFTER_APPLY_SQL}) WHERE status <> 'equal'"

REPAIR_MIRROR_SQL = f"""
SELECT CASE WHEN n_source = 0 THEN 'DELETE' WHEN n_target = 0 THEN 'INSERT' ELSE 'UPDATE' END AS op, d.id, s.name,
       CAST(s.price AS DOUBLE) AS price, timezone('UTC', s.updated_at) AS updated_at
FROM ({_DIFFERENCES}) d LEFT JOIN products_src s ON s.id = d.id WHERE d.id IS NOT NULL
"""

EXPLAIN_DIFFERENCES_SQL = f"""
WITH {CLASSIFIED_PRODUCT_LINES_SQL}, winners AS (
    SELECT id, max(seq) AS seq FROM valid GROUP BY id
), rejected AS (
    SELECT id, seq, reject_reason,
           row_number() OVER (PARTITION BY id ORDER BY seq DESC, file_path DESC, line_no DESC) AS rn
    FROM classified WHERE reject_reason IS NOT NULL AND id IS NOT NULL AND seq IS NOT NULL
), joined AS (
    SELECT d.id, d.status, w.id IS NOT NULL AS touched, r.seq > coalesce(w.seq, -9223372036854775808) OR (r.id IS NOT NULL AND w.seq IS NULL) AS newer, r.reject_reason
    FROM ({_DIFFERENCES}) d LEFT JOIN winners w ON w.id = d.id LEFT JOIN rejected r ON r.id = d.id AND r.rn = 1
)
SELECT id, status, CASE WHEN newer THEN 'rejected' WHEN NOT touched THEN 'untouched' ELSE 'unexplained' END AS cause,
       CASE WHEN newer THEN reject_reason END AS reject_reason
FROM joined
"""

SWEEP_AFTER_BACKFILL_SQL = f"""
WITH {CLASSIFIED_PRODUCT_LINES_SQL}, backfill AS (
    SELECT *, regexp_extract(file_path, '^(.*)/', 1) AS folder FROM classified
    WHERE reject_reason IS DISTINCT FROM 'malformed_json'
      AND json_extract_string(CASE WHEN json_valid(line) THEN line END, '$.read_method') = 'postgresql-backfill'
), facts AS (
    SELECT min(seq) FILTER (reject_reason IS NULL) AS b, count(reject_reason) = 0 AND NOT EXISTS (
        SELECT 1 FROM staged_objects o WHERE suffix(o.path, '.jsonl.gz')
          AND regexp_extract(o.path, '^(.*)/', 1) IN (SELECT folder FROM backfill)) AS complete
    FROM backfill
), winners AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST, file_path DESC, line_no DESC) AS rn
                   FROM valid) WHERE rn = 1
), target AS (
    SELECT id, name, price, updated_at, CAST(NULL AS BIGINT) AS last_seq FROM mirror_products
    WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM winners)
    UNION ALL SELECT id, name, price, updated_at, seq FROM winners WHERE op <> 'DELETE'
)
SELECT target.*, complete AS removed FROM target, facts WHERE b IS NOT NULL AND (last_seq IS NULL OR last_seq < b)
"""
