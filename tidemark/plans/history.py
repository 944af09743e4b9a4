"""Jobs that apply the change log one staged file at a time, as a stream with one file per
micro-batch does, and inspect the resulting table history.

The valid changes are parsed once and written to a work table, cutting the lineage back to the
raw lines. One Spark job then finds the rows of all versions (see
:func:`tidemark.operators.history.rows_by_version`) and stores them with the versions that hold them,
so the number of files adds no jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import capture as X
from tidemark.operators import envelope as E
from tidemark.operators import history as H
from tidemark.operators import latency as L
from tidemark.operators import merge as M
from tidemark.operators import ranking
from tidemark.operators import stateful as S
from tidemark.operators import versions as V
from tidemark.plans.apply import APPLY_CHANGES_SQL
from tidemark.plans.parsing import CLASSIFIED_PRODUCT_LINES_SQL, STAMPED_CHANGES_SQL, parsed_changes_table
from tidemark.schemas import PRODUCTS, TARGET_COLUMNS
from tidemark.session import scratch_dir
from tidemark.sinks import fs
from tidemark.sinks.snapshots import BucketedStore, SnapshotStore
from tidemark.sources import staging, tables
from tidemark.streaming.apply import commit_batch

# Tombstones older than this seq (2026-03-16 00:00 UTC in the capture's clock) may be dropped.
TOMBSTONE_SEQ_BELOW = 227023257600000000


def _mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "mirror_products").select(*TARGET_COLUMNS)


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "staged_objects")


# Key range per stored bucket: a commit rewrites only the buckets its keys fall in.
BUCKET_WIDTH = 1_000_000


def _store(spark: SparkSession, work: str) -> SnapshotStore:
    return BucketedStore(spark, f"{work}/mirror", S.state_schema(PRODUCTS.target_schema), "id", BUCKET_WIDTH)


def _stored_versions(spark: SparkSession, tables_dir: str, changes: DataFrame, batches: DataFrame, work: str) -> DataFrame:
    """The rows of all versions, written to ``<work>/rows``: the mirror, then one version per batch."""
    H.rows_by_version(_mirror(spark, tables_dir), changes, batches, PRODUCTS.key).write.parquet(f"{work}/rows")
    return spark.read.parquet(f"{work}/rows")


def _in_arrival_order(spark: SparkSession, tables_dir: str, changes: DataFrame) -> DataFrame:
    """``file_path, version``: each file with a valid change leads to the next version, the first one to version 2."""
    order = staging.arrival_order(_objects(spark, tables_dir), changes.select("file_path"))
    return order.select("file_path", (F.col("file_rank") + 1).alias("version"))


def build_history(spark: SparkSession, tables_dir: str, work: str) -> tuple[DataFrame, DataFrame]:
    """The rows of all versions, and the list ``version, source_file, n_rows``.

    Version 1 is the mirror; each product file with a valid change then adds one, in arrival order.
    """
    changes = parsed_changes_table(spark, tables_dir, work)
    batches = _in_arrival_order(spark, tables_dir, changes)
    rows = _stored_versions(spark, tables_dir, changes, batches, work)
    first = spark.range(1).select(F.lit(None).cast("string").alias("source_file"), F.lit(1).alias("version"))
    versions = first.unionByName(batches.withColumnRenamed("file_path", "source_file"))
    return rows, H.version_sizes(rows, versions).select("version", "source_file", "n_rows")


def ignore_stale_events(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply the log file by file in descending path order; late changes cannot undo newer ones."""
    work = work_dir or scratch_dir(spark, "stale-safe")
    changes = parsed_changes_table(spark, tables_dir, work)
    files = changes.select("file_path").distinct()
    backwards = ranking.rank_rows(files, ["file_path"], [F.desc("file_path")], "rank")
    batches = backwards.select("file_path", (F.col("rank") + 1).cast("int").alias("version"))
    return S.visible(H.at_version(_stored_versions(spark, tables_dir, changes, batches, work)))


def replay_failed_batch(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply each file in arrival order twice in a row; the replays change nothing."""
    work = work_dir or scratch_dir(spark, "replay")
    changes = parsed_changes_table(spark, tables_dir, work)
    once = _in_arrival_order(spark, tables_dir, changes)
    twice = F.explode(F.array(2 * F.col("version") - 2, 2 * F.col("version") - 1))
    batches = once.select("file_path", twice.alias("version"))
    return S.visible(H.at_version(_stored_versions(spark, tables_dir, changes, batches, work)))


def product_history(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every version each product has had: its values, the changes that opened and ended it, and whether it still holds."""
    work = work_dir or scratch_dir(spark, "product-history")
    changes = parsed_changes_table(spark, tables_dir, work)
    by_range = V.changes_by_range(changes, f"{work}/changes-by-range", PRODUCTS.key)
    return V.key_versions(by_range, PRODUCTS.field_names, PRODUCTS.key)


def literal_batches_apply(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each product file as its own plain-formula batch in arrival order; the last commit wins."""
    changes = parsed_changes_table(spark, tables_dir, work_dir or scratch_dir(spark, "literal-batches"))
    order = staging.arrival_order(_objects(spark, tables_dir))
    return H.literal_by_file(_mirror(spark, tables_dir), changes, order)


def table_versions(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """``version, source_file, n_rows`` of the history: one version per file with a valid change."""
    return build_history(spark, tables_dir, work_dir or scratch_dir(spark, "versions"))[1]


def mirror_change_feed(spark: SparkSession, tables_dir: str, since: int = 1, work_dir: str | None = None) -> DataFrame:
    """The rows that each version after ``since`` added to and removed from the mirror, for readers that keep a copy."""
    rows, _ = build_history(spark, tables_dir, work_dir or scratch_dir(spark, "change-feed"))
    return H.row_changes(rows, since)


def daily_catalogue_report(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per day with a change: the catalogue's size, its added, removed and repriced products and its average price.

    A change counts on the UTC day of its ``source_timestamp``, however late it was staged. Changes without a
    readable one are left out.
    """
    work = work_dir or scratch_dir(spark, "daily-catalogue")
    lines = E.feed_lines(tables.change_lines(spark, tables_dir), PRODUCTS)
    valid = L.stamped(E.classify(lines, PRODUCTS, texts=L.TIMESTAMP)).where("reject_reason IS NULL")
    valid.select("file_path", "line_no", "seq", "op", *TARGET_COLUMNS, "day").write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    version = F.row_number().over(Window.orderBy("day")) + 1
    days = changes.select("day").distinct().select("day", version.alias("version"))
    before = X.source_as_target(spark, tables.read_table(spark, tables_dir, "products_src_prev"))
    return H.daily_figures(H.rows_by_version(before, changes, days, PRODUCTS.key, batch="day"), days)


def time_travel_read(spark: SparkSession, tables_dir: str, version: int = 2, work_dir: str | None = None) -> DataFrame:
    """The visible rows of an earlier version of the history: the mirror after the first ``version - 1`` files, applied at once."""
    changes = parsed_changes_table(spark, tables_dir, work_dir or scratch_dir(spark, "time-travel"))
    order = staging.arrival_order(_objects(spark, tables_dir), changes.select("file_path"))
    earlier = order.where(F.col("file_rank") < version).select("file_path")
    if version < 1 or earlier.count() < version - 1:
        raise ValueError(f"the history has no version {version}")
    return M.apply_changes(_mirror(spark, tables_dir), changes.join(earlier, "file_path", "left_semi"), PRODUCTS.key)


def prune_table_versions(spark: SparkSession, tables_dir: str, keep: int = 3, work_dir: str | None = None) -> DataFrame:
    """Delete all but the newest ``keep`` versions; list the remaining ones.

    The rows that a remaining version holds are written to ``<work_dir>/kept-rows``, then the full history is deleted.
    """
    work = work_dir or scratch_dir(spark, "prune")
    rows, versions = build_history(spark, tables_dir, work)
    versions.write.parquet(f"{work}/versions")
    versions = spark.read.parquet(f"{work}/versions")
    oldest = max(1, versions.agg(F.max("version")).first()[0] - keep + 1)
    H.drop_versions(rows, oldest).write.parquet(f"{work}/kept-rows")
    fs.delete(spark, f"{work}/rows")
    remaining = versions.where(F.col("version") >= oldest).select("version")
    return H.version_sizes(spark.read.parquet(f"{work}/kept-rows"), remaining)


def tombstone_compaction(
    spark: SparkSession, tables_dir: str, seq_below: int = TOMBSTONE_SEQ_BELOW, work_dir: str | None = None
) -> DataFrame:
    """Stored state after every valid change, rewritten without tombstones older than ``seq_below``."""
    work = work_dir or scratch_dir(spark, "compaction")
    store = _store(spark, work)
    store.commit(S.initial_state(_mirror(spark, tables_dir)), source=None, count_where="NOT deleted")
    commit_batch(store, parsed_changes_table(spark, tables_dir, work), PRODUCTS.key, source="all changes")
    store.commit(S.compact_tombstones(store.read(), seq_below), source="compaction", count_where="NOT deleted")
    return store.read().select(*TARGET_COLUMNS, "seq", "deleted")


# SQL (DuckDB dialect, tables as views under their names) restating each job's result;
# tests compare the jobs with it. Applying files one at a time with remembered seqs
# ends where applying them all at once does.
IGNORE_STALE_EVENTS_SQL = APPLY_CHANGES_SQL
REPLAY_FAILED_BATCH_SQL = APPLY_CHANGES_SQL

_RANKED_VALID = (
    "WITH "
    + CLASSIFIED_PRODUCT_LINES_SQL
    + """, ranked AS (
    SELECT v.*, o.rk FROM valid v
    JOIN (SELECT path, row_number() OVER (ORDER BY modification_time, path) AS rk FROM staged_objects) o
      ON v.file_path = o.path
)"""
)

LITERAL_BATCHES_APPLY_SQL = (
    _RANKED_VALID
    + """, kept AS (SELECT * FROM ranked WHERE id <> 0),
last AS (SELECT id, max(rk) AS last_rk FROM kept GROUP BY id)
SELECT id, name, price, updated_at FROM mirror_products WHERE id IS NULL OR id NOT IN (SELECT id FROM last)
UNION ALL
SELECT k.id, k.name, k.price, k.updated_at FROM kept k JOIN last l ON k.id = l.id AND k.rk = l.last_rk
WHERE k.op <> 'DELETE'
"""
)

TIME_TRAVEL_READ_SQL = (
    _RANKED_VALID
    + """, first_file AS (SELECT * FROM ranked WHERE rk = (SELECT min(rk) FROM ranked)),
winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST,
            file_path DESC, line_no DESC) AS rn FROM first_file) WHERE rn = 1)
SELECT id, name, price, updated_at FROM mirror_products WHERE id IS NULL OR id NOT IN (SELECT id FROM winners)
UNION ALL SELECT id, name, price, updated_at FROM winners WHERE op <> 'DELETE'
"""
)

TOMBSTONE_COMPACTION_SQL = (
    "WITH "
    + CLASSIFIED_PRODUCT_LINES_SQL
    + """, winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST,
            file_path DESC, line_no DESC) AS rn FROM valid) WHERE rn = 1),
state AS (
    SELECT id, name, price, updated_at, CAST(NULL AS BIGINT) AS seq, false AS deleted FROM mirror_products
    WHERE id IS NULL OR id NOT IN (SELECT id FROM winners)
    UNION ALL
    SELECT id, name, price, updated_at, seq, op = 'DELETE' AS deleted FROM winners
)
SELECT * FROM state WHERE NOT (deleted AND (seq IS NULL OR seq < 227023257600000000))
"""
)

# Version 1 is the mirror; version k + 1 is the state after the first k files (in
# arrival order) that hold a valid change. Its visible rows are the mirror rows no
# applied change touched plus one row per touched key whose newest change is an upsert.
_VERSIONS_SQL = (
    "WITH "
    + CLASSIFIED_PRODUCT_LINES_SQL
    + """, files AS (
    SELECT DISTINCT v.file_path, o.modification_time FROM valid v JOIN staged_objects o ON o.path = v.file_path
), ranked_files AS (
    SELECT file_path, row_number() OVER (ORDER BY modification_time, file_path) AS fr FROM files
), changes AS (
    SELECT v.*, f.fr FROM valid v JOIN ranked_files f USING (file_path)
), versions AS (
    SELECT 0 AS fr, CAST(NULL AS VARCHAR) AS source_file
    UNION ALL SELECT fr, file_path FROM ranked_files
)"""
)

TABLE_VERSIONS_SQL = (
    _VERSIONS_SQL
    + """, first_touch AS (
    SELECT id, min(fr) AS fr FROM changes GROUP BY id
), first_touched_rows AS (
    SELECT ft.fr, count(*) AS n FROM mirror_products m JOIN first_touch ft ON m.id = ft.id GROUP BY ft.fr
), untouched_rows AS (
    SELECT ver.fr,
        (SELECT count(*) FROM mirror_products)
        - coalesce(sum(t.n) OVER (ORDER BY ver.fr ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS n
    FROM versions ver LEFT JOIN first_touched_rows t USING (fr)
), winners AS (
    SELECT ver.fr, c.id, c.op,
        row_number() OVER (PARTITION BY ver.fr, c.id ORDER BY c.seq DESC NULLS LAST, c.file_path DESC,
                           c.line_no DESC) AS rn
    FROM versions ver JOIN changes c ON c.fr <= ver.fr
), upserted AS (
    SELECT fr, count(*) AS n FROM winners WHERE rn = 1 AND op <> 'DELETE' GROUP BY fr
)
SELECT CAST(ver.fr + 1 AS INTEGER) AS version, ver.source_file,
       CAST(u.n + coalesce(w.n, 0) AS BIGINT) AS n_rows
FROM versions ver JOIN untouched_rows u USING (fr) LEFT JOIN upserted w USING (fr)
"""
)

PRUNE_TABLE_VERSIONS_SQL = (
    f"WITH history AS ({TABLE_VERSIONS_SQL}) "
    "SELECT version, n_rows FROM history WHERE version > (SELECT max(version) FROM history) - 3"
)

PRODUCT_HISTORY_SQL = f"""
WITH {CLASSIFIED_PRODUCT_LINES_SQL}, one AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, seq ORDER BY file_path DESC, line_no DESC) AS rn FROM valid)
    WHERE rn = 1
), compared AS (
    SELECT *, op = 'DELETE' AS deleted, lag(op) OVER w AS op0, lag(name) OVER w AS name0, lag(price) OVER w AS price0,
           lag(updated_at) OVER w AS updated0
    FROM one WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST)
), steps AS (
    SELECT *, NOT deleted AS opens FROM compared
    WHERE deleted OR op0 IS NULL OR op0 = 'DELETE' OR name IS DISTINCT FROM name0 OR price IS DISTINCT FROM price0
          OR updated_at IS DISTINCT FROM updated0
), numbered AS (
    SELECT *, CAST(sum(CAST(opens AS INT)) OVER w AS BIGINT) AS version, lead(seq) OVER w AS to_seq
    FROM steps WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST)
)
SELECT id, version, name, price, updated_at, seq AS from_seq, to_seq, to_seq IS NULL AS is_current FROM numbered WHERE opens
"""

MIRROR_CHANGE_FEED_SQL = (
    _VERSIONS_SQL
    + """, winners AS (
    SELECT ver.fr AS upto, c.*, row_number() OVER (PARTITION BY ver.fr, c.id ORDER BY c.seq DESC NULLS LAST, c.file_path DESC,
                                                 c.line_no DESC) AS rn
    FROM versions ver JOIN changes c ON c.fr <= ver.fr
), held AS (
    SELECT ver.fr AS upto, m.id, m.name, m.price, m.updated_at FROM versions ver CROSS JOIN mirror_products m
    WHERE NOT EXISTS (SELECT 1 FROM changes c WHERE c.id = m.id AND c.fr <= ver.fr)
    UNION ALL
    SELECT upto, id, name, price, updated_at FROM winners WHERE rn = 1 AND op <> 'DELETE'
), newer AS (SELECT * FROM held WHERE upto > 0),
older AS (SELECT upto + 1 AS upto, id, name, price, updated_at FROM held WHERE upto < (SELECT max(fr) FROM versions))
SELECT CAST(upto + 1 AS INTEGER) AS version, 'added' AS change, id, name, price, updated_at FROM (FROM newer EXCEPT ALL FROM older)
UNION ALL
SELECT CAST(upto + 1 AS INTEGER), 'removed', id, name, price, updated_at FROM (FROM older EXCEPT ALL FROM newer)
"""
)

DAILY_CATALOGUE_REPORT_SQL = f"""
WITH {STAMPED_CHANGES_SQL}, days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM stamped)
), winners AS (
    SELECT d.n, c.id, c.op, c.price, row_number() OVER (PARTITION BY d.n, c.id ORDER BY c.seq DESC NULLS LAST, c.file_path DESC,
                                                        c.line_no DESC) AS rn
    FROM days d JOIN stamped c ON c.day <= d.day
), catalogue AS (
    SELECT 0 AS n, id, CAST(price AS DOUBLE) AS price FROM products_src_prev
    UNION ALL
    SELECT d.n, p.id, CAST(p.price AS DOUBLE) FROM days d CROSS JOIN products_src_prev p
    WHERE NOT EXISTS (SELECT 1 FROM stamped c WHERE c.id = p.id AND c.day <= d.day)
    UNION ALL
    SELECT n, id, price FROM winners WHERE rn = 1 AND op <> 'DELETE'
), compared AS (
    SELECT coalesce(a.n, b.n + 1) AS n, a.id AS new_id, b.id AS old_id, a.price AS new_price, b.price AS old_price
    FROM catalogue a FULL JOIN catalogue b ON a.id = b.id AND a.n = b.n + 1
)
SELECT d.day, count(new_id) AS n_products, count(*) FILTER (old_id IS NULL) AS n_added, count(*) FILTER (new_id IS NULL) AS n_removed,
       count(*) FILTER (new_id IS NOT NULL AND old_id IS NOT NULL AND new_price IS DISTINCT FROM old_price) AS n_repriced,
       avg(new_price) AS avg_price
FROM days d JOIN compared c ON c.n = d.n GROUP BY d.day
"""
