"""Jobs that apply the product change log to the mirror, in one batch.

The target is ``mirror_products`` as last committed; the batch is every valid
product change. Jobs that publish a table write under a fresh folder below the
session's checkpoint root (or ``work_dir`` when given) and return what they wrote.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import envelope as E
from tidemark.operators import merge as M
from tidemark.operators import stateful as S
from tidemark.plans.parsing import CLASSIFIED_PRODUCT_LINES_SQL, parse_change_events
from tidemark.schemas import CATEGORIES, PRODUCTS, TARGET_COLUMNS, Feed
from tidemark.session import scratch_dir
from tidemark.sinks.partitioned import PartitionedTarget
from tidemark.sinks.snapshots import SnapshotStore
from tidemark.sources import tables
from tidemark.streaming.apply import commit_batch


def _mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "mirror_products").select(*TARGET_COLUMNS)


def apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mirror after all valid changes as one batch: the newest change per key wins."""
    return M.apply_changes(_mirror(spark, tables_dir), parse_change_events(spark, tables_dir))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's winning valid change, with all of its columns."""
    winners = M.latest_per_key(parse_change_events(spark, tables_dir))
    return winners.select("id", "seq", "op", "name", "price", "updated_at", "file_path", "line_no")


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct keys the valid changes touch, of every change type."""
    return M.touched_keys(parse_change_events(spark, tables_dir))


def anti_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror rows whose key no valid change touches (NULL keys kept)."""
    return M.anti_join_keys(_mirror(spark, tables_dir), distinct_keys(spark, tables_dir))


def delete_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mirror without every row of each key that a valid DELETE names."""
    deletes = parse_change_events(spark, tables_dir).filter(F.col("op") == "DELETE")
    return M.delete_by_keys(_mirror(spark, tables_dir), deletes)


def append_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mirror plus every valid upsert in target schema, with no key check."""
    rows = E.conform(parse_change_events(spark, tables_dir), PRODUCTS)
    return M.append_rows(_mirror(spark, tables_dir), rows)


def literal_apply_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mirror after the whole log by the plain formula: delete touched keys, append upserts."""
    return M.apply_literal(_mirror(spark, tables_dir), parse_change_events(spark, tables_dir))


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product file: valid changes, upserts and distinct keys."""
    return M.batch_counts(parse_change_events(spark, tables_dir))


def skip_empty_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product file: whether it commits (holds at least one valid change)."""
    lines = E.feed_lines(tables.change_lines(spark, tables_dir), PRODUCTS)
    return M.batch_commits(E.classify(lines, PRODUCTS))


def catch_up(
    spark: SparkSession,
    lines: DataFrame,
    store: SnapshotStore,
    feed: Feed,
    work_dir: str,
) -> int | None:
    """Apply every line of ``lines`` as one batch to ``store``; returns the new version, if any.

    The classified lines are written once to ``work_dir`` (cutting the lineage, so a
    lost executor never re-reads and re-parses the raw files; raw text is kept for
    rejected lines only) and read back for the four outputs: quarantine, batch
    report, emptiness test and the merge.
    """
    classified_path = f"{work_dir}/classified"
    E.keep_rejected_text(E.classify(E.feed_lines(lines, feed), feed)).write.mode("overwrite").parquet(classified_path)
    classified = spark.read.parquet(classified_path)
    E.rejected_lines(classified).write.mode("overwrite").parquet(f"{work_dir}/quarantine")
    valid = E.valid_changes(classified, feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        M.batch_counts(valid, "file_path", feed.key).write.mode("overwrite").parquet(f"{work_dir}/report")
        if valid.isEmpty():
            return None
        return commit_batch(store, valid, feed.key, source="catch-up")
    finally:
        valid.unpersist()


def batch_apply_change_log(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Catch-up job: every product change file at once, published as one new mirror version.

    Version 1 holds the mirror as committed; the job adds version 2 unless no line is
    valid. Rejected lines go to ``<work_dir>/quarantine``, per-file counts to
    ``<work_dir>/report``.
    """
    work = work_dir or scratch_dir(spark, "batch-apply")
    store = SnapshotStore(spark, f"{work}/mirror", S.state_schema(PRODUCTS.target_schema))
    if store.refresh().latest_version() == 0:
        store.commit(S.initial_state(_mirror(spark, tables_dir)), source="initial", count_where="NOT deleted")
    catch_up(spark, tables.change_lines(spark, tables_dir), store, PRODUCTS, work)
    return S.visible(store.read())


def apply_categories_changes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The categories table's own mirror, built from its folder's changes into an empty target."""
    work = work_dir or scratch_dir(spark, "categories-apply")
    store = SnapshotStore(spark, f"{work}/mirror", S.state_schema(CATEGORIES.target_schema))
    catch_up(spark, tables.change_lines(spark, tables_dir), store, CATEGORIES, work)
    return S.visible(store.read())


def partitioned_apply_changes(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, width: int = 1_000_000
) -> DataFrame:
    """The mirror stored partitioned by key range, after the batch rewrote only touched partitions."""
    work = work_dir or scratch_dir(spark, "partitioned-apply")
    target = PartitionedTarget(spark, f"{work}/mirror", TARGET_COLUMNS, key="id", width=width)
    target.create(_mirror(spark, tables_dir))
    target.apply(parse_change_events(spark, tables_dir))
    return target.read()


# SQL (DuckDB dialect, tables as views under their names) restating each job's result;
# tests compare the jobs with it.
_WINNERS = r"""
, winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST, file_path DESC, line_no DESC) AS rn
        FROM valid
    ) WHERE rn = 1
)
"""
_MIRROR = "SELECT id, name, price, updated_at FROM mirror_products"

LATEST_PER_KEY_SQL = (
    f"WITH {CLASSIFIED_PRODUCT_LINES_SQL}{_WINNERS} "
    "SELECT id, seq, op, name, price, updated_at, file_path, line_no FROM winners"
)

DISTINCT_KEYS_SQL = f"WITH {CLASSIFIED_PRODUCT_LINES_SQL} SELECT DISTINCT id FROM valid"

APPLY_CHANGES_SQL = (
    f"WITH {CLASSIFIED_PRODUCT_LINES_SQL}{_WINNERS} "
    f"{_MIRROR} WHERE id IS NULL OR id NOT IN (SELECT id FROM winners) "
    "UNION ALL SELECT id, name, price, updated_at FROM winners WHERE op <> 'DELETE'"
)

ANTI_JOIN_KEYS_SQL = (
    f"WITH {CLASSIFIED_PRODUCT_LINES_SQL} "
    f"{_MIRROR} WHERE id IS NULL OR id NOT IN (SELECT id FROM valid)"
)

DELETE_BY_KEYS_SQL = (
    f"WITH {CLASSIFIED_PRODUCT_LINES_SQL} "
    f"{_MIRROR} WHERE id IS NULL OR id NOT IN (SELECT id FROM valid WHERE op = 'DELETE')"
)

APPEND_ROWS_SQL = (
    f"WITH {CLASSIFIED_PRODUCT_LINES_SQL} "
    f"{_MIRROR} UNION ALL SELECT id, name, price, updated_at FROM valid WHERE op <> 'DELETE'"
)

LITERAL_APPLY_CHANGE_LOG_SQL = (
    f"WITH {CLASSIFIED_PRODUCT_LINES_SQL} "
    f"{_MIRROR} WHERE id IS NULL OR id NOT IN (SELECT id FROM valid WHERE id <> 0) "
    "UNION ALL SELECT id, name, price, updated_at FROM valid WHERE op <> 'DELETE' AND id <> 0"
)

BATCH_COUNTS_SQL = (
    f"WITH {CLASSIFIED_PRODUCT_LINES_SQL} "
    "SELECT file_path, count(*) AS n_queued, count(*) FILTER (WHERE op <> 'DELETE') AS n_upserts, "
    "count(DISTINCT id) AS n_keys FROM valid GROUP BY file_path"
)

SKIP_EMPTY_BATCH_SQL = (
    f"WITH {CLASSIFIED_PRODUCT_LINES_SQL} "
    "SELECT file_path, bool_or(reject_reason IS NULL) AS commits FROM classified GROUP BY file_path"
)

BATCH_APPLY_CHANGE_LOG_SQL = APPLY_CHANGES_SQL

PARTITIONED_APPLY_CHANGES_SQL = (
    f"WITH {CLASSIFIED_PRODUCT_LINES_SQL}{_WINNERS}, applied AS ("
    f"{_MIRROR} WHERE id IS NULL OR id NOT IN (SELECT id FROM winners) "
    "UNION ALL SELECT id, name, price, updated_at FROM winners WHERE op <> 'DELETE') "
    "SELECT CAST(floor(id / 1000000) AS BIGINT) AS bucket, id, name, price, updated_at FROM applied"
)

APPLY_CATEGORIES_CHANGES_SQL = r"""
WITH category_lines AS (
    SELECT file_path, line_no, CASE WHEN coalesce(json_valid(line), false) THEN line END AS j FROM change_lines
    WHERE suffix(file_path, '.jsonl') AND contains(file_path, '/cdc-staging/')
      AND contains(file_path, '/public_categories/')
), fields AS (
    SELECT file_path, line_no, coalesce(json_type(j) = 'OBJECT', false) AS is_object,
        json_extract_string(j, '$.source_metadata.change_type') AS op,
        json_type(j, '$.source_metadata.seq') AS seq_t, json_extract_string(j, '$.source_metadata.seq') AS seq_s,
        json_type(j, '$.payload.id') AS id_t, json_extract_string(j, '$.payload.id') AS id_s,
        json_type(j, '$.payload.label') AS label_t, json_extract_string(j, '$.payload.label') AS label_s,
        json_type(j, '$.payload.parent_id') AS parent_t, json_extract_string(j, '$.payload.parent_id') AS parent_s
    FROM category_lines
), typed AS (
    SELECT *,
        CASE WHEN seq_t IN ('BIGINT', 'UBIGINT') THEN try_cast(seq_s AS BIGINT) END AS seq,
        CASE WHEN id_t IN ('BIGINT', 'UBIGINT') THEN try_cast(id_s AS BIGINT)
             WHEN id_t = 'VARCHAR' AND regexp_full_match(id_s, '-?[0-9]+') THEN try_cast(id_s AS BIGINT) END AS id,
        CASE WHEN label_t = 'VARCHAR' THEN label_s END AS label,
        CASE WHEN parent_t IN ('BIGINT', 'UBIGINT') THEN try_cast(parent_s AS BIGINT)
             WHEN parent_t = 'VARCHAR' AND regexp_full_match(parent_s, '-?[0-9]+') THEN try_cast(parent_s AS BIGINT)
        END AS parent_id
    FROM fields
), valid AS (
    SELECT * FROM typed
    WHERE is_object AND id_t IS NOT NULL AND id_t <> 'NULL' AND op IN ('INSERT', 'UPDATE', 'DELETE')
      AND id IS NOT NULL
      AND (op = 'DELETE' OR (
            (label_t IS NULL OR label_t = 'NULL' OR label IS NOT NULL)
            AND (parent_t IS NULL OR parent_t = 'NULL' OR parent_id IS NOT NULL)))
), winners AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST, file_path DESC,
                                                line_no DESC) AS rn FROM valid) WHERE rn = 1
)
SELECT id, label, parent_id FROM winners WHERE op <> 'DELETE'
"""
