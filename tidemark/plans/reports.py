"""Reports for those who run the mirror: unapplied files, tombstones to drop, fields that the target does not take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import jsonfields as J
from tidemark.functions import paths as P
from tidemark.functions.conversions import range_number
from tidemark.functions.evaluation import evaluate_once
from tidemark.operators import capture as X
from tidemark.operators import stateful as S
from tidemark.plans.history import TOMBSTONE_SEQ_BELOW
from tidemark.plans.notify import PARSED_NOTIFICATIONS_SQL
from tidemark.plans.parsing import CLASSIFIED_PRODUCT_LINES_SQL, parsed_changes_table
from tidemark.schemas import CATEGORIES, PRODUCTS, STAGING_MARKER, TARGET_COLUMNS
from tidemark.session import scratch_dir
from tidemark.sinks.snapshots import BucketedStore
from tidemark.sources import notifications as N
from tidemark.sources import staging, tables


def notification_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of first announcement: product files, those not applied yet, and the lines these hold.

    A file counts once, however often it was announced. Pending files without any line,
    such as removed ones, are counted in ``n_without_lines``.
    """
    deliveries = spark.read.schema(N.NOTIFICATION_SCHEMA).parquet(tables.table_path(tables_dir, "notifications"))
    announced = N.staged_file_messages(N.parsed(deliveries)).select(P.object_uri(F.col("bucket"), F.col("name")).alias("file_path"), "publish_time")
    files = announced.filter(P.in_folder(F.col("file_path"), PRODUCTS.folder)).groupBy("file_path").agg(F.min("publish_time").alias("first"))
    applied = tables.read_table(spark, tables_dir, "applied_files").select("file_path").distinct().withColumn("applied", F.lit(True))
    lines = tables.read_table(spark, tables_dir, "change_lines").groupBy("file_path").agg(F.count("*").alias("n_lines"))
    pending = F.col("applied").isNull()
    return (
        files.join(applied, "file_path", "left")
        .join(lines, "file_path", "left")
        .groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("first") / 3600) * 3600).alias("publish_hour"))
        .agg(
            F.count("*").alias("n_announced"),
            F.count_if(pending).alias("n_pending"),
            F.coalesce(F.sum(F.when(pending, F.col("n_lines"))), F.lit(0)).alias("n_pending_lines"),
            F.count_if(pending & F.col("n_lines").isNull()).alias("n_without_lines"),
        )
    )


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payload field and JSON type that the capture sends per source table, and whether the target takes it."""
    path = F.col("file_path")
    lines = J.last_name_wins(tables.change_lines(spark, tables_dir)).filter(path.contains(STAGING_MARKER))
    payload = F.try_variant_get(J.parse_object(F.col("line")), "$.payload", "map<string,variant>")
    fields = lines.select("file_path", P.table_folder(path).alias("source_table"), F.explode(payload).alias("field", "value"))
    kind = J.json_type(F.col("value"))
    json_type = (
        F.when(J.is_number_type(kind), "number")
        .when(kind == "VOID", "null")
        .otherwise(F.lower(F.regexp_extract(kind, "^[A-Z]+", 0)))
    )
    typed = evaluate_once(fields.select("file_path", "source_table", "field", json_type.alias("json_type")))
    taken = F.lit(False)
    for feed in (PRODUCTS, CATEGORIES):
        taken = taken | ((F.col("source_table") == feed.folder.strip("/")) & F.col("field").isin(feed.target_columns))
    # Counts per file come first: they are kept in a hash table, while the smallest of many texts is found by sorting all rows.
    per_file = typed.groupBy("source_table", "file_path", "field", "json_type").agg(F.count("*").alias("n"))
    return (
        per_file.groupBy("source_table", "field", "json_type")
        .agg(F.sum("n").alias("n_lines"), F.min("file_path").alias("first_file"))
        .withColumn("in_target", taken)
    )


def compaction_schedule(
    spark: SparkSession, tables_dir: str, seq_below: int = TOMBSTONE_SEQ_BELOW, width: int = 1_000_000, work_dir: str | None = None
) -> DataFrame:
    """Per key range that holds a tombstone: its rows, its tombstones, those older than ``seq_below``, and how late changes came.

    ``max_lateness`` is how far, in seq, a change of the range trailed a newer one that had
    landed before it: a cut-off nearer than that to the newest seq could let a late change
    bring back a deleted row.
    """
    changes = parsed_changes_table(spark, tables_dir, work_dir or scratch_dir(spark, "compaction-schedule"))
    mirror = tables.read_table(spark, tables_dir, "mirror_products").select(*TARGET_COLUMNS)
    state = S.apply_with_state(S.initial_state(mirror), changes, PRODUCTS.key)
    bucket = range_number(F.col(PRODUCTS.key), width).alias("bucket")
    late = X.late_changes(changes, staging.arrival_order(tables.read_table(spark, tables_dir, "staged_objects")))
    lateness = late.groupBy(bucket).agg(F.max(F.col("newer_seq") - F.col("seq")).alias("lateness"))
    stored = state.groupBy(bucket).agg(
        F.count("*").alias("n_rows"),
        F.count_if("deleted").alias("n_tombstones"),
        F.count_if(S.older_than(seq_below)).alias("n_old"),
    )
    return stored.filter("n_tombstones > 0").join(lateness, "bucket", "left").select(
        "bucket", "n_rows", "n_tombstones", "n_old", F.coalesce("lateness", F.lit(0)).alias("max_lateness")
    )


def bucket_sizes(spark: SparkSession, tables_dir: str, width: int = 1_000_000, work_dir: str | None = None) -> DataFrame:
    """Per stored key bucket of the mirror after the whole log: rows, tombstones, bytes, changes, and those of its most changed key."""
    work = work_dir or scratch_dir(spark, "bucket-sizes")
    changes = parsed_changes_table(spark, tables_dir, work)
    mirror = tables.read_table(spark, tables_dir, "mirror_products").select(*TARGET_COLUMNS)
    store = BucketedStore(spark, f"{work}/mirror", S.state_schema(PRODUCTS.target_schema), PRODUCTS.key, width)
    store.commit(S.apply_with_state(S.initial_state(mirror), changes, PRODUCTS.key), source="log", count_where="NOT deleted")
    bucket = store.bucket_of(F.col(PRODUCTS.key)).alias("bucket")
    # A file's rows carry its size, so sizes are taken once per file.
    files = store.read().groupBy(bucket, "_metadata.file_path").agg(
        F.count_if(~F.col("deleted")).alias("n_rows"), F.count_if("deleted").alias("n_tombstones"), F.first("_metadata.file_size").alias("size")
    )
    stored = files.groupBy("bucket").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_tombstones").alias("n_tombstones"), F.sum("size").alias("n_bytes"))
    per_key = changes.groupBy(PRODUCTS.key).agg(F.count("*").alias("n"))
    changed = per_key.groupBy(bucket).agg(F.sum("n").alias("n_changes"), F.max("n").alias("top_key_changes"))
    none = F.lit(0).cast("long")
    return stored.join(changed, "bucket", "left").select(
        "bucket", "n_rows", "n_tombstones", "n_bytes", F.coalesce("n_changes", none).alias("n_changes"), F.coalesce("top_key_changes", none).alias("top_key_changes")
    )


# SQL (DuckDB dialect, tables as views under their names) restating each job's result;
# tests compare the jobs with it.
NOTIFICATION_BACKLOG_SQL = f"""
WITH {PARSED_NOTIFICATIONS_SQL}, files AS (
    SELECT u.uri, min(s.publish_time) AS first FROM uris u JOIN staged s USING (message_id)
    WHERE contains(u.uri, '/public_products/') AND u.name = s.name GROUP BY u.uri
), counted AS (
    SELECT date_trunc('hour', first) AS publish_hour, uri NOT IN (SELECT file_path FROM applied_files) AS pending,
           (SELECT count(*) FROM change_lines WHERE file_path = uri) AS n_lines
    FROM files
)
SELECT publish_hour, count(*) AS n_announced, count(*) FILTER (pending) AS n_pending,
       CAST(coalesce(sum(n_lines) FILTER (pending), 0) AS BIGINT) AS n_pending_lines,
       count(*) FILTER (pending AND n_lines = 0) AS n_without_lines
FROM counted GROUP BY publish_hour
"""

SCHEMA_DRIFT_SQL = r"""
WITH objects AS (
    SELECT file_path, regexp_extract(file_path, '.*/cdc-staging/([^/]*)', 1) AS source_table,
           CASE WHEN coalesce(json_valid(line), false) THEN line END AS j
    FROM change_lines WHERE contains(file_path, '/cdc-staging/')
), fields AS (
    SELECT file_path, source_table, unnest(map_entries(CAST(json_extract(j, '$.payload') AS MAP(VARCHAR, JSON)))) AS e
    FROM objects WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT'
), typed AS (
    SELECT file_path, source_table, e.key AS field, CASE coalesce(json_type(e.value), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM fields
)
SELECT source_table, field, json_type, count(*) AS n_lines, min(file_path) AS first_file,
       (source_table = 'public_products' AND field IN ('id', 'name', 'price', 'updated_at'))
       OR (source_table = 'public_categories' AND field IN ('id', 'label', 'parent_id')) AS in_target
FROM typed GROUP BY source_table, field, json_type
"""

COMPACTION_SCHEDULE_SQL = (
    "WITH "
    + CLASSIFIED_PRODUCT_LINES_SQL
    + """, winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST,
            file_path DESC, line_no DESC) AS rn FROM valid) WHERE rn = 1),
state AS (
    SELECT id, CAST(NULL AS BIGINT) AS seq, false AS deleted FROM mirror_products
    WHERE id IS NULL OR id NOT IN (SELECT id FROM winners)
    UNION ALL SELECT id, seq, op = 'DELETE' FROM winners
), ranked AS (
    SELECT v.id, v.seq, o.rk FROM valid v
    JOIN (SELECT path, row_number() OVER (ORDER BY modification_time, path) AS rk FROM staged_objects) o
      ON v.file_path = o.path
), late AS (
    SELECT r.id, max(e.seq) - r.seq AS lateness FROM ranked r JOIN ranked e ON e.id = r.id AND e.rk < r.rk
    WHERE e.seq > r.seq GROUP BY r.id, r.rk, r.seq
), per_bucket AS (
    SELECT (id - ((id % 1000000) + 1000000) % 1000000) // 1000000 AS bucket, max(lateness) AS lateness FROM late GROUP BY 1
)
SELECT s.bucket, n_rows, n_tombstones, n_old, coalesce(lateness, 0) AS max_lateness FROM (
    SELECT (id - ((id % 1000000) + 1000000) % 1000000) // 1000000 AS bucket, count(*) AS n_rows,
           count(*) FILTER (deleted) AS n_tombstones,
           count(*) FILTER (deleted AND (seq IS NULL OR seq < 227023257600000000)) AS n_old
    FROM state GROUP BY 1) s LEFT JOIN per_bucket USING (bucket)
WHERE n_tombstones > 0
"""
)
