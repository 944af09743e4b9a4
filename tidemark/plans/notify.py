"""Jobs over bucket notifications, up to the flagship notification-driven streaming apply.

In a table directory, ``notifications.parquet`` holds the deliveries and
``change_lines.parquet`` stands for the object store: the lines of the file at a
URI are its rows with that ``file_path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import stateful as S
from tidemark.plans.parsing import classified_product_lines_sql
from tidemark.schemas import PRODUCTS, TARGET_COLUMNS
from tidemark.session import scratch_dir
from tidemark.sources import notifications as N
from tidemark.sources import tables
from tidemark.streaming.mirrors import follow_notifications, request_stop, run_until_stopped, stop_request


def _notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(N.NOTIFICATION_SCHEMA).parquet(tables.table_path(tables_dir, "notifications"))


def notification_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every delivery, read as a stream with a fixed schema into a checkpointed Parquet sink."""
    work = work_dir or scratch_dir(spark, "notification-stream")
    stream = N.raw_messages(N.notification_stream(spark, tables.table_path(tables_dir, "notifications")))
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{work}/messages")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/messages")


def decode_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's bytes as UTF-8 text, NULL where they are not valid UTF-8."""
    return N.decoded(_notifications(spark, tables_dir))


def parse_notification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that hold a JSON object, with bucket and object name."""
    return N.parsed(_notifications(spark, tables_dir))


def filter_staged_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed deliveries that announce staged ``.jsonl`` files under the staging marker."""
    return N.staged_file_messages(parse_notification(spark, tables_dir))


def build_file_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full object URI of each announced staged file."""
    return N.with_uri(filter_staged_files(spark, tables_dir))


def read_announced_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of each announced staged file, each file read once."""
    uris = N.announced_uris(_notifications(spark, tables_dir))
    return N.lines_of(tables.change_lines(spark, tables_dir), uris)


def unannounced_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged product change files that no delivery announced."""
    objects = tables.read_table(spark, tables_dir, "staged_objects")
    uris = N.announced_uris(_notifications(spark, tables_dir))
    return N.unannounced(objects, uris, PRODUCTS.folder)


def stream_apply_notified_files(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    bucket_width: int = 1_000_000,
    read_files: bool = False,
) -> DataFrame:
    """Flagship streaming job: follow notifications, read announced files, keep the mirror in step.

    Version 1 of the mirror is ``mirror_products``, stored by key bucket. Each
    micro-batch of deliveries resolves to the lines of the product files it
    announces; the lines are validated, rejects quarantined, counts reported and
    valid changes merged into a new version that rewrites only the touched buckets.
    Re-announced files and repeated deliveries change nothing. Returns the visible
    rows of the last version.

    A later run with the same ``work_dir`` goes on from the mirror and the checkpoint
    there: it applies only notifications that have arrived since.

    By default the announced files' lines are looked up in ``change_lines``, the
    table of staged lines; with ``read_files`` the announced objects themselves are
    read (only the micro-batch's URIs reach the driver), as a deployment over a real
    bucket does.
    """
    work = work_dir or scratch_dir(spark, "notified-apply")
    resolve = None
    if not read_files:
        staged_lines = tables.change_lines(spark, tables_dir)

        def resolve(batch: DataFrame) -> DataFrame:
            return N.lines_of_batch(staged_lines, batch, PRODUCTS.folder)

    store, query = follow_notifications(
        N.notification_stream(spark, tables.table_path(tables_dir, "notifications"), max_files_per_trigger),
        work,
        target=tables.read_table(spark, tables_dir, "mirror_products").select(*TARGET_COLUMNS),
        resolve_lines=resolve,
        bucket_width=bucket_width,
        available_now=True,
    )
    query.awaitTermination()
    return S.visible(store.refresh().read())


def broker_stream_apply(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Follow announcements from a message broker without end, until all records are applied and a stop is asked for.

    Each notification's bytes are one record; nothing else of it is read.
    """
    work = work_dir or scratch_dir(spark, "broker-apply")
    earlier = stop_request(spark, work)
    records = N.notification_stream(spark, tables.table_path(tables_dir, "notifications")).select(F.col("data").alias("value"))
    staged_lines = tables.change_lines(spark, tables_dir)
    store, query = follow_notifications(
        N.from_broker(records),
        work,
        target=tables.read_table(spark, tables_dir, "mirror_products").select(*TARGET_COLUMNS),
        resolve_lines=lambda batch: N.lines_of_batch(staged_lines, batch, PRODUCTS.folder),
    )
    query.processAllAvailable()
    request_stop(spark, work)
    run_until_stopped(spark, query, work, earlier)
    return S.visible(store.refresh().read())


# SQL (DuckDB dialect, tables as views under their names) restating each job's result;
# tests compare the jobs with it.
PARSED_NOTIFICATIONS_SQL = r"""
decoded AS (
    SELECT message_id, publish_time, attributes.eventType AS event_type, try(decode(data)) AS text
    FROM notifications
),
message_json AS (
    SELECT *, CASE WHEN coalesce(json_valid(text), false) THEN text END AS j FROM decoded
),
parsed AS (
    SELECT message_id, publish_time, event_type,
        CASE WHEN json_type(j, '$.bucket') = 'VARCHAR' THEN json_extract_string(j, '$.bucket') END AS bucket,
        CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name
    FROM message_json WHERE coalesce(json_type(j) = 'OBJECT', false)
),
staged AS (
    SELECT * FROM parsed WHERE suffix(name, '.jsonl') AND contains(name, '/cdc-staging/')
),
uris AS (
    SELECT message_id, 'gs://' || bucket || '/' || name AS uri, name FROM staged
)
"""

NOTIFICATION_STREAM_SQL = (
    "SELECT message_id, publish_time, data, attributes.eventType AS event_type FROM notifications"
)
DECODE_UTF8_SQL = "SELECT message_id, try(decode(data)) AS text FROM notifications"
PARSE_NOTIFICATION_SQL = f"WITH {PARSED_NOTIFICATIONS_SQL} SELECT * FROM parsed"
FILTER_STAGED_FILES_SQL = f"WITH {PARSED_NOTIFICATIONS_SQL} SELECT * FROM staged"
BUILD_FILE_URI_SQL = f"WITH {PARSED_NOTIFICATIONS_SQL} SELECT message_id, uri FROM uris"
READ_ANNOUNCED_FILES_SQL = (
    f"WITH {PARSED_NOTIFICATIONS_SQL} SELECT file_path, line_no, line FROM change_lines "
    "WHERE file_path IN (SELECT uri FROM uris WHERE uri IS NOT NULL)"
)
UNANNOUNCED_FILES_SQL = (
    f"WITH {PARSED_NOTIFICATIONS_SQL} SELECT path, modification_time, length FROM staged_objects "
    "WHERE suffix(path, '.jsonl') AND contains(path, '/cdc-staging/') AND contains(path, '/public_products/') "
    "AND path NOT IN (SELECT uri FROM uris WHERE uri IS NOT NULL)"
)
STREAM_APPLY_NOTIFIED_FILES_SQL = (
    f"WITH {PARSED_NOTIFICATIONS_SQL}, announced_lines AS (SELECT * FROM change_lines WHERE file_path IN "
    "(SELECT uri FROM uris WHERE uri IS NOT NULL AND contains(name, '/public_products/'))), "
    + classified_product_lines_sql("announced_lines")
    + ", winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST, "
    "file_path DESC, line_no DESC) AS rn FROM valid) WHERE rn = 1) "
    "SELECT id, name, price, updated_at FROM mirror_products WHERE id IS NULL OR id NOT IN (SELECT id FROM winners) "
    "UNION ALL SELECT id, name, price, updated_at FROM winners WHERE op <> 'DELETE'"
)

BROKER_STREAM_APPLY_SQL = STREAM_APPLY_NOTIFIED_FILES_SQL
