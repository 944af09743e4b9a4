"""Jobs that watch the capture itself: listings, newest files, latency, late and distinct changes."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import capture as X
from tidemark.operators import envelope as E
from tidemark.operators import latency as L
from tidemark.plans.parsing import CLASSIFIED_PRODUCT_LINES_SQL, STAMPED_CHANGES_SQL, parse_change_events, parsed_changes_table
from tidemark.session import scratch_dir
from tidemark.schemas import PRODUCTS, STAGING_MARKER, URI_SCHEME
from tidemark.sources import staging, tables


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "staged_objects")


def staged_file_listing(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Objects under the staging root with size, time and whether they are change files.

    ``root`` is the staging root URI (``gs://<bucket>/cdc-staging/``); by default the
    staging root of any bucket is accepted.
    """
    objects = _objects(spark, tables_dir)
    if root is None:
        prefix = "^" + re.escape(URI_SCHEME) + "[^/]+" + re.escape(STAGING_MARKER)
        under = objects.filter(F.col("path").rlike(prefix))
        return staging.listing(under, "")
    return staging.listing(objects, root)


def newest_files(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most recently modified staged change files."""
    return staging.newest(_objects(spark, tables_dir), k)


def capture_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed product file: lines with a source timestamp and their min and max lag."""
    lines = E.feed_lines(tables.change_lines(spark, tables_dir), PRODUCTS)
    return X.capture_latency(lines, _objects(spark, tables_dir))


def sync_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: how long valid source changes took to reach the mirror, and how many have not reached it yet."""
    lines = E.feed_lines(tables.change_lines(spark, tables_dir), PRODUCTS)
    valid = L.stamped(E.classify(lines, PRODUCTS, texts=L.TIMESTAMP)).where("reject_reason IS NULL")
    return L.sync_latency(valid, tables.read_table(spark, tables_dir, "applied_files"))


def late_changes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Valid changes staged after a newer change to the same key had landed in an earlier file."""
    changes = parsed_changes_table(spark, tables_dir, work_dir or scratch_dir(spark, "late-changes"))
    order = staging.arrival_order(_objects(spark, tables_dir))
    return X.late_changes(changes, order)


def approx_keys_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct changed products per staging day (within about 1% per day)."""
    return X.approx_keys_per_day(parse_change_events(spark, tables_dir), PRODUCTS.folder)


# SQL (DuckDB dialect, tables as views under their names) restating each job's result;
# tests compare the jobs with it.
STAGED_FILE_LISTING_SQL = (
    "SELECT path, modification_time, length, suffix(path, '.jsonl') AS is_change_file FROM staged_objects "
    "WHERE regexp_matches(path, '^gs://[^/]+/cdc-staging/')"
)

NEWEST_FILES_SQL = (
    "SELECT pos, path, modification_time, length FROM (SELECT CAST(row_number() OVER "
    "(ORDER BY modification_time DESC, path) AS INTEGER) AS pos, * FROM staged_objects "
    "WHERE suffix(path, '.jsonl') AND contains(path, '/cdc-staging/')) WHERE pos <= 5"
)

CAPTURE_LATENCY_SQL = r"""
WITH product_json AS (
    SELECT file_path, CASE WHEN coalesce(json_valid(line), false) THEN line END AS j FROM change_lines
    WHERE suffix(file_path, '.jsonl') AND contains(file_path, '/cdc-staging/')
      AND contains(file_path, '/public_products/')
), stamped AS (
    SELECT file_path, json_extract_string(j, '$.source_timestamp') AS s FROM product_json
    WHERE coalesce(json_type(j) = 'OBJECT', false) AND json_type(j, '$.source_timestamp') = 'VARCHAR'
), lags AS (
    SELECT file_path,
        (epoch_us(o.modification_time) - epoch_us(try_cast(s AS TIMESTAMPTZ))) / 1000000.0 AS lag_s
    FROM stamped JOIN staged_objects o ON o.path = stamped.file_path
    WHERE regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
      AND try_cast(s AS TIMESTAMPTZ) IS NOT NULL
)
SELECT file_path, count(*) AS n_lines, min(lag_s) AS min_lag_s, max(lag_s) AS max_lag_s FROM lags GROUP BY file_path
"""

SYNC_LATENCY_SQL = f"""
WITH {STAMPED_CHANGES_SQL}, commits AS (
    SELECT file_path, min(applied_at) AS applied_at FROM applied_files GROUP BY file_path
), changes AS (
    SELECT day, line, (epoch_us(min(applied_at)) - epoch_us(min(made))) / 1000000.0 AS lag
    FROM stamped LEFT JOIN commits USING (file_path) GROUP BY day, line
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY lag NULLS LAST) AS place, count(lag) OVER (PARTITION BY day) AS n FROM changes
)
SELECT day, count(lag) AS n_committed, count(*) - count(lag) AS n_pending, min(lag) FILTER (place * 100 >= n * 50) AS median_lag_s,
       min(lag) FILTER (place * 100 >= n * 95) AS p95_lag_s, max(lag) AS max_lag_s
FROM placed GROUP BY day
"""

LATE_CHANGES_SQL = (
    "WITH "
    + CLASSIFIED_PRODUCT_LINES_SQL
    + r""", ranked AS (
    SELECT v.*, o.rk FROM valid v
    JOIN (SELECT path, row_number() OVER (ORDER BY modification_time, path) AS rk FROM staged_objects) o
      ON v.file_path = o.path
    WHERE v.seq IS NOT NULL
), per_file AS (
    SELECT id, rk, max(seq) AS m FROM ranked GROUP BY id, rk
), horizon AS (
    SELECT id, rk, max(m) OVER (PARTITION BY id ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS newer_seq
    FROM per_file
)
SELECT r.file_path, r.line_no, r.id, r.seq, h.newer_seq FROM ranked r JOIN horizon h USING (id, rk)
WHERE r.seq < h.newer_seq
"""
)


def hot_keys(spark: SparkSession, tables_dir: str, k: int = 10, work_dir: str | None = None) -> DataFrame:
    """The keys with the most valid changes and their share of the log (a skew report)."""
    return X.hot_keys(parsed_changes_table(spark, tables_dir, work_dir or scratch_dir(spark, "hot-keys")), k)


HOT_KEYS_SQL = (
    "WITH "
    + CLASSIFIED_PRODUCT_LINES_SQL
    + """, counts AS (SELECT id, count(*) AS n_changes FROM valid GROUP BY id)
SELECT rank, id, n_changes, share FROM (
    SELECT row_number() OVER (ORDER BY n_changes DESC, id) AS rank, id, n_changes,
           n_changes / (SELECT count(*) FROM valid) AS share
    FROM counts) WHERE rank <= 10
"""
)
