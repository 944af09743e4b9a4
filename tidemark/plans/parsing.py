"""Jobs that parse, validate and route the product change lines of a table directory.

Each function takes a session and a directory holding one Parquet file per table
(``change_lines.parquet`` and so on) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import envelope as E
from tidemark.schemas import PRODUCTS, STAGING_MARKER
from tidemark.session import scratch_dir
from tidemark.sources import tables


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.change_lines(spark, tables_dir)


def parse_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid product change line as one typed change row."""
    return E.parse_changes(_lines(spark, tables_dir), PRODUCTS)


def parsed_changes_table(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """The valid product changes, parsed once and written to ``<work_dir>/changes``, read back.

    For jobs that use the changes in several branches: the lines are parsed once,
    and the written table cuts the lineage back to the raw lines.
    """
    path = f"{work_dir}/changes"
    parse_change_events(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def reject_bad_records(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every product line that fails validation, with the first reason that applies.

    The lines are written to a quarantine table (``<work_dir>/quarantine``), which is
    what is returned.
    """
    quarantine = f"{work_dir or scratch_dir(spark, 'rejects')}/quarantine"
    E.reject_changes(_lines(spark, tables_dir), PRODUCTS).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def json_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope fields of each product JSON-object line as text, with NULL defaults."""
    fields = E.extract_fields(_lines(spark, tables_dir), PRODUCTS)
    return fields.select("file_path", "line_no", "change_type", "seq", "id_raw", "price_raw", "updated_at_raw")


def drop_keyless(spark: SparkSession, tables_dir: str, literal: bool = False) -> DataFrame:
    """Product lines whose change carries a key; ``literal`` also drops the JSON number 0."""
    return E.keyed_lines(_lines(spark, tables_dir), PRODUCTS, literal=literal)


def route_change_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid change routed to the delete-key path or the upsert path."""
    return E.route(parse_change_events(spark, tables_dir), PRODUCTS.key)


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid upsert payloads projected onto the target schema."""
    return E.conform(parse_change_events(spark, tables_dir), PRODUCTS)


def to_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload price of every product line that has one, converted to DOUBLE."""
    return E.converted_field(_lines(spark, tables_dir), "price", PRODUCTS)


def to_utc_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload ``updated_at`` of every product line that has one, as a UTC instant."""
    return E.converted_field(_lines(spark, tables_dir), "updated_at", PRODUCTS)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected product lines counted per staged file and reason."""
    return E.reject_counts(E.reject_changes(_lines(spark, tables_dir), PRODUCTS))


def route_changes_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged line with the captured table whose folder holds it."""
    return E.source_tables(_lines(spark, tables_dir), STAGING_MARKER)


# SQL (DuckDB dialect, tables as views under their names) restating the product
# line rules independently of the Spark code; tests compare the jobs with it.
_CLASSIFIED_PRODUCT_LINES = r"""
product_lines AS (
    SELECT file_path, line_no, line FROM __source__
    WHERE suffix(file_path, '.jsonl') AND contains(file_path, '/cdc-staging/')
      AND contains(file_path, '/public_products/')
),
valid_json AS (
    SELECT *, CASE WHEN coalesce(json_valid(line), false) THEN line END AS j FROM product_lines
),
objects AS (
    SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object FROM valid_json
),
fields AS (
    SELECT file_path, line_no, line, is_object,
        CASE WHEN is_object THEN json_extract_string(j, '$.source_metadata.change_type') END AS ct,
        CASE WHEN is_object THEN json_type(j, '$.source_metadata.seq') END AS seq_t,
        CASE WHEN is_object THEN json_extract_string(j, '$.source_metadata.seq') END AS seq_s,
        CASE WHEN is_object THEN json_type(j, '$.payload.id') END AS id_t,
        CASE WHEN is_object THEN json_extract_string(j, '$.payload.id') END AS id_s,
        CASE WHEN is_object THEN json_type(j, '$.payload.name') END AS name_t,
        CASE WHEN is_object THEN json_extract_string(j, '$.payload.name') END AS name_s,
        CASE WHEN is_object THEN json_type(j, '$.payload.price') END AS price_t,
        CASE WHEN is_object THEN json_extract_string(j, '$.payload.price') END AS price_s,
        CASE WHEN is_object THEN json_type(j, '$.payload.updated_at') END AS ts_t,
        CASE WHEN is_object THEN json_extract_string(j, '$.payload.updated_at') END AS ts_s
    FROM objects
),
typed AS (
    SELECT *,
        CASE WHEN seq_t IN ('BIGINT', 'UBIGINT') THEN try_cast(seq_s AS BIGINT) END AS seq,
        CASE WHEN id_t IN ('BIGINT', 'UBIGINT') THEN try_cast(id_s AS BIGINT)
             WHEN id_t = 'VARCHAR' AND regexp_full_match(id_s, '-?[0-9]+') THEN try_cast(id_s AS BIGINT) END AS id,
        CASE WHEN price_t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(price_s AS DOUBLE)
             WHEN price_t = 'VARCHAR' AND regexp_full_match(price_s, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(price_s AS DOUBLE) END AS price_v,
        CASE WHEN ts_t = 'VARCHAR' AND regexp_full_match(ts_s,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
             THEN try_cast(CASE WHEN regexp_matches(ts_s, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN ts_s ELSE ts_s || 'Z' END
                           AS TIMESTAMPTZ) END AS ts_v,
        CASE WHEN name_t IS NOT NULL AND name_t <> 'NULL' THEN name_s END AS name_v,
        price_t IS NOT NULL AND price_t <> 'NULL' AS price_present,
        ts_t IS NOT NULL AND ts_t <> 'NULL' AS ts_present
    FROM fields
),
classified AS (
    SELECT file_path, line_no, line, seq, ct AS op, id,
        CASE WHEN ct <> 'DELETE' THEN name_v END AS name,
        CASE WHEN ct <> 'DELETE' THEN price_v END AS price,
        CASE WHEN ct <> 'DELETE' THEN ts_v END AS updated_at,
        CASE WHEN NOT is_object THEN 'malformed_json'
             WHEN id_t IS NULL OR id_t = 'NULL' THEN 'missing_key'
             WHEN ct IS NULL OR ct NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'unknown_op'
             WHEN id IS NULL THEN 'bad_key'
             WHEN ct <> 'DELETE' AND ((price_present AND price_v IS NULL) OR (ts_present AND ts_v IS NULL))
                THEN 'bad_value'
        END AS reject_reason
    FROM typed
),
valid AS (
    SELECT file_path, line_no, seq, op, id, name, price, updated_at FROM classified WHERE reject_reason IS NULL
)
"""



def classified_product_lines_sql(source: str = "change_lines") -> str:
    """CTEs ``classified`` (every product line with its reason) and ``valid``, read from ``source``."""
    return _CLASSIFIED_PRODUCT_LINES.replace("__source__", source)


CLASSIFIED_PRODUCT_LINES_SQL = classified_product_lines_sql()

# The same, then ``stamped``: the valid lines that tell when the change was made, with that instant and its UTC day.
STAMPED_CHANGES_SQL = (
    CLASSIFIED_PRODUCT_LINES_SQL
    + r""", stamped AS (
    SELECT *, CAST(made AT TIME ZONE 'UTC' AS DATE) AS day FROM (
        SELECT *, try_cast(json_extract_string(line, '$.source_timestamp') AS TIMESTAMPTZ) AS made
        FROM classified WHERE reject_reason IS NULL AND json_type(line, '$.source_timestamp') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(line, '$.source_timestamp'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
    ) WHERE made IS NOT NULL
)"""
)

PARSE_CHANGE_EVENTS_SQL = f"WITH {CLASSIFIED_PRODUCT_LINES_SQL} SELECT * FROM valid"

REJECT_BAD_RECORDS_SQL = (
    f"WITH {CLASSIFIED_PRODUCT_LINES_SQL} "
    "SELECT file_path, line_no, line, reject_reason FROM classified WHERE reject_reason IS NOT NULL"
)

REJECT_SUMMARY_SQL = (
    f"WITH {CLASSIFIED_PRODUCT_LINES_SQL} "
    "SELECT file_path, reject_reason, count(*) AS n_lines FROM classified "
    "WHERE reject_reason IS NOT NULL GROUP BY file_path, reject_reason"
)

ROUTE_CHANGE_TYPE_SQL = (
    f"WITH {CLASSIFIED_PRODUCT_LINES_SQL} "
    "SELECT file_path, line_no, id, op, CASE WHEN op = 'DELETE' THEN 'delete' ELSE 'upsert' END AS route, "
    "true AS queues_key FROM valid"
)

CONFORM_SCHEMA_SQL = (
    f"WITH {CLASSIFIED_PRODUCT_LINES_SQL} "
    "SELECT file_path, line_no, id, name, price, updated_at FROM valid WHERE op <> 'DELETE'"
)

ROUTE_CHANGES_BY_TABLE_SQL = r"""
SELECT file_path, line_no, regexp_extract(file_path, '.*/cdc-staging/([^/]*)', 1) AS source_table
FROM change_lines WHERE contains(file_path, '/cdc-staging/')
"""

_PRODUCT_OBJECTS = r"""
product_json AS (
    SELECT file_path, line_no, CASE WHEN coalesce(json_valid(line), false) THEN line END AS j FROM change_lines
    WHERE suffix(file_path, '.jsonl') AND contains(file_path, '/cdc-staging/')
      AND contains(file_path, '/public_products/')
),
product_objects AS (
    SELECT file_path, line_no, j AS line FROM product_json WHERE coalesce(json_type(j) = 'OBJECT', false)
)
"""

JSON_EXTRACT_SQL = (
    f"WITH {_PRODUCT_OBJECTS} "
    "SELECT file_path, line_no, json_extract_string(line, '$.source_metadata.change_type') AS change_type, "
    "CASE WHEN json_type(line, '$.source_metadata.seq') IN ('BIGINT', 'UBIGINT') "
    "THEN try_cast(json_extract_string(line, '$.source_metadata.seq') AS BIGINT) END AS seq, "
    "json_extract_string(line, '$.payload.id') AS id_raw, "
    "json_extract_string(line, '$.payload.price') AS price_raw, "
    "json_extract_string(line, '$.payload.updated_at') AS updated_at_raw FROM product_objects"
)

DROP_KEYLESS_SQL = (
    f"WITH {_PRODUCT_OBJECTS} "
    "SELECT file_path, line_no, json_extract_string(line, '$.payload.id') AS id_raw FROM product_objects "
    "WHERE json_type(line, '$.payload.id') IS NOT NULL AND json_type(line, '$.payload.id') <> 'NULL'"
)

TO_DOUBLE_SQL = (
    f"WITH {_PRODUCT_OBJECTS} "
    "SELECT file_path, line_no, json_extract_string(line, '$.payload.price') AS price_raw, "
    "CASE WHEN json_type(line, '$.payload.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
    "THEN try_cast(json_extract_string(line, '$.payload.price') AS DOUBLE) "
    "WHEN json_type(line, '$.payload.price') = 'VARCHAR' AND regexp_full_match("
    "json_extract_string(line, '$.payload.price'), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
    "THEN try_cast(json_extract_string(line, '$.payload.price') AS DOUBLE) END AS price "
    "FROM product_objects WHERE json_type(line, '$.payload.price') IS NOT NULL"
)

TO_UTC_TIMESTAMP_SQL = (
    f"WITH {_PRODUCT_OBJECTS}, raw AS (SELECT file_path, line_no, "
    "json_type(line, '$.payload.updated_at') AS t, json_extract_string(line, '$.payload.updated_at') AS s "
    "FROM product_objects WHERE json_type(line, '$.payload.updated_at') IS NOT NULL) "
    "SELECT file_path, line_no, s AS updated_at_raw, "
    "CASE WHEN t = 'VARCHAR' AND regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    "(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN try_cast(CASE WHEN regexp_matches(s, "
    "'(Z|[+-][0-9]{2}:[0-9]{2})$') THEN s ELSE s || 'Z' END AS TIMESTAMPTZ) END AS updated_at FROM raw"
)
