"""Jobs that set up, fill and read the mirror table: catalog DDL, seed rows, scans and lookups.

The catalog jobs model a rerun against a catalog where the mirror may already
exist holding ``mirror_products``: they first put the table in that state, then
run the idempotent set-up. A catalog entry left under the name, by whichever
process, is replaced first, so every call starts from the same state. Only the
entry is: the data it named stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dml, merge, ranking
from tidemark.plans.apply import APPLY_CHANGES_SQL
from tidemark.plans.parsing import parse_change_events
from tidemark.schemas import TARGET_COLUMNS, TARGET_SCHEMA
from tidemark.session import scratch_dir
from tidemark.sinks import catalog as K
from tidemark.sinks.snapshots import SnapshotStore
from tidemark.sources import tables

CATALOG = "spark_catalog"
NAMESPACE = "iceberg_dataset"
TABLE = "products_iceberg"
# Pinned clock standing for "now" in rows stamped with the current time.
CLOCK = "2026-03-30T00:00:00Z"
SEED_ROW = (1, "pyspark_test_item", 99.9)
SECOND_ROW = (2, "metadata_test_item", 150.0)

def _mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "mirror_products").select(*TARGET_COLUMNS)


def _literal_rows(spark: SparkSession, rows: Sequence[tuple], clock_iso_utc: str) -> DataFrame:
    """Literal ``(id, name, price)`` rows stamped with the clock, in target types."""
    df = spark.createDataFrame(list(rows), "id long, name string, price double")
    return df.withColumn("updated_at", F.lit(clock_iso_utc).cast("timestamp"))


def _existing_mirror(spark: SparkSession, tables_dir: str, parts: tuple[str, ...], provider: str = "parquet") -> str:
    """Put the catalog in the state 'the mirror table exists and holds mirror_products'; returns its location.

    The table is declared over the files where they lie. Only another format needs a copy of them.
    """
    location = tables.table_path(tables_dir, "mirror_products")
    K.create_namespace(spark, parts[0], parts[1])
    K.forget(spark, parts)
    if provider != "parquet":
        location = f"{scratch_dir(spark, 'catalog')}/{parts[-1]}"
        _mirror(spark, tables_dir).write.format(provider).save(location)
    K.create_table(spark, parts, TARGET_SCHEMA, location, provider)
    return location


def initialize(spark: SparkSession, parts: Sequence[str], location: str, clock_iso_utc: str = CLOCK) -> None:
    """Create the namespace and the table at ``location`` if absent, then append the seed row (no key check)."""
    K.create_namespace(spark, parts[0], parts[1])
    K.create_table(spark, parts, TARGET_SCHEMA, location)
    K.insert_rows(_literal_rows(spark, [SEED_ROW], clock_iso_utc), parts)


def create_namespace(spark: SparkSession, tables_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Create the namespace if absent (run twice: the rerun does nothing); list it."""
    _existing_mirror(spark, tables_dir, (CATALOG, namespace, TABLE))
    K.create_namespace(spark, CATALOG, namespace)
    return K.namespaces(spark, CATALOG, namespace)


def create_table(spark: SparkSession, tables_dir: str, provider: str = "parquet") -> DataFrame:
    """Create the typed table at a location if absent; describe its columns."""
    parts = (CATALOG, NAMESPACE, TABLE)
    location = _existing_mirror(spark, tables_dir, parts, provider)
    K.create_table(spark, parts, TARGET_SCHEMA, location, provider)
    return K.describe_columns(spark, parts)


def initialize_target_table(spark: SparkSession, tables_dir: str, clock_iso_utc: str = CLOCK) -> DataFrame:
    """Namespace and table if absent, then the seed row; returns the table's rows."""
    location = f"{scratch_dir(spark, 'catalog')}/{TABLE}"
    parts = (CATALOG, NAMESPACE, TABLE)
    _mirror(spark, tables_dir).write.parquet(location)
    K.forget(spark, parts)
    initialize(spark, parts, location, clock_iso_utc)
    return K.read_table(spark, parts)


def append_seed_row(spark: SparkSession, tables_dir: str, clock_iso_utc: str = CLOCK) -> DataFrame:
    """Append the second literal row as one new table version; the previous version stays readable."""
    store = SnapshotStore(spark, scratch_dir(spark, "append-seed"), TARGET_SCHEMA)
    store.commit(_mirror(spark, tables_dir), source="initial")
    store.commit(_literal_rows(spark, [SECOND_ROW], clock_iso_utc), source="append", append=True)
    return store.read()


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mirror read by its catalog name, which stands for the latest committed version."""
    parts = (CATALOG, NAMESPACE, TABLE)
    _existing_mirror(spark, tables_dir, parts)
    return K.read_table(spark, parts)


def publish_changes(changes: DataFrame, parts: Sequence[str], folder: str) -> None:
    """Apply a batch of valid changes to a published catalog table as one version, written to ``folder``."""
    spark = changes.sparkSession
    current = K.read_table(spark, parts).select(*TARGET_COLUMNS)
    merge.apply_changes(current, changes).write.parquet(folder)
    K.publish_folder(spark, parts, folder)


def publish_mirror_table(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply the whole change log to the mirror's catalog table in one step, then list the table by name, newest change first."""
    parts = (CATALOG, NAMESPACE, TABLE)
    work = work_dir or scratch_dir(spark, "publish")
    K.create_namespace(spark, CATALOG, NAMESPACE)
    K.forget(spark, parts)
    _mirror(spark, tables_dir).write.parquet(f"{work}/version-1")
    K.create_published_table(spark, parts, TARGET_SCHEMA, work, f"{work}/version-1")
    publish_changes(parse_change_events(spark, tables_dir), parts, f"{work}/version-2")
    return _by_recency(spark.table(K.quoted(*parts)).select(*TARGET_COLUMNS))


def lookup_by_key(spark: SparkSession, tables_dir: str, key: int = 4100) -> DataFrame:
    """Every mirror row with ``id = key`` (the filter reaches the Parquet scan)."""
    return _mirror(spark, tables_dir).filter(F.col("id") == F.lit(key))


def lookup_by_keys(spark: SparkSession, tables_dir: str, keys: Sequence[int] = (0, 1, 2, 4100, 5000, 6000)) -> DataFrame:
    """Every mirror row whose id is listed; each row once however often its key is listed.

    A short literal list becomes an ``IN`` filter pushed to the scan; for a key set
    held in a table, use a left semi join instead.
    """
    return _mirror(spark, tables_dir).filter(F.col("id").isin(sorted(set(keys))))


def _by_recency(rows: DataFrame) -> DataFrame:
    order = [F.col("updated_at").desc_nulls_last(), F.col("id").asc_nulls_last()]
    return ranking.rank_rows(rows, ["updated_at", "id"], order, "pos").select("pos", *TARGET_COLUMNS)


def order_by_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mirror newest change first, with the rank of each row (ties share a rank)."""
    return _by_recency(_mirror(spark, tables_dir))


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "products_src")


def _clock_wall_time(clock_iso_utc: str):
    """The clock as a UTC wall-clock reading, for the source table's TIMESTAMP_NTZ column."""
    return F.to_timestamp_ntz(F.lit(clock_iso_utc[:19].replace("T", " ")))


def update_where(
    spark: SparkSession, tables_dir: str, key: int = 4100, price: float = 88.8, clock_iso_utc: str = CLOCK
) -> DataFrame:
    """The source table after ``UPDATE ... SET price = <price>, updated_at = now WHERE id = <key>``."""
    return dml.update_where(
        _source(spark, tables_dir),
        F.col("id") == F.lit(key),
        {"price": F.lit(price), "updated_at": _clock_wall_time(clock_iso_utc)},
    )


def delete_where(spark: SparkSession, tables_dir: str, price_above: float = 1000) -> DataFrame:
    """The source table after ``DELETE ... WHERE price > <price_above>`` (NULL prices stay)."""
    return dml.delete_where(_source(spark, tables_dir), F.col("price") > F.lit(price_above))


def insert_values(spark: SparkSession, tables_dir: str, clock_iso_utc: str = CLOCK) -> DataFrame:
    """The source table after inserting ``(888, 'Dataflow_Ready_Test', 99.9)``; the time defaults to now."""
    return dml.insert_values(
        spark,
        _source(spark, tables_dir),
        [(888, "Dataflow_Ready_Test", "99.9")],
        ["id", "name", "price"],
        {"updated_at": _clock_wall_time(clock_iso_utc)},
    )


# SQL (DuckDB dialect, tables as views under their names) restating each job's result;
# tests compare the jobs with it.
_MIRROR_SQL = "SELECT id, name, price, updated_at FROM mirror_products"
CREATE_NAMESPACE_SQL = "SELECT 'iceberg_dataset' AS namespace"
CREATE_TABLE_SQL = (
    "SELECT * FROM (VALUES (1, 'id', 'bigint', true), (2, 'name', 'string', true), "
    "(3, 'price', 'double', true), (4, 'updated_at', 'timestamp', true)) "
    "AS t(pos, col_name, data_type, nullable)"
)
INITIALIZE_TARGET_TABLE_SQL = (
    f"{_MIRROR_SQL} UNION ALL SELECT 1, 'pyspark_test_item', 99.9, TIMESTAMPTZ '2026-03-30 00:00:00+00'"
)
APPEND_SEED_ROW_SQL = (
    f"{_MIRROR_SQL} UNION ALL SELECT 2, 'metadata_test_item', 150.0, TIMESTAMPTZ '2026-03-30 00:00:00+00'"
)
TABLE_SCAN_SQL = _MIRROR_SQL
LOOKUP_BY_KEY_SQL = f"{_MIRROR_SQL} WHERE id = 4100"
LOOKUP_BY_KEYS_SQL = f"{_MIRROR_SQL} WHERE id IN (0, 1, 2, 4100, 5000, 6000)"
ORDER_BY_RECENCY_SQL = (
    "SELECT rank() OVER (ORDER BY updated_at DESC NULLS LAST, id ASC NULLS LAST) AS pos, "
    "id, name, price, updated_at FROM mirror_products"
)
PUBLISH_MIRROR_TABLE_SQL = (
    "SELECT rank() OVER (ORDER BY updated_at DESC NULLS LAST, id ASC NULLS LAST) AS pos, "
    f"id, name, price, updated_at FROM ({APPLY_CHANGES_SQL})"
)
UPDATE_WHERE_SQL = (
    "SELECT id, name, CASE WHEN id = 4100 THEN CAST(88.8 AS DECIMAL(10, 2)) ELSE price END AS price, "
    "CASE WHEN id = 4100 THEN TIMESTAMP '2026-03-30 00:00:00' ELSE updated_at END AS updated_at FROM products_src"
)
DELETE_WHERE_SQL = "SELECT * FROM products_src WHERE NOT coalesce(price > 1000, false)"
INSERT_VALUES_SQL = (
    "SELECT id, name, price, updated_at FROM products_src UNION ALL "
    "SELECT 888, 'Dataflow_Ready_Test', CAST(99.9 AS DECIMAL(10, 2)), TIMESTAMP '2026-03-30 00:00:00'"
)
