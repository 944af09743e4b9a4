"""Create and fill catalog tables with Spark SQL.

Names are multi-part (``catalog.namespace.table``) and every part is back-quoted,
since catalog names may hold hyphens. The table format is a parameter: ``parquet``
works with the built-in session catalog; a table-format catalog (configured
through ``spark.sql.catalog.<name>``) takes its own provider name. Values are
inserted from DataFrames, never spliced into SQL text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def quoted(*parts: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, catalog: str, namespace: str, location: str | None = None) -> None:
    """``CREATE NAMESPACE IF NOT EXISTS``; a rerun does nothing."""
    sql = f"CREATE NAMESPACE IF NOT EXISTS {quoted(catalog, namespace)}"
    if location:
        sql += f" LOCATION {_string_literal(location)}"
    spark.sql(sql)


def namespaces(spark: SparkSession, catalog: str, name: str) -> DataFrame:
    """The catalog's namespaces named exactly ``name``: one column, ``namespace``."""
    listed = spark.sql(f"SHOW NAMESPACES IN {quoted(catalog)}")
    return listed.filter(listed["namespace"] == name).select("namespace")


def create_table(
    spark: SparkSession,
    parts: Sequence[str],
    schema: T.StructType,
    location: str,
    provider: str = "parquet",
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with the given columns, stored at ``location``.

    No key, partitioning or sort order is declared; every column is nullable.
    """
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(*parts)} ({columns}) "
        f"USING {provider} LOCATION {_string_literal(location)}"
    )


def forget(spark: SparkSession, parts: Sequence[str]) -> None:
    """Remove the catalog entry of a view or of a table that lies at an explicit location; its data is kept."""
    name = quoted(*parts)
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "MANAGED":
        raise ValueError(f"{name} owns its data, so it is not dropped")
    spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")


# A published table has one partition, which names the folder of the current version.
VERSION_COLUMN = "part"


def create_published_table(spark: SparkSession, parts: Sequence[str], schema: T.StructType, location: str, folder: str, provider: str = "parquet") -> None:
    """Create a table at ``location``, if absent, whose rows are the files in ``folder`` and can be replaced in one step.

    Spark looks a table's partitions up in the catalog for each query, but remembers a table's own
    location. The rows therefore lie in a single partition. Its column comes last and has a default,
    so that rows are inserted by naming the other columns.
    """
    name = quoted(*parts)
    if spark.catalog.tableExists(name):
        return
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}, {VERSION_COLUMN} INT DEFAULT 0) USING {provider} PARTITIONED BY ({VERSION_COLUMN}) LOCATION {_string_literal(location)}")
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({VERSION_COLUMN} = 0) LOCATION {_string_literal(folder)}")


def publish_folder(spark: SparkSession, parts: Sequence[str], folder: str) -> None:
    """Let a published table stand for the files in another folder, by one change in the catalog.

    Every query sees the old rows or the new ones, also in sessions that have read the table before.
    """
    spark.sql(f"ALTER TABLE {quoted(*parts)} PARTITION ({VERSION_COLUMN} = 0) SET LOCATION {_string_literal(folder)}")


def expose_folders(
    spark: SparkSession,
    parts: Sequence[str],
    schema: T.StructType,
    root: str,
    folders: Sequence[str] | None = None,
    where: str | None = None,
) -> None:
    """Let a catalog name stand for Parquet data: all of ``root``, or only these folders below it.

    The name is a view, so nothing is copied. Replacing it is one catalog operation:
    readers see the old folders or the new ones, never a mixture.
    """
    columns = ", ".join(f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema.fields)
    if folders is not None and not folders:
        nothing = ", ".join(f"NULL AS {quoted(f.name)}" for f in schema.fields)
        source, where = f"(SELECT {nothing})", "false"
    else:
        source = "parquet." + quoted(f"{root}/{{{','.join(folders)}}}" if folders else root)
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(*parts)} AS SELECT {columns} FROM {source}" + (f" WHERE {where}" if where else ""))


def describe_columns(spark: SparkSession, parts: Sequence[str]) -> DataFrame:
    """``pos, col_name, data_type, nullable`` for each column of the table."""
    fields = spark.table(quoted(*parts)).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "pos int, col_name string, data_type string, nullable boolean")


def insert_rows(rows: DataFrame, parts: Sequence[str]) -> None:
    """Append ``rows`` (matched by position, as ``INSERT INTO ... VALUES`` is) with no key check."""
    rows.write.insertInto(quoted(*parts))


def read_table(spark: SparkSession, parts: Sequence[str]) -> DataFrame:
    """The table's current rows; the file listing is refreshed first, so other writers' files are seen."""
    name = quoted(*parts)
    spark.catalog.refreshTable(name)
    return spark.table(name)
