"""Read the raw tables a capture pipeline works from, by name, from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import LINE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a directory that holds ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_to_cores(df: DataFrame) -> DataFrame:
    """``df`` spread over at least as many partitions as the cluster has cores.

    Parsing change lines is CPU-bound, and a table stored as one large row group is
    read by a single task. When the scan yields fewer splits than there are cores,
    the raw rows are redistributed round-robin first; with enough input splits, as
    at scale, the frame is returned as it is and no shuffle is added. Filters on
    the scanned columns still reach the scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def change_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every staged change file: ``file_path, line_no, line``."""
    return spread_to_cores(spark.read.schema(LINE_SCHEMA).parquet(table_path(tables_dir, "change_lines")))
