"""File-system calls through Hadoop's FileSystem API, so they work on any store Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def delete(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` recursively. Callers pass only paths they created themselves."""
    return bool(_fs(spark, path).delete(_path(spark, path), True))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    return bool(_fs(spark, src).rename(_path(spark, src), _path(spark, dst)))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the direct children of ``path`` (empty when it does not exist)."""
    if not exists(spark, path):
        return []
    statuses = _fs(spark, path).listStatus(_path(spark, path))
    return [str(s.getPath().toString()) for s in statuses]


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file in one piece."""
    out = _fs(spark, path).create(_path(spark, path), True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one piece (callers rename it into place to publish it)."""
    write_bytes(spark, path, text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    stream = _fs(spark, path).open(_path(spark, path))
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def size(spark: SparkSession, path: str) -> int:
    return int(_fs(spark, path).getFileStatus(_path(spark, path)).getLen())
