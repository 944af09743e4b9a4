"""Staged change files: listings and line readers, in batch and as a stream.

The capture service writes uncompressed JSON Lines files under
``<root>/<schema>_<table>/yyyy/MM/dd/``. Partial uploads (``.jsonl.tmp``) and
compressed files (``.jsonl.gz``) share the prefix and are skipped by the suffix
filter. Lines keep their 1-based position in the file (``line_no``), which
breaks ties between changes with equal ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import paths as P
from tidemark.operators import ranking
from tidemark.schemas import CHANGE_SUFFIX, STAGING_MARKER


def listing(objects: DataFrame, root: str, suffix: str = CHANGE_SUFFIX) -> DataFrame:
    """Objects under ``root`` (recursive), with ``is_change_file`` for names ending in ``suffix``."""
    return objects.filter(F.col("path").startswith(root)).select(
        "path", "modification_time", "length", F.col("path").endswith(suffix).alias("is_change_file")
    )


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """A recursive listing of ``root`` on any Hadoop file system: ``path, modification_time, length``.

    Only metadata is read (``binaryFile`` prunes the ``content`` column).
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select(F.col("path"), F.col("modificationTime").alias("modification_time"), "length")
    )


def newest(objects: DataFrame, k: int = 5, marker: str = STAGING_MARKER, suffix: str = CHANGE_SUFFIX) -> DataFrame:
    """The ``k`` most recently modified change files, ties broken by path: ``pos, path, ...``.

    A top-k: each task keeps its own best ``k`` before a single final merge.
    """
    files = objects.filter(P.is_staged_change_file(F.col("path"), marker, suffix))
    order = [F.col("modification_time").desc(), F.col("path").asc()]
    top = files.orderBy(*order).limit(k)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("pos"), "path", "modification_time", "length")


def arrival_order(objects: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """``file_path, file_rank``: files in ascending (modification_time, path) order, ranked from 1.

    With ``files``, only those paths (a ``file_path`` column) are ranked. Paths are
    unique, so the rank is a row number; it is computed per range partition plus
    offsets, so a listing of millions of files is never ranked in one task.
    """
    listed = objects.select(F.col("path").alias("file_path"), "modification_time")
    if files is not None:
        listed = listed.join(files.select("file_path").distinct(), on="file_path", how="left_semi")
    order = [F.col("modification_time").asc(), F.col("file_path").asc()]
    ranked = ranking.rank_rows(listed, ["modification_time", "file_path"], order, "file_rank")
    return ranked.select("file_path", F.col("file_rank").cast("int").alias("file_rank"))


def _file_path():
    """The file's path as it is named; the metadata column holds it percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _lines(reader, paths: list[str] | str, suffix: str) -> DataFrame:
    """Lines of change files below ``paths`` with the start of the file split each was read from."""
    reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*" + suffix).option("lineSep", "\n")
    return reader.text(paths).select(
        _file_path().alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_path, line_no, line`` of lines just read by split (``file_path, split_start, line``).

    A task reads the lines of a split in order, so a line's number is its place in the
    split plus the lines of the file's earlier splits. Only one count per split is
    sorted; no task holds a whole file. Apply it straight to the frame that reads the files.
    """
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    splits = placed.groupBy("file_path", "split_start").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "split_start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(offsets, ["file_path", "split_start"]).select("file_path", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_change_files(spark: SparkSession, paths: list[str] | str, suffix: str = CHANGE_SUFFIX) -> DataFrame:
    """Lines of change files, read directly: ``file_path, line_no, line``.

    Directories are searched recursively for names ending in ``suffix``. Files of any
    size are read by several tasks.
    """
    return number_lines(_lines(spark.read, paths, suffix))


def change_file_stream(
    spark: SparkSession,
    root: str,
    suffix: str = CHANGE_SUFFIX,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New change files under ``root`` (recursive) as a stream of lines: ``file_path, split_start, line``.

    The file source records in its checkpoint which files it has processed, so each
    file is read once, whenever it lands. Names not ending in ``suffix`` are skipped.
    A file's lines arrive in one micro-batch: number them there with :func:`number_lines`
    (:class:`tidemark.streaming.apply.ApplyBatch` does so by itself).
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines(reader, root, suffix)


def restored_file_stream(
    spark: SparkSession,
    root: str,
    suffix: str = CHANGE_SUFFIX,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """:func:`change_file_stream` for files that :func:`tidemark.sinks.changelog.restore_files` wrote, under their first paths."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = _lines(reader, f"{root}/folder=*/name=*{suffix}", ".txt")
    folder, name = (
        F.url_decode(F.replace(F.regexp_extract("file_path", f"/{part}=([^/]*)/", 1), F.lit("+"), F.lit("%2B"))) for part in ("folder", "name")
    )
    return lines.withColumn("file_path", F.concat(folder, F.lit("/"), name))


def rebase_paths(lines: DataFrame, local_root: str, uri_root: str) -> DataFrame:
    """Rewrite ``file_path`` from a copy of a bucket (``local_root``) to the bucket's URIs.

    For files read from a mounted or copied bucket, so that paths match the object
    URIs that notifications and listings use.
    """
    path = F.col("file_path")
    rebased = F.when(
        path.startswith(local_root), F.concat(F.lit(uri_root), F.expr(f"substring(file_path, {len(local_root) + 1})"))
    ).otherwise(path)
    return lines.withColumn("file_path", rebased)
