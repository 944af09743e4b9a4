"""A columnar archive of change lines, without repeats, made of many small staged files.

Each run writes the whole archive anew next to the earlier ones, first its lines and then the list of the files
it holds. A run counts once that list is complete, so a reader never sees half an archive and a broken
run is simply done again. Older runs may be deleted once nobody reads them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import paths as P
from tidemark.schemas import STAGING_MARKER
from tidemark.sinks import fs

SCHEMA = "source_table string, day date, file_path string, line_no long, n_copies long, line string"


class LineArchive:
    def __init__(self, spark: SparkSession, root: str, marker: str = STAGING_MARKER):
        self.spark, self.root, self.marker = spark, root.rstrip("/"), marker

    def _runs(self) -> list[int]:
        names = [path.rsplit("/", 1)[-1] for path in fs.list_dir(self.spark, self.root)]
        return sorted(int(name[4:]) for name in names if name.startswith("run-"))

    def latest(self) -> int | None:
        """Number of the newest finished run."""
        finished = (n for n in reversed(self._runs()) if fs.exists(self.spark, f"{self.root}/run-{n}/files/_SUCCESS"))
        return next(finished, None)

    def read(self) -> DataFrame:
        """One row per captured table and text: where its newest copy was staged, how many copies there were, and the line."""
        run = self.latest()
        if run is None:
            return self.spark.createDataFrame([], SCHEMA)
        stored = self.spark.read.schema(SCHEMA).parquet(f"{self.root}/run-{run}/lines")
        return stored.select(*self.spark.createDataFrame([], SCHEMA).columns)

    def add(self, lines: DataFrame) -> DataFrame:
        """Archive the files of ``lines`` (``file_path, line_no, line``) that are not in the archive yet; returns the archive.

        Staged files never change, so a file that is already archived is skipped as a whole. Files outside the staging
        folder are left out. The order in which files are added, and in how many runs, makes no difference.
        """
        latest = self.latest()
        path = F.col("file_path")
        new = lines.where(path.contains(self.marker))
        if latest is not None:
            archived = self.spark.read.parquet(f"{self.root}/run-{latest}/files")
            new = new.join(archived, "file_path", "left_anti")
        table = P.table_folder(path, self.marker).alias("source_table")
        added = new.select(table, "line", "file_path", "line_no", F.lit(1).cast("long").alias("n_copies"))
        copies = added.unionByName(self.read().select(*added.columns))
        newest = F.max(F.struct("file_path", "line_no")).alias("newest")
        kept = copies.groupBy("source_table", "line").agg(newest, F.sum("n_copies").alias("n_copies")).select(
            "source_table", "newest.*", "n_copies", "line"
        )
        # The day's folders follow the table's own folder, the one after the last marker.
        ymd = F.regexp_extract("file_path", f".*{re.escape(self.marker)}[^/]*/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/", 1)
        dated = kept.withColumn("day", F.try_to_date(F.nullif(ymd, F.lit("")), "yyyy/MM/dd"))
        run = f"{self.root}/run-{max(self._runs(), default=0) + 1}"
        # Rebalancing joins small partitions and splits large ones, so files are few but of a bounded size.
        folders = dated.withColumns({"for_table": F.col("source_table"), "for_day": F.col("day")}).hint("rebalance", "for_table", "for_day")
        folders.write.partitionBy("for_table", "for_day").parquet(f"{run}/lines")
        files = new.select("file_path").distinct()
        (files if latest is None else files.unionByName(archived)).write.parquet(f"{run}/files")
        return self.read()
