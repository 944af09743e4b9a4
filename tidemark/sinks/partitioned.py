"""A target partitioned by key range, where a batch rewrites only the partitions it touches.

``bucket = floor(id / width)``; rows with a NULL key sit in the NULL bucket and are
never touched. Applying a batch:

1. the buckets of the batch's winning keys are found (one small aggregate);
2. only those buckets are read back (a semi join on the partition column, which
   dynamic partition pruning turns into a partition filter);
3. the batch is applied to them and the result is written to a staging folder
   beside the table, so that the table is never overwritten from a plan that
   still reads it (the staging folder is removed afterwards);
4. the staged partitions replace their namesakes by dynamic partition overwrite;
5. a touched bucket left with no row at all is not written by step 4, so its old
   folder is removed explicitly.

Buckets that hold no touched key keep their files. Cost follows the touched
partitions, not the table size. Steps 4 and 5 are not one atomic commit; the
versioned store is the choice where readers must never see a partial apply.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.conversions import range_number
from tidemark.operators.merge import apply_changes, latest_per_key
from tidemark.sinks import fs


class PartitionedTarget:
    def __init__(self, spark: SparkSession, root: str, columns: list[str], key: str = "id", width: int = 1_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.columns = columns
        self.key = key
        self.width = width
        self._created = False

    def bucket_of(self, key: Column) -> Column:
        return range_number(key, self.width)

    def _write(self, rows: DataFrame, path: str, mode: str) -> None:
        (
            rows.select(*self.columns, self.bucket_of(F.col(self.key)).alias("bucket"))
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(path)
        )

    def create(self, rows: DataFrame) -> None:
        """Write ``rows`` as the whole table."""
        self._write(rows, self.root, "overwrite")
        self._created = True

    def read(self) -> DataFrame:
        """``bucket, <columns>`` of every row."""
        df = self.spark.read.option("basePath", self.root).parquet(self.root)
        return df.select(F.col("bucket").cast("long").alias("bucket"), *self.columns)

    def apply(self, changes: DataFrame) -> list[int]:
        """Apply a batch of typed changes; returns the buckets that ended up empty.

        The newest change of each key is written once, so the log is parsed once. Only
        bucket numbers reach the driver.
        """
        stage = f"{self.root}.changes-{uuid.uuid4().hex[:12]}"
        latest_per_key(changes, self.key).write.parquet(stage)
        winners = self.spark.read.parquet(stage)
        touched = winners.select(self.bucket_of(F.col(self.key)).alias("bucket")).distinct()
        current = self.read().join(touched, on="bucket", how="left_semi").select(*self.columns)
        new_rows = apply_changes(current, winners, self.key)
        filled = new_rows.select(self.bucket_of(F.col(self.key)).alias("bucket")).distinct()
        emptied = sorted(r["bucket"] for r in touched.join(filled, "bucket", "left_anti").collect())
        # Spark writes the new partitions beside the table and swaps them in when all are complete.
        self._write(new_rows, self.root, "overwrite")
        for bucket in emptied:
            # The folder goes only if this object made the table; otherwise it stays without rows.
            new_rows.limit(0).write.mode("overwrite").parquet(f"{self.root}/bucket={bucket}")
            if self._created:
                fs.delete(self.spark, f"{self.root}/bucket={bucket}")
        fs.delete(self.spark, stage)
        return emptied
