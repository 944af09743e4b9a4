"""Every version a row has had, from its ordered changes.

A key's changes must be compared in order, but a hot key may hold a large share of the log,
more than one task should sort. The changes are therefore laid out by ranges of (key, seq), so that
a hot key spans many ranges. Each range is worked on by itself. What it needs from the ranges
before and after it, one row per key and range, is stitched on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import DELETE


def changes_by_range(changes: DataFrame, path: str, key: str = "id", ranges: int | None = None) -> DataFrame:
    """One change per key and ``seq``, written to ``path`` in ranges of both, numbered by ``part``.

    Of changes with equal key and ``seq``, the one with the larger file path, then line number, counts.
    """
    columns = [c for c in changes.columns if c not in (key, "seq")]
    one = changes.groupBy(key, "seq").agg(F.max(F.struct("file_path", "line_no", *[c for c in columns if c not in ("file_path", "line_no")])).alias("w"))
    sorted_changes = one.select(key, "seq", "w.*")
    parts = [ranges] if ranges else []
    # The range number must not change once it is used, so the layout is stored.
    sorted_changes.repartitionByRange(*parts, key, "seq").withColumn("part", F.spark_partition_id()).write.parquet(path)
    return changes.sparkSession.read.parquet(path)


def key_versions(by_range: DataFrame, values: list[str], key: str = "id") -> DataFrame:
    """``key, version, values..., from_seq, to_seq, is_current``, from :func:`changes_by_range`.

    An INSERT or UPDATE opens a version unless the key's change just before it left the same
    values. A version ends with the key's next change that opens one or is a DELETE.
    """
    in_range = Window.partitionBy("part", key).orderBy("seq")
    ranges = Window.partitionBy(key).orderBy("part")
    deleted = F.col("op") == DELETE
    state = F.struct(deleted.alias("deleted"), *[F.when(~deleted, F.col(c)).alias(c) for c in values])
    changes = by_range.select("part", key, "seq", state.alias("state"))

    last = changes.groupBy("part", key).agg(F.max_by("state", F.struct("seq")).alias("last"))
    carried = last.select("part", key, F.lag("last").over(ranges).alias("carried"))
    compared = changes.withColumns({"before": F.lag("state").over(in_range), "first": F.row_number().over(in_range) == 1}).join(carried, ["part", key])
    before = F.when(F.col("first"), F.col("carried")).otherwise(F.col("before"))
    steps = compared.where(~before.eqNullSafe(F.col("state"))).select("part", key, "seq", "state", (~F.col("state.deleted")).cast("long").alias("opens"))

    totals = steps.groupBy("part", key).agg(F.min("seq").alias("first_seq"), F.sum("opens").alias("n"))
    earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)
    around = totals.select("part", key, F.lead("first_seq").over(ranges).alias("later_seq"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    numbered = steps.withColumns({"next_seq": F.lead("seq").over(in_range), "number": F.sum("opens").over(in_range)}).join(around, ["part", key])
    to_seq = F.coalesce("next_seq", "later_seq")
    return numbered.where("opens = 1").select(
        key,
        (F.col("earlier") + F.col("number")).alias("version"),
        *[F.col(f"state.{c}").alias(c) for c in values],
        F.col("seq").alias("from_seq"),
        to_seq.alias("to_seq"),
        to_seq.isNull().alias("is_current"),
    )
