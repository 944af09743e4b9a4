"""SQL ``RANK()`` over a whole table without funnelling every row through one task.

A window with an ORDER BY but no PARTITION BY runs in a single task. Instead:

1. rows are reduced to their distinct sort keys with a multiplicity (map-side combined);
2. the keys are sorted with a range-partitioned sort and numbered inside each
   partition; this frame is checkpointed so its partitions stay fixed;
3. a running sum of the multiplicities inside each partition plus the partition's
   offset (the sum of all earlier partitions: one row per partition, tiny) gives
   each key's rank: 1 + the number of rows strictly before it;
4. the ranks are joined back to the rows on the sort key, NULL-safely.

Rows equal on every sort column share a rank, and the next rank skips accordingly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition id above this bit


def rank_rows(df: DataFrame, key_cols: Sequence[str], order: Sequence[Column], name: str = "pos") -> DataFrame:
    """``df`` with ``name`` = RANK() in ``order`` (which must sort by exactly ``key_cols``)."""
    checkpoint_root(df.sparkSession)
    counts = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("__n"))
    numbered = counts.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("__mid"), _ROW_BITS)
    with_part = numbered.withColumn("__part", part)
    within = Window.partitionBy("__part").orderBy("__mid").rowsBetween(Window.unboundedPreceding, 0)
    running = with_part.withColumn("__before_in_part", F.sum("__n").over(within) - F.col("__n"))
    totals = with_part.groupBy("__part").agg(F.sum("__n").alias("__total"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__part", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))
    key_rank = running.join(F.broadcast(offsets), on="__part").select(
        *key_cols, (F.col("__offset") + F.col("__before_in_part") + 1).alias(name)
    )
    r = key_rank.alias("r")
    d = df.alias("d")
    cond = None
    for c in key_cols:
        eq = F.col(f"d.{c}").eqNullSafe(F.col(f"r.{c}"))
        cond = eq if cond is None else cond & eq
    return d.join(r, cond, "inner").select(F.col(f"r.{name}").cast("long").alias(name), *[F.col(f"d.{c}") for c in df.columns])
