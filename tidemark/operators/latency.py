"""How long source changes take to reach the mirror, with exact quantiles for days of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import conversions as C

# The field that tells when a change was made, as :func:`tidemark.operators.envelope.classify` takes it.
TIMESTAMP = {"source_timestamp": "$.source_timestamp"}
DAY_US = 86_400_000_000
SECOND_US = 1_000_000


def stamped(classified: DataFrame) -> DataFrame:
    """Rows whose ``source_timestamp`` is ISO-8601 text with a zone, with it in microseconds (``made_us``) and its UTC ``day``."""
    made = F.unix_micros(C.iso_to_instant(F.col("source_timestamp"), C.ISO_INSTANT_WITH_ZONE))
    timed = classified.withColumn("made_us", made).where(F.col("made_us").isNotNull())
    return timed.withColumn("day", F.date_from_unix_date(C.range_number(F.col("made_us"), DAY_US).cast("int")))


def sync_latency(lines: DataFrame, applied: DataFrame) -> DataFrame:
    """``day, n_committed, n_pending, median_lag_s, p95_lag_s, max_lag_s`` of changes by the day they were made.

    ``lines`` (``file_path, line, made_us, day``) with the same text are one change, committed when the
    first of their files was (``applied``: ``file_path, applied_at``) and pending if none was.
    """
    commits = applied.groupBy("file_path").agg(F.min(F.unix_micros("applied_at")).alias("applied_us"))
    known = lines.select("file_path", F.sha2("line", 256).alias("change"), "made_us", "day").join(commits, "file_path", "left")
    lag = (F.min("applied_us") - F.first("made_us")).alias("lag_us")
    lags = known.groupBy("change", "day").agg(lag).groupBy("day", "lag_us").agg(F.count("*").alias("n"))
    committed = F.col("lag_us").isNotNull()
    counts = lags.groupBy("day").agg(
        F.coalesce(F.sum(F.when(committed, F.col("n"))), F.lit(0)).alias("n_committed"),
        F.coalesce(F.sum(F.when(~committed, F.col("n"))), F.lit(0)).alias("n_pending"),
        (F.max("lag_us") / SECOND_US).alias("max_lag_s"),
    )
    reached = covering_lags(lags.where(committed), [50, 95]).groupBy("day").agg(
        *[(F.max(F.when(F.col("percent") == p, F.col("lag_us"))) / SECOND_US).alias(name) for p, name in ((50, "median_lag_s"), (95, "p95_lag_s"))]
    )
    return counts.join(reached, "day", "left").select("day", "n_committed", "n_pending", "median_lag_s", "p95_lag_s", "max_lag_s")


def covering_lags(lags: DataFrame, percents: list[int]) -> DataFrame:
    """``day, percent, lag_us``: the smallest lag that at least ``percent`` % of a day's changes do not exceed.

    ``lags`` counts changes (``n``) by ``day`` and ``lag_us``. The second in which the wanted lag lies is found from totals
    per second; only the lags of that second are then sorted, so no task sorts a whole day's changes.
    """
    second = C.range_number(F.col("lag_us"), SECOND_US)
    placed = lags.withColumn("second", second)
    by_second = Window.partitionBy("day").orderBy("second")
    totals = placed.groupBy("day", "second").agg(F.sum("n").alias("n")).select(
        "day",
        "second",
        "n",
        (F.sum("n").over(by_second.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy("day")).alias("total"),
    )
    wanted = totals.withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    below, upto = F.col("before") * 100, (F.col("before") + F.col("n")) * 100
    needed = F.col("total") * F.col("percent")
    chosen = wanted.where((below < needed) & (upto >= needed)).select("day", "second", "percent", "before", needed.alias("needed"))
    inside = Window.partitionBy("day", "percent").orderBy("lag_us").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.join(chosen, ["day", "second"]).withColumn("upto", (F.col("before") + F.sum("n").over(inside)) * 100)
    return running.where("upto >= needed").groupBy("day", "percent").agg(F.min("lag_us").alias("lag_us"))
