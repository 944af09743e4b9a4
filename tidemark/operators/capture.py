"""Produce, stage and check change events against source snapshots.

- :func:`backfill_events` re-sends a snapshot as INSERT events;
- :func:`snapshot_changes` derives the net INSERT, UPDATE and DELETE events between
  two snapshots with one full outer join on the key;
- :func:`to_json_lines` renders events in the envelope the parser reads;
- :func:`reconcile` compares a mirror with its source key by key;
- :func:`capture_latency`, :func:`late_changes` and :func:`approx_keys_per_day`
  measure how the capture behaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import conversions as C
from tidemark.functions import jsonfields as J
from tidemark.functions import paths as P
from tidemark.functions.evaluation import evaluate_once
from tidemark.schemas import DELETE, INSERT, TARGET_SCHEMA, UPDATE

EVENT_COLUMNS = ["op", "seq", "id", "name", "price", "updated_at"]


def source_as_target(spark: SparkSession, source: DataFrame) -> DataFrame:
    """Source rows in target types: price as DOUBLE, the wall-clock ``updated_at`` read as UTC."""
    cols = []
    for f in TARGET_SCHEMA.fields:
        c = F.col(f.name)
        if f.name == "updated_at" and dict(source.dtypes).get("updated_at") == "timestamp_ntz":
            c = C.wall_clock_as_utc(spark, c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return source.select(*cols)


def backfill_events(spark: SparkSession, snapshot: DataFrame, seq: int = 0) -> DataFrame:
    """Every snapshot row as an INSERT with the snapshot's ``seq``; never a DELETE."""
    rows = source_as_target(spark, snapshot)
    return rows.select(F.lit(INSERT).alias("op"), F.lit(seq).cast("long").alias("seq"), *rows.columns)


def _differs(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~a[c].eqNullSafe(b[c])
    return cond


def snapshot_changes(
    spark: SparkSession, old: DataFrame, new: DataFrame, seq: int = 1, key: str = "id"
) -> DataFrame:
    """Net change events that turn ``old`` into ``new`` (one row per changed key).

    INSERT when the key is only in ``new``, DELETE when only in ``old``, UPDATE when a
    value differs (NULL equals NULL, text compared exactly). A renumbered key gives a
    DELETE and an INSERT. Both snapshots are shuffled once on the key.
    """
    o = source_as_target(spark, old).alias("o")
    n = source_as_target(spark, new).alias("n")
    values = [c for c in n.columns if c != key]
    joined = o.join(n, o[key] == n[key], "full_outer")
    op = (
        F.when(o[key].isNull(), F.lit(INSERT))
        .when(n[key].isNull(), F.lit(DELETE))
        .when(_differs(o, n, values), F.lit(UPDATE))
    )
    return (
        joined.select(
            op.alias("op"),
            F.lit(seq).cast("long").alias("seq"),
            F.coalesce(n[key], o[key]).alias(key),
            *[n[c].alias(c) for c in values],
        )
        .filter(F.col("op").isNotNull())
        .select(*EVENT_COLUMNS)
    )


def utc_text(spark: SparkSession, ts: Column) -> Column:
    """An instant as ISO-8601 UTC text with six fraction digits and ``Z``, whatever the session zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(ts, zone), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def to_json_lines(spark: SparkSession, events: DataFrame, key: str = "id") -> DataFrame:
    """Events rendered as change lines (``line``): ``source_metadata`` and a ``payload``.

    Upserts carry the whole row; a DELETE payload carries only the key. NULL
    fields are left out, which the parser reads back as NULL.
    """
    is_delete = F.col("op") == DELETE

    def upsert_only(c):
        return F.when(~is_delete, c)

    payload = F.struct(
        F.col(key).alias(key),
        upsert_only(F.col("name")).alias("name"),
        upsert_only(F.col("price")).alias("price"),
        upsert_only(utc_text(spark, F.col("updated_at"))).alias("updated_at"),
    )
    meta = F.struct(F.col("op").alias("change_type"), F.col("seq").alias("seq"))
    line = F.to_json(F.struct(meta.alias("source_metadata"), payload.alias("payload")))
    return events.select(*events.columns, line.alias("line"))


def reconcile(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """Key-by-key comparison: ``id, n_source, n_target, status``.

    One row per distinct key of either side, the NULL key included when present.
    ``status`` is the first that applies: ``duplicate`` (several target rows),
    ``missing`` (no target row), ``extra`` (no source row), ``different`` (a value
    differs; NULL equals NULL) or ``equal``. Both sides are grouped on the key and
    joined once, NULL-safely.
    """
    values = [c for c in target.columns if c != key]

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.count(F.lit(1)).alias(f"n_{prefix}"),
            F.first(F.struct(*values)).alias(f"{prefix}_row"),
        )

    s = side(source.select(key, *values), "source").alias("s")
    t = side(target, "target").alias("t")
    joined = s.join(t, s[key].eqNullSafe(t[key]), "full_outer")
    n_source = F.coalesce(F.col("s.n_source"), F.lit(0)).cast("long")
    n_target = F.coalesce(F.col("t.n_target"), F.lit(0)).cast("long")
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col(f"s.source_row.{c}").eqNullSafe(F.col(f"t.target_row.{c}"))
    status = (
        F.when(n_target > 1, F.lit("duplicate"))
        .when(n_target == 0, F.lit("missing"))
        .when(n_source == 0, F.lit("extra"))
        .when(differs, F.lit("different"))
        .otherwise(F.lit("equal"))
    )
    return joined.select(
        F.coalesce(F.col(f"s.{key}"), F.col(f"t.{key}")).alias(key),
        n_source.alias("n_source"),
        n_target.alias("n_target"),
        status.alias("status"),
    )


def corrections(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """``op, key, values...``: the changes that make ``target`` equal ``source``, one per key at most.

    Rows without a key are left alone. A key with several target rows is written anew.
    """
    wrong = reconcile(source, target, key).where(F.col(key).isNotNull() & (F.col("status") != "equal"))
    op = F.when(F.col("n_source") == 0, DELETE).when(F.col("n_target") == 0, INSERT).otherwise(UPDATE)
    return wrong.select(key, op.alias("op")).join(source, key, "left").select("op", *source.columns)


def changed_rows(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Keys whose rows differ between two states of a table: ``key, effect, values...`` as they are afterwards.

    ``effect`` is ``added``, ``removed`` or ``changed``. Rows are compared with their repeats; those
    without a key are left out. ``after`` has one row per changed key.
    """
    values = [c for c in after.columns if c != key]
    sides = before.withColumn("__side", F.lit(-1)).unionByName(after.withColumn("__side", F.lit(1)))
    rows = sides.where(F.col(key).isNotNull()).groupBy(key, *values).agg(F.sum("__side").alias("__more"), F.count_if(F.col("__side") == 1).alias("__new"), F.count_if(F.col("__side") == -1).alias("__old"))
    keys = rows.groupBy(key).agg(
        F.bool_or(F.col("__more") != 0).alias("__differs"), F.sum("__new").alias("__new"), F.sum("__old").alias("__old"), F.max(F.when(F.col("__new") > 0, F.struct(*values))).alias("__row")
    )
    effect = F.when(F.col("__old") == 0, "added").when(F.col("__new") == 0, "removed").otherwise("changed")
    return keys.where("__differs").select(key, effect.alias("effect"), "__row.*")


def explained(differences: DataFrame, winners: DataFrame, rejected: DataFrame, key: str = "id") -> DataFrame:
    """Each difference of :func:`reconcile` with its ``cause`` and ``reject_reason``.

    ``winners`` has each key's last valid change, ``rejected`` its last rejected one that has a ``seq``.
    """
    known = winners.select(key, F.col("seq").alias("__seq"), F.lit(True).alias("__valid"))
    refused = rejected.select(key, F.col("seq").alias("__refused"), F.col("reject_reason").alias("__reason"))
    newer = F.col("__refused").isNotNull() & (F.col("__seq").isNull() | (F.col("__refused") > F.col("__seq")))
    cause = F.when(newer, "rejected").when(F.col("__valid").isNull(), "untouched").otherwise("unexplained")
    joined = differences.join(known, key, "left").join(refused, key, "left")
    return joined.select(key, "status", cause.alias("cause"), F.when(newer, F.col("__reason")).alias("reject_reason"))


def capture_latency(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Per listed file: ``file_path, n_lines, min_lag_s, max_lag_s``.

    The lag of a line is the file's modification time minus the line's top-level
    ``source_timestamp`` (ISO-8601 with ``Z`` or an offset), in seconds. Lines whose
    timestamp is missing or unreadable are not counted; files with none give no row.
    """
    parsed = J.last_name_wins(lines).select("file_path", J.parse_object(F.col("line")).alias("__v"))
    field = parsed.select("file_path", J.get(F.col("__v"), "$.source_timestamp").alias("__x"))
    text = field.select("file_path", J.as_string(F.col("__x"), J.json_type(F.col("__x"))).alias("__s"))
    stamped = evaluate_once(
        text.select("file_path", C.iso_to_instant(F.col("__s"), C.ISO_INSTANT_WITH_ZONE).alias("source_ts"))
    ).filter(F.col("source_ts").isNotNull())
    listed = objects.select(F.col("path").alias("file_path"), "modification_time")
    lag = (F.unix_micros("modification_time") - F.unix_micros("source_ts")) / F.lit(1_000_000.0)
    return (
        stamped.join(listed, on="file_path", how="inner")
        .select("file_path", lag.alias("lag_s"))
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("lag_s").alias("min_lag_s"),
            F.max("lag_s").alias("max_lag_s"),
        )
    )


def late_changes(changes: DataFrame, file_order: DataFrame, key: str = "id") -> DataFrame:
    """Changes staged after a newer change to the same key landed in an earlier file.

    ``file_order`` ranks files (``file_path, file_rank``). Changes are first reduced
    to the largest ``seq`` per key and file, so the window that carries the running
    maximum over earlier files holds one row per file a key appears in, never one
    row per change, however hot the key is.
    Columns: ``file_path, line_no, id, seq, newer_seq``.
    """
    ranked = changes.filter(F.col("seq").isNotNull()).join(file_order, on="file_path", how="inner")
    per_file = ranked.groupBy(key, "file_rank").agg(F.max("seq").alias("file_max"))
    earlier = Window.partitionBy(key).orderBy("file_rank").rowsBetween(Window.unboundedPreceding, -1)
    horizon = per_file.select(key, "file_rank", F.max("file_max").over(earlier).alias("newer_seq"))
    return (
        ranked.join(horizon, on=[key, "file_rank"], how="inner")
        .filter(F.col("seq") < F.col("newer_seq"))
        .select("file_path", "line_no", key, "seq", "newer_seq")
    )


def approx_keys_per_day(changes: DataFrame, folder: str, rsd: float = 0.01, key: str = "id") -> DataFrame:
    """``day, approx_keys``: HyperLogLog++ estimate of distinct keys per staging day.

    The sketch is built map-side, so the shuffle carries one small sketch per task
    and day instead of the keys. ``rsd`` is the relative standard deviation.
    """
    day = P.staging_day(F.col("file_path"), folder)
    return (
        changes.select(day.alias("day"), key)
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct(key, rsd).cast("double").alias("approx_keys"))
    )


def hot_keys(changes: DataFrame, k: int = 10, key: str = "id") -> DataFrame:
    """The ``k`` keys with the most valid changes: ``rank, id, n_changes, share``.

    A skew report: a key holding a large share of the log is the one that needs
    salting or a narrow partition. Counting is map-side combined; the top-k keeps
    ``k`` rows per task before one final merge. Ties go to the smaller key. The
    total behind ``share`` is one number, counted first.
    """
    total = changes.count()
    counts = changes.groupBy(key).agg(F.count(F.lit(1)).alias("n_changes"))
    order = [F.col("n_changes").desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    share = F.col("n_changes") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return top.select(rank.alias("rank"), key, "n_changes", share.alias("share"))


def status_counts(report: DataFrame) -> DataFrame:
    """Keys per reconciliation status: ``status, n_keys``."""
    return report.groupBy("status").agg(F.count(F.lit(1)).alias("n_keys"))
