"""Apply typed changes to a target table, copy-on-write.

The winning change of a key is its valid change with the largest ``seq``; a NULL
``seq`` is oldest, and equal ``seq`` falls back to the larger ``file_path``, then the
larger ``line_no``. Picking it is one aggregation with ``max`` over a struct that
starts with those three fields. Spark combines it map-side before the shuffle, so
a hot key that holds a large share of the changes reaches the shuffle as at most
one row per map task.

Two apply modes:

- :func:`apply_changes` keeps one row per touched key, the newest change winning.
- :func:`apply_literal` is the plain formula ``(T ANTI JOIN K) UNION ALL U``: delete
  every touched key, then append every upsert, with no ordering or de-duplication,
  and key 0 ignored as missing. It gives the same rows when each key changes at
  most once per batch and no key is 0.

Joins against the target use the key only: Spark broadcasts the key side when it
is small (adaptive execution checks its real size at run time) and otherwise
shuffles both sides on the key. NULL keys never match, so NULL-key target rows
are always kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import DELETE

ORDER_FIELDS = ("seq", "file_path", "line_no")


def latest_per_key(changes: DataFrame, key: str = "id") -> DataFrame:
    """One row per key: its winning change, with all of the change's columns."""
    rest = [c for c in changes.columns if c != key and c not in ORDER_FIELDS]
    winner = F.max(F.struct(*ORDER_FIELDS, *rest)).alias("__w")
    return changes.groupBy(key).agg(winner).select(key, "__w.*")


def touched_keys(changes: DataFrame, key: str = "id") -> DataFrame:
    """The distinct keys that a batch's changes touch, of every change type."""
    return changes.select(key).distinct()


def anti_join_keys(target: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Target rows whose key is NULL or not among ``keys``; duplicates stay duplicated."""
    return target.join(keys.select(key), on=key, how="left_anti").select(*target.columns)


def delete_by_keys(target: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Remove every row of each listed key; listed keys absent from the target change nothing.

    Keys are compared as typed values in a join, never spliced into filter text.
    """
    return anti_join_keys(target, keys.select(key).distinct(), key)


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Bag union by column name: nothing removed or de-duplicated."""
    cols = target.columns
    return target.unionByName(rows.select(*cols))


def upserts(changes: DataFrame, columns: list[str]) -> DataFrame:
    """INSERT and UPDATE changes projected onto the target columns, one row per change."""
    return changes.filter(F.col("op") != DELETE).select(*columns)


def apply_changes(target: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Target after a batch, one row per touched key: upserts replace, deletes remove.

    Untouched rows (NULL keys and duplicates included) are unchanged. For each touched
    key whose winning change is an upsert there is exactly one row, holding that
    change's values; a winning DELETE leaves no row. Order, batching and repeats of
    the input do not change the result.
    """
    winners = latest_per_key(changes, key)
    survivors = target.join(_decided_keys(winners, key), on=key, how="left_anti").select(*target.columns)
    return survivors.unionByName(upserts(winners, target.columns))


def _decided_keys(winners: DataFrame, key: str) -> DataFrame:
    """The keys of ``winners``, read through their winning change type.

    Taking the keys from the same aggregate as the upserts (rather than a plain
    DISTINCT, to which Catalyst would otherwise reduce it) keeps both branches'
    shuffles identical, so Spark runs the shuffle of the parsed changes once and
    reuses it: every change line is read and parsed once per apply.
    """
    return winners.filter(F.col("op").isNotNull()).select(key)


def apply_literal(target: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Target after a batch by the plain formula: remove touched keys, append every upsert.

    Changes with key 0 are ignored, as a job that tests the key for truth does. Two
    upserts of one key give two rows, and an upsert followed by a DELETE keeps the upsert.
    """
    kept = changes.filter(F.col(key) != 0)
    survivors = anti_join_keys(target, touched_keys(kept, key), key)
    return survivors.unionByName(upserts(kept, target.columns))


def batch_counts(changes: DataFrame, batch: str = "file_path", key: str = "id") -> DataFrame:
    """Per batch: ``n_queued`` (every valid change), ``n_upserts`` and ``n_keys`` (distinct keys)."""
    return changes.groupBy(batch).agg(
        F.count(F.lit(1)).alias("n_queued"),
        F.count_if(F.col("op") != DELETE).alias("n_upserts"),
        F.count_distinct(key).alias("n_keys"),
    )


def batch_commits(classified: DataFrame, batch: str = "file_path") -> DataFrame:
    """Per batch of classified lines: ``commits`` is true when it holds at least one valid change."""
    return classified.groupBy(batch).agg(F.bool_or(F.col("reject_reason").isNull()).alias("commits"))
