"""Apply batches that may arrive late, repeated or out of order.

The stored target keeps, per key, the change that produced its row: ``seq``,
``change_file`` and ``change_line`` (the winning order of
:func:`tidemark.operators.merge.latest_per_key`) and ``deleted``, a tombstone flag
for keys whose newest change is a DELETE. Rows that predate every change (the
initial table) have ``change_file`` NULL and lose to any change.

A batch only replaces a key's stored row when its own winning change beats the
stored one, so a late UPDATE cannot revive a newer DELETE. The merge is a max under
a total order, so applying batches in any order, in any grouping, or twice, gives
the same state. Readers see :func:`visible` rows only.

Per batch, only the touched keys are compared: the key set is small next to the
target, so it is broadcast (or shuffled, past the broadcast threshold) and the
untouched rows pass through without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.merge import latest_per_key
from tidemark.schemas import DELETE

STATE_COLUMNS = ("seq", "deleted", "change_file", "change_line")


def state_schema(target_schema: T.StructType) -> T.StructType:
    """Schema of stored state: the target's columns plus the bookkeeping columns."""
    return T.StructType(
        list(target_schema.fields)
        + [
            T.StructField("seq", T.LongType()),
            T.StructField("deleted", T.BooleanType()),
            T.StructField("change_file", T.StringType()),
            T.StructField("change_line", T.LongType()),
        ]
    )


def initial_state(target: DataFrame) -> DataFrame:
    """A plain target as stored state: every row older than every change, none deleted."""
    return target.select(
        *target.columns,
        F.lit(None).cast(T.LongType()).alias("seq"),
        F.lit(False).alias("deleted"),
        F.lit(None).cast(T.StringType()).alias("change_file"),
        F.lit(None).cast(T.LongType()).alias("change_line"),
    )


def _as_state(winners: DataFrame, columns: list[str]) -> DataFrame:
    """Winning changes as stored rows; a DELETE keeps its key and NULL values."""
    return winners.select(
        *columns,
        "seq",
        (F.col("op") == DELETE).alias("deleted"),
        F.col("file_path").alias("change_file"),
        F.col("line_no").alias("change_line"),
    )


def apply_with_state(state: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """State after one batch: a key changes only when the batch's winner beats its stored change."""
    columns = [c for c in state.columns if c not in STATE_COLUMNS]
    incoming = _as_state(latest_per_key(changes, key), columns)
    # Keys read through a winner field, not a bare DISTINCT, so that every use of the
    # batch shares one shuffle of the parsed changes (see merge._decided_keys).
    touched = incoming.filter(F.col("change_file").isNotNull()).select(key)
    untouched = state.join(touched, on=key, how="left_anti")
    stored_changes = state.join(touched, on=key, how="left_semi").filter(
        F.col("change_file").isNotNull()
    )
    contenders = stored_changes.unionByName(incoming)
    rest = [c for c in contenders.columns if c not in (key, "seq", "change_file", "change_line")]
    best = F.max(F.struct("seq", "change_file", "change_line", *rest)).alias("__w")
    merged = contenders.groupBy(key).agg(best).select(key, "__w.*")
    return untouched.unionByName(merged.select(*state.columns))


def visible(state: DataFrame) -> DataFrame:
    """The rows readers see: tombstones hidden, bookkeeping columns dropped."""
    return state.filter(~F.col("deleted")).select(
        *[c for c in state.columns if c not in STATE_COLUMNS]
    )


def older_than(seq_below: int) -> Column:
    """Tombstones whose change is older than ``seq_below`` (a NULL seq is oldest)."""
    seq = F.col("seq")
    return F.col("deleted") & (seq.isNull() | (seq < F.lit(seq_below)))


def compact_tombstones(state: DataFrame, seq_below: int) -> DataFrame:
    """State without tombstones older than ``seq_below``; visible rows are unchanged.

    A change older than the cut-off that arrives afterwards can revive a key whose
    tombstone was dropped, so pick a cut-off older than any change still in flight.
    """
    return state.filter(~older_than(seq_below))
