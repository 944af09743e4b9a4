"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

This is a similarity join with thresholds. Vectors are sorted by the weight of their dimensions, and a
block's index holds only the leading ones: the rest is left out as far as its norms cannot lift a pair
to the threshold by themselves. Partial scores from the index are dropped once the norms of the rest
cannot close the gap; what is left is scored in full. The search starts with high thresholds and is
repeated with lower ones for those windows alone that are not full yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, staged

ANCHORS_PER_PASS = 1 << 16
CHUNK = 1 << 11
KEPT_PAIRS = 1 << 21

POSITIVES, NEGATIVES = 5, 3
LOWEST, HIGHEST = -(1 << 62), 1 << 62
FOUND = "anchor_id long, slot int, vec_id long, score long"


@dataclass
class Anchors:
    """A block of anchors, sorted by id, with their dimensions in ``order`` of weight."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    order: np.ndarray

    @classmethod
    def collect(cls, rows: DataFrame) -> Anchors:
        """One anchor per id: of several rows with an id, the smallest label and vector count."""
        once = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.*").orderBy("vec_id").toArrow()
        vectors = matrix(once["vector"].combine_chunks())
        order = np.argsort(-np.square(vectors.astype(float)).sum(0), kind="stable")
        return cls(once["vec_id"].to_numpy(), once["label"].to_numpy(), vectors[:, order], order)


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of a matrix. Short ones count as filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    if width is None:
        width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = place < width
    out[np.repeat(np.arange(len(sizes)), sizes)[inside], place[inside]] = values[inside]
    return out


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors.astype(float)).sum(1))


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type in which every partial sum of the inner products is exact."""
    largest = norms(a).max(initial=0) * norms(b).max(initial=0)
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64


def reaching(rows: np.ndarray, anchors: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a row and an anchor whose inner product may be ``low`` (by anchor) or more, with that product.

    All such pairs are returned, and a few others.
    """
    kind = exact_type(rows, anchors)
    rest = np.sqrt(np.cumsum(np.square(anchors.astype(float))[:, ::-1], 1)[:, ::-1].max(0, initial=0))
    rest *= np.sqrt(np.cumsum(np.square(rows.astype(float))[:, ::-1], 1)[:, ::-1].max(0, initial=0))
    indexed = int((rest >= max(low.min(initial=HIGHEST), 1)).sum()) if low.min(initial=HIGHEST) > 0 else rows.shape[1]
    scores = rows[:, :indexed].astype(kind) @ anchors[:, :indexed].astype(kind).T
    if indexed < rows.shape[1]:
        room = np.outer(norms(rows[:, indexed:]), norms(anchors[:, indexed:]))
        alive = np.flatnonzero((scores + room >= low - 1).any(1))
        scores[alive] += rows[alive, indexed:].astype(kind) @ anchors[:, indexed:].astype(kind).T
        row, anchor = np.nonzero(scores[alive] >= low)
        row = alive[row]
    else:
        row, anchor = np.nonzero(scores >= low)
    return row, anchor, scores[row, anchor].astype(np.int64)


def first(found: np.ndarray, take: int) -> np.ndarray:
    """The first ``take`` pairs of each window: the highest scores, then the smallest ids. Rows: window, score, id."""
    window, score, vec_id = found
    found = found[:, np.lexsort((vec_id, -score, window))]
    start = np.ones(found.shape[1], bool)
    start[1:] = found[0, 1:] != found[0, :-1]
    place = np.arange(len(start))
    return found[:, place - np.maximum.accumulate(np.where(start, place, 0)) < take]


def search(rows: DataFrame, anchors: Anchors, low: np.ndarray, high: np.ndarray, same_label: bool, take: int) -> DataFrame:
    """``anchor_id, slot, vec_id, score, rank, full``: the first rows whose score lies in each window.

    Anchors have a window per slot, from ``low[slot]`` to ``high[slot]``. Each task keeps its own
    first rows of a window, so only those are compared between tasks.
    """
    least = low.min(0, initial=HIGHEST)
    wanted = np.flatnonzero((low <= high).any(0))
    slots = len(low)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((3, 0), np.int64)]
        for batch in batches:
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            vectors = matrix(batch.column(2), len(anchors.order))[:, anchors.order]
            for at in range(0, len(ids), CHUNK):
                for part in range(0, len(wanted), CHUNK):
                    some = wanted[part : part + CHUNK]
                    row, anchor, score = reaching(vectors[at : at + CHUNK], anchors.vectors[some], least[some])
                    row, anchor = row + at, some[anchor]
                    kept = (labels[row] == anchors.labels[anchor]) == same_label
                    kept &= ids[row] != anchors.ids[anchor]
                    row, anchor, score = row[kept], anchor[kept], score[kept]
                    for slot in range(slots):
                        inside = (score >= low[slot, anchor]) & (score <= high[slot, anchor])
                        pairs = np.stack([anchor[inside] * slots + slot, score[inside], ids[row[inside]]])
                        best.append(first(pairs, take))
                    if sum(b.shape[1] for b in best) > KEPT_PAIRS:
                        best = [first(np.concatenate(best, 1), take)]
        window, score, vec_id = first(np.concatenate(best, 1), take)
        columns = [anchors.ids[window // slots], (window % slots).astype(np.int32), vec_id, score]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "vec_id", "score"])

    each = Window.partitionBy("anchor_id", "slot")
    ranked = rows.select("vec_id", "label", "vector").mapInArrow(step, FOUND).select(
        "*", F.row_number().over(each.orderBy(F.desc("score"), "vec_id")).alias("rank"), (F.count("*").over(each) >= take).alias("full")
    )
    return staged(ranked.where(F.col("rank") <= take), "negatives-found")


def fill(rows: DataFrame, anchors: Anchors, lows: list[np.ndarray], high: np.ndarray, same_label: bool, take: int) -> DataFrame:
    """:func:`search` with one threshold after the other, each only for windows that the one before left open."""
    waiting = lows[-1] <= high
    parts = []
    for low in lows:
        last = low is lows[-1]
        found = search(rows, anchors, np.where(waiting, low, HIGHEST), np.where(waiting, high, LOWEST), same_label, take)
        parts.append(found if last else found.where("full"))
        if not last:
            full = found.where("full and rank = 1").select("anchor_id", "slot").toPandas()
            waiting[full["slot"], np.searchsorted(anchors.ids, full["anchor_id"])] = False
            if not waiting.any():
                break
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def usable(vectors: DataFrame, vec_id: str, label: str, vector: str) -> DataFrame:
    """``vec_id, label, vector`` of all complete rows, with components as whole 256ths, rounded down."""
    finite = F.forall(F.col(f"`{vector}`"), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * 256))
    chosen = vectors.where(F.col(f"`{vec_id}`").isNotNull() & F.col(f"`{label}`").isNotNull() & finite)
    return chosen.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{label}`").cast("long").alias("label"), whole.alias("vector"))


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor and positive.

    ``rows`` and ``anchors`` have ``vec_id, label, vector`` as :func:`usable` gives them. An anchor's
    positives are the five rows of its label that score highest; the negatives of each are the three
    highest-scoring rows of other labels with 50 to 95 % of the positive's score. Equal scores are taken
    by id. Fewer are returned where there are no more. A row is never its own partner, and rows that
    repeat another's id are compared like any other. Anchors are taken in passes of a bounded number.
    Scores must fit in 62 bits.
    """
    passes = -(-anchors.count() // ANCHORS_PER_PASS)
    parts = []
    for number in range(passes):
        block = Anchors.collect(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number))
        size = norms(block.vectors)
        lows = [np.floor(share * size * size).astype(np.int64)[None] for share in (0.25, 0.1)]
        lowest = np.full((1, len(size)), LOWEST)
        positives = fill(rows, block, [*lows, lowest], np.full_like(lowest, HIGHEST), True, POSITIVES)
        known = positives.select("anchor_id", "rank", "score").toPandas()
        score = np.full((POSITIVES, len(size)), -1, np.int64)
        score[known["rank"] - 1, np.searchsorted(block.ids, known["anchor_id"])] = known["score"]
        high = np.where(score < 0, LOWEST, score - (score + 19) // 20)
        negatives = fill(rows, block, [score - score // 5, score - score // 2], high, False, NEGATIVES)
        of = positives.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        found = negatives.select("anchor_id", "slot", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        parts.append(found.join(of, ["anchor_id", "slot"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
    if not parts:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth row of ``embeddings``; every seventh row counts under the next label."""
    rows = usable(read_table(spark, tables_dir, "embeddings"), "vec_id", "label", "embedding")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = staged(rows.withColumn("label", moved), "negatives-vectors")
    return mine_hard_negatives(rows, rows.where("vec_id % 50 = 0"))
