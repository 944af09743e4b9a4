"""Remove passages that an earlier document already has, down to a given number of words.

Anchors are hashed windows at word positions chosen by a difference cover: a set of
residues in which every difference modulo the period occurs. Wherever two documents share a
passage, some position inside it is therefore an anchor in both, though only a fifth of
all positions are hashed. Around anchors found in several documents, the full windows are
compared, which extends each match to its exact ends.

Documents without a shared anchor are finished when the anchors are known; only the others
take part in the comparison of windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, read_table, staged
from tidemark.llm.texts import Texts, blocks, owners, window_hashes

PASSAGE_WORDS = 50

# A perfect difference cover: each difference modulo the period occurs, every one but 0 exactly once.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)


def _marked(places: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in one of the runs of ``size`` that start at ``places``."""
    edges = np.zeros(length + size + 1, np.int64)
    np.add.at(edges, places, 1)
    np.subtract.at(edges, places + size, 1)
    return np.cumsum(edges)[:length] > 0


def anchors(rows: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """``anchor, id, at`` (a word number) of each window at a position in the cover, from ``rows (id, text)``."""
    kind = rows.schema["id"].dataType.simpleString()
    size = passage - PERIOD + 1
    chosen = np.isin(np.arange(PERIOD), COVER)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            starts, ends, words = texts.spans()
            at, hashes = window_hashes(texts.hashes(starts, ends), words, size)
            doc = owners(words)[at]
            place = at - words[doc]
            keep = chosen[place % PERIOD]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[keep].view(np.int64)), batch.column(0).take(pa.array(doc[keep])), pa.array(place[keep].astype(np.int32))], ["anchor", "id", "at"])

    return rows.mapInArrow(step, f"anchor bigint, id {kind}, at int")


def shared_places(found: DataFrame, key: str) -> DataFrame:
    """``id, places``: per document the places whose ``key`` also occurs in another document."""
    several = found.groupBy(key).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select(key)
    return found.join(several, key).groupBy("id").agg(F.collect_list("at").alias("places"))


def _words_kept(texts: Texts, places: list[np.ndarray | None], passage: int) -> Iterator[tuple[int, int, bytes]]:
    """For each text: number of words, number removed, and the kept words joined by single spaces."""
    starts, ends, words = texts.spans()
    data = texts.data.tobytes()
    for i, runs in enumerate(places):
        first, last = words[i], words[i + 1]
        if runs is None or not len(runs):
            yield last - first, 0, b" ".join(data[texts.offsets[i] : texts.offsets[i + 1]].split())
            continue
        keep = np.flatnonzero(~_marked(runs, passage, last - first)) + first
        yield last - first, last - first - len(keep), b" ".join(data[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist(), strict=True))


def _lists(column: pa.Array) -> list[np.ndarray | None]:
    return [None if v is None else np.asarray(v, np.int64) for v in column.to_pylist()]


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", passage: int = PASSAGE_WORDS, digest: bool = False) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every document.

    A word goes if it lies in a run of ``passage`` words that also starts in a document
    with a smaller id. ``kept`` is what is left, joined by single spaces, or with ``digest`` its
    SHA-256 in hex. Null texts have no words. Rows that share an id do not count as earlier
    than each other, and are taken for copies of one document; rows without an id are returned whole.
    """
    if passage < PERIOD + 1:
        raise ValueError(f"passages need more than {PERIOD} words")
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    places = staged(shared_places(anchors(rows.where("id is not null"), passage), "anchor"), "shared-anchors")
    finish = (lambda b: hashlib.sha256(b).hexdigest()) if digest else (lambda b: b.decode())

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish texts without shared anchors; pass the others on."""
        for batch, texts in blocks(batches, "text"):
            alone = batch.column(2).is_null().to_numpy(zero_copy_only=False)
            done = [(int(n), finish(kept)) if free else (int(n), None) for free, (n, _, kept) in zip(alone, _words_kept(texts, [None] * len(texts), passage), strict=True)]
            waiting = batch.column(1).take(pa.array(np.arange(len(texts)), mask=alone))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in done], pa.int64()), pa.array([k for _, k in done], pa.string()), waiting, batch.column(2)],
                ["id", "n_words", "kept", "text", "places"],
            )

    # Building the hash table from the places leaves the texts unsorted.
    settled = staged(rows.join(places.hint("shuffle_hash"), "id", "left").mapInArrow(settle, f"id {kind}, n_words bigint, kept string, text string, places array<int>"), "settled-texts")
    open_texts = settled.where("places is not null").select("id", "text", "places")
    reach = passage - (passage - PERIOD + 1) + 1

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every full window that holds a shared anchor."""
        for batch, texts in blocks(batches, "text", 1 << 20):
            starts, ends, words = texts.spans()
            at, hashes = window_hashes(texts.hashes(starts, ends), words, passage)
            doc = owners(words)[at]
            near = np.zeros(len(starts) + 1, bool)
            for i, runs in enumerate(_lists(batch.column(2))):
                # An anchor at p lies in the windows that start from p - reach + 1 to p.
                near[words[i] : words[i + 1]] = _marked(np.maximum(runs - reach + 1, 0), reach, words[i + 1] - words[i])
            keep = near[at]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[keep].view(np.int64)), batch.column(0).take(pa.array(doc[keep])), pa.array((at - words[doc])[keep].astype(np.int32))], ["window", "id", "at"])

    found = staged(open_texts.mapInArrow(windows, f"window bigint, id {kind}, at int"), "windows")
    first = found.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("window", "first")
    repeated = found.join(first, "window").where("first < id").groupBy("id").agg(F.collect_set("at").alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            results = list(_words_kept(texts, _lists(batch.column(2)), passage))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in results], pa.int64()), pa.array([r[1] for r in results], pa.int64()), pa.array([finish(r[2]) for r in results], pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    cleaned = open_texts.select("id", "text").join(repeated.hint("shuffle_hash"), "id", "left").mapInArrow(cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")
    untouched = settled.where("places is null").select(F.col("id").alias("doc_id"), "n_words", F.lit(0).cast("bigint").alias("n_removed"), "kept")
    return untouched.union(cleaned)


def cut_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", passage: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` without passages of earlier documents, and without documents of which nothing is left.

    Texts that lose nothing keep their white space; the others are joined by single spaces.
    """
    changed, new_id = free_name(docs.columns, "kept_text"), free_name(docs.columns, "changed_id")
    cut = remove_repeated_passages(docs, doc_id, text, passage).where("n_removed > 0")
    cut = staged(cut.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias(new_id), F.col("kept").alias(changed)), "cut-texts")
    joined = docs.join(cut, F.col(f"`{doc_id}`") == F.col(new_id), "left").where(F.coalesce(F.col(changed) != "", F.lit(True)))
    return joined.select(*(F.coalesce(F.col(changed), F.col(f"`{c}`")).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document: ``doc_id, n_words, n_removed, kept_sha256``."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"), digest=True).withColumnRenamed("kept", "kept_sha256")
