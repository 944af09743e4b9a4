"""Find training documents that hold benchmark items, edited copies included.

Rare word triples of the items are the seeds. Where a document has one, the words around
it are aligned with the item by the Smith-Waterman method, and the alignment's score tells
how much of the item is there. How rare a triple is follows from how often its words occur
in all documents, so common phrases start few alignments. Every stretch of an item keeps its
rarest triple whatever its count, so an item that has leaked into many documents is found
in all of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, text_docs
from tidemark.llm.texts import NON_LETTERS, Texts, blocks, lowered, owners, window_hashes

SEED_WORDS = 3
STRETCH = 6
RARE_BITS = 25.0
PIECE_WORDS = 60
ITEM_BLOCK_CHARS = 20_000_000
MISMATCH = GAP = 0.5


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of letters and digits, and the offsets between texts."""
    starts, ends, words = texts.spans(NON_LETTERS)
    return texts.hashes(starts, ends), words


def _lookup(table: np.ndarray, near: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ``values`` that are in the ascending ``table``, and where in the table they are."""
    likely = np.flatnonzero(near[(values >> np.uint64(48)).astype(np.int64)])
    at = np.searchsorted(table, values[likely])
    at[at == len(table)] = 0
    same = table[at] == values[likely]
    return likely[same], at[same]


def _near(table: np.ndarray) -> np.ndarray:
    """For the upper 16 bits of a hash, whether any value of ``table`` has them."""
    near = np.zeros(1 << 16, bool)
    near[(table >> np.uint64(48)).astype(np.int64)] = True
    return near


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two runs of words as a share of the item: 1 for a full copy, less by half a word for each word changed, added or left out."""
    steps = GAP * np.arange(len(passage) + 1)
    above, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        row = np.zeros(len(passage) + 1)
        row[1:] = np.maximum(above[:-1] + np.where(passage == word, 1.0, -MISMATCH), above[1:] - GAP)
        # A gap in the item carries a score on to the right, less the gap's cost for each word.
        above = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + steps) - steps, 0)
        best = max(best, above.max())
    return best / len(item)


@dataclass(frozen=True)
class ItemIndex:
    """Pieces of the items as word hashes, the items that hold each, and the seeds: hash, piece and place in it."""

    pieces: list[np.ndarray]
    items: list[list]
    seeds: np.ndarray
    seed_piece: np.ndarray
    seed_place: np.ndarray

    def matches(self, texts: Texts, least: float) -> Iterator[tuple[int, int, float]]:
        """Text, piece and score of every piece that a text holds with a score of ``least`` or more."""
        words, offsets = _words(texts)
        starts, grams = window_hashes(words, offsets, SEED_WORDS)
        if not len(self.seeds) or not len(grams):
            return
        table, first = np.unique(self.seeds, return_index=True)
        hit, at = _lookup(table, _near(table), grams)
        doc = owners(offsets)
        until = np.append(first[1:], len(self.seeds))
        found: dict[tuple[int, int], list[int]] = defaultdict(list)
        for place, entry in zip(starts[hit].tolist(), at.tolist(), strict=True):
            for seed in range(first[entry], until[entry]):
                found[int(doc[place]), int(self.seed_piece[seed])].append(place - int(self.seed_place[seed]))
        for (text, piece), begins in found.items():
            item, best, covered = self.pieces[piece], 0.0, -np.inf  # a begin is negative where the first text lacks the start of the item
            slack = len(item) // 2 + 1
            for begin in sorted(begins):
                if begin <= covered:
                    continue  # the last alignment looked here too
                covered = begin + slack // 2
                left, right = max(begin - slack, offsets[text]), min(begin + len(item) + 2 * slack, offsets[text + 1])
                best = max(best, align(item, words[left:right]))
            if best >= least:
                yield text, piece, best


def word_chances(docs: DataFrame, vocabulary: np.ndarray, text: str = "text") -> np.ndarray:
    """Share of each word of ``vocabulary`` (ascending hashes) among all words of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n, near = np.zeros(len(vocabulary) + 1, np.int64), 0, _near(vocabulary)
        for _, texts in blocks(lowered(batches, text), text):
            words, _ = _words(texts)
            total[:-1] += np.bincount(_lookup(vocabulary, near, words)[1], minlength=len(vocabulary))
            total[-1] += len(words)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["word", "n"])

    counts = np.zeros(len(vocabulary) + 1)
    for word, n in text_docs(docs, text).mapInArrow(count, "word int, n bigint").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return (counts[:-1] + 1) / (counts[-1] + 1)


def index_items(rows: list[tuple], docs: DataFrame, text: str = "text") -> ItemIndex:
    """Cut the items ``(id, text)`` into pieces and choose their seeds. Items of under three words hold no evidence and are left out."""
    texts = Texts(next(lowered([pa.RecordBatch.from_arrays([pa.array([r[1] for r in rows], pa.string())], ["text"])], "text")).column(0))
    words, offsets = _words(texts)
    holders: dict[bytes, list] = {}
    for i, (item, _) in enumerate(rows):
        own = words[offsets[i] : offsets[i + 1]]
        for piece in np.array_split(own, max(1, -(-len(own) // PIECE_WORDS))):
            if len(piece) >= SEED_WORDS:
                items = holders.setdefault(piece.tobytes(), [])
                if item not in items:
                    items.append(item)
    pieces = [np.frombuffer(b, np.uint64) for b in holders]
    vocabulary = np.unique(np.concatenate(pieces)) if pieces else np.zeros(0, np.uint64)
    bits = -np.log2(word_chances(docs, vocabulary, text)) if pieces else np.zeros(0)
    seeds = []
    for number, piece in enumerate(pieces):
        places, grams = window_hashes(piece, np.array([0, len(piece)]), SEED_WORDS)
        rare = np.convolve(bits[np.searchsorted(vocabulary, piece)], np.ones(SEED_WORDS), "valid")
        chosen = rare >= RARE_BITS
        for start in range(0, len(rare), STRETCH):
            chosen[start + int(rare[start : start + STRETCH].argmax())] = True
        seeds += [(int(grams[i]), number, int(places[i])) for i in np.flatnonzero(chosen)]
    seeds.sort()
    return ItemIndex(pieces, list(holders.values()), np.array([s[0] for s in seeds], np.uint64), np.array([s[1] for s in seeds], int), np.array([s[2] for s in seeds], int))


def item_blocks(benchmark: DataFrame, docs: DataFrame, item_id: str = "item_id", item_text: str = "text", text: str = "text") -> Iterator[ItemIndex]:
    """Indexes over all items, each over a block of bounded size that fits every task's memory; usually there is one."""
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("item_text")).where("item_text is not null")
    chars = items.agg(F.sum(F.length("item_text"))).first()[0] or 0
    count = 1 + chars // ITEM_BLOCK_CHARS
    for block in range(count):
        yield index_items([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_text"), F.lit(count)) == block).collect()], docs, text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """``doc_id, item_id, score`` of every document that holds at least ``least`` of a benchmark item, by alignment.

    Of an item longer than 60 words, holding one of its pieces is enough. Null texts and
    items match nothing; repeated documents are reported once per row.
    """
    kind, item_kind = docs.schema[doc_id].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    found = None
    for index in item_blocks(benchmark, docs, text=text):

        def step(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for rows, texts in blocks(lowered(batches, text), text):
                best: dict[tuple, float] = {}
                for number, piece, score in index.matches(texts, least):
                    for item in index.items[piece]:
                        best[number, item] = max(score, best.get((number, item), 0.0))
                items = pa.array([k[1] for k in best], None if best else pa.null())
                yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array([k[0] for k in best], pa.int64())), items.cast(benchmark_type), pa.array(list(best.values()), pa.float64())], ["doc_id", "item_id", "score"])

        benchmark_type = _arrow_type(benchmark, "item_id")
        part = text_docs(docs, doc_id, text).mapInArrow(step, f"doc_id {kind}, item_id {item_kind}, score double")
        found = part if found is None else found.union(part)
    return found


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return df.select(column).limit(0).toArrow().schema.field(0).type


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, with all their columns."""
    at = docs.columns.index(text)
    kept = docs
    for index in item_blocks(benchmark, docs, text=text):

        def step(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                only = pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column(at)], ["row", "text"])
                clean = np.ones(batch.num_rows, bool)
                for rows, texts in blocks(lowered([only], "text"), "text"):
                    clean[[rows.column(0)[number].as_py() for number, _, _ in index.matches(texts, least)]] = False
                yield batch.filter(pa.array(clean))

        kept = kept.mapInArrow(step, docs.schema)
    return kept


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the score."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
