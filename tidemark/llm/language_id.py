"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit of the code, a binary classifier over
character n-grams tells the languages with a 1 there from those with a 0. A text goes to
the codeword with the smallest loss over all bits, where reliable bits weigh more. It is
ambiguous if the second codeword comes close.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import in_fold, read_table, staged, text_docs
from tidemark.llm.texts import NON_LETTERS, Texts, blocks, lowered

BUCKET_BITS = 15
BLOCK_BYTES = 1 << 20
MOST_EVIDENCE = 15

# Limit on one n-gram's log odds, so that a few rare letters do not outvote the rest of a text.
MOST_PER_NGRAM = 1.0
UNKNOWN = "und"

# Letters and other characters beyond ASCII stand for themselves; all else, digits too, is a gap between words.
_LETTERS = np.where(NON_LETTERS, 0x20, np.arange(256)).astype(np.uint32)
_LETTERS[list(range(0x30, 0x3A))] = 0x20


def ngram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of the three bytes at each position, and which positions hold a whole n-gram of one text."""
    data = _LETTERS[texts.data]
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    whole = grams != 0x202020
    ends = texts.offsets[1:]
    for back in (1, 2):
        at = ends - back
        whole[at[(at >= 0) & (at < len(whole))]] = False
    return ((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), whole


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language: all distinct splits for up to five, else random ones far apart."""
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 5:
        splits = [[1 if (b >> i) & 1 else -1 for i in range(languages)] for b in range(1, 2 ** (languages - 1))]
        return np.array(splits, float).T
    bits, rng, best, apart = int(np.ceil(10 * np.log2(languages))), np.random.default_rng(0), None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (languages, bits))
        code = code[:, np.abs(code.sum(0)) < languages]
        nearest = ((code.shape[1] - code @ code.T) / 2 + np.eye(languages) * bits).min()
        if nearest > apart:
            best, apart = code, nearest
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their codewords, and per bit the weight of each n-gram bucket and of the bit itself."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def losses(self, texts: Texts) -> np.ndarray:
        """Loss of every codeword (column) for every text (row)."""
        buckets, whole = ngram_buckets(texts)
        sums = np.zeros((len(texts), self.code.shape[1]))
        sizes = np.zeros(len(texts))
        if len(buckets):
            values = self.weights[buckets]
            values[~whole] = 0
            starts = np.minimum(texts.offsets[:-1], len(buckets) - 1)
            full = np.diff(texts.offsets) > 2
            sums[full] = np.add.reduceat(values, starts[full], axis=0) if full.any() else 0
            sizes[full] = np.add.reduceat(whole.astype(np.int64), starts[full]) if full.any() else 0
        # Neighbouring n-grams overlap, so evidence grows with the root of their number. Beyond
        # a few hundred it stays: a long text may still be a mixture of two languages.
        sizes = np.maximum(sizes, 1)
        margins = sums / np.maximum(np.sqrt(sizes), sizes / MOST_EVIDENCE)[:, None]
        return np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.reliability


def fit_language_model(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", max_per_language: int = 2000, max_chars: int = 20_000) -> LanguageModel:
    """Fit on at most ``max_per_language`` texts of each language, of 1 to ``max_chars`` characters, drawn by a hash of the id.

    Each language's texts are counted in one task of that bounded size; the driver gets one
    table of n-gram counts per language.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang")).where("lang is not null and doc_id is not null")
    # Only ids are ranked, and tasks drop the lower ranks before the shuffle.
    chosen = staged(known.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max_per_language).select("doc_id").distinct(), "language-sample")
    texts = labelled.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    sample = texts.join(chosen, "doc_id").where(F.col("lang").isNotNull() & F.length("text").between(1, max_chars))

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for _, texts in blocks(lowered(batches, "text"), "text", BLOCK_BYTES):
            buckets, whole = ngram_buckets(texts)
            total += np.bincount(buckets[whole], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.astype(np.int32).tobytes()], pa.binary())], ["lang", "counts"])

    counted = sorted(sample.groupBy("lang").applyInArrow(count, "lang string, counts binary").collect())
    languages = tuple(r[0] for r in counted)
    counts = np.array([np.frombuffer(r[1], np.int32) for r in counted], float).reshape(len(languages), 1 << BUCKET_BITS)
    shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True) if languages else counts
    code = codewords(len(languages))
    weights = np.zeros((1 << BUCKET_BITS, code.shape[1]), np.float32)
    reliability = np.zeros(code.shape[1])
    for bit in range(code.shape[1]):
        ones, zeros = shares[code[:, bit] > 0].mean(0), shares[code[:, bit] < 0].mean(0)
        ratio = np.clip(np.log(ones / zeros), -MOST_PER_NGRAM, MOST_PER_NGRAM)
        weights[:, bit] = ratio
        reliability[bit] = ((ones - zeros) * ratio).sum()
    return LanguageModel(languages, code, weights, reliability / max(reliability.mean(), 1e-9) if len(reliability) else reliability)


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text", close: float = 0.2) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous, runner_up`` of every whole text.

    ``score`` is the best codeword's share among all, by loss. A text is ``ambiguous`` if the
    second best has ``close`` or more. Null texts and texts without a letter are ``und``
    with score 0, as is every text if nothing was learned.
    """
    names = np.array([*model.languages, UNKNOWN], object)
    columns = ["doc_id", "lang_pred", "score", "ambiguous", "runner_up"]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(lowered(batches, text), text, BLOCK_BYTES):
            known = pc.match_substring_regex(rows.column(1), r"\p{L}").to_numpy(zero_copy_only=False).astype(bool)
            if not model.languages:
                known[:] = False
            shares = np.zeros((len(texts), len(names)))
            if model.languages:
                losses = model.losses(texts)
                shares[:, :-1] = np.exp(losses.min(1, keepdims=True) - losses)
                shares /= shares.sum(1, keepdims=True)
            ranked = np.argsort(-shares, axis=1, kind="stable")
            best, second = ranked[:, 0], ranked[:, 1 if len(names) > 1 else 0]
            at = np.arange(len(texts))
            best = np.where(known, best, len(names) - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(names[best], pa.string()),
                    pa.array(np.where(known, shares[at, best], 0.0)),
                    pa.array(known & (shares[at, second] >= close)),
                    pa.array(np.where(known & (second < len(names) - 1), names[second], None), pa.string()),
                ],
                columns,
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return text_docs(docs, doc_id, text).mapInArrow(step, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean, runner_up string")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score, ambiguous, runner_up``. Fold 2 of 4 is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~in_fold("doc_id", 4, 2)))
    return identify_languages(docs, model).select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "ambiguous", "runner_up")
