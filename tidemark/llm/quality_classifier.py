"""Quality scores from compression: a text is good if a dictionary of good texts compresses it better than one of bad texts.

Two zstandard dictionaries are built from labelled texts. Every text is compressed with
both, in short pieces so that the dictionary rather than the text's own beginning decides.
The difference of the two sizes and the compressed size, both divided by the text's
length, go through a logistic calibration fitted on labelled texts that are in neither
dictionary.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import in_fold, labelled_sample, logistic_fit, read_table, sigmoid, text_docs

PIECE_BYTES = 1000
DICTIONARY_BYTES = 112 << 10
LEVEL = 3


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few to train on."""
    pieces = [t[i : i + PIECE_BYTES] for t in texts for i in range(0, len(t), PIECE_BYTES)]
    if len(pieces) >= 100:
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
        except zstandard.ZstdError:
            pass  # the pieces are too alike to choose from
    return b"".join(pieces)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    plain = {"write_content_size": False, "write_dict_id": False, "write_checksum": False}
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(level=LEVEL, **plain)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, **plain)


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad texts and the calibration of their size difference."""

    good: bytes
    bad: bytes
    coefficients: tuple[float, ...]

    def sizes(self, texts: Iterable[bytes]) -> np.ndarray:
        """Per text: (good size - bad size) / length and good size / length, of the compressed pieces."""
        good, bad = _compressor(self.good), _compressor(self.bad)
        rows = []
        for text in texts:
            a = b = 0
            for i in range(0, len(text), PIECE_BYTES):
                piece = text[i : i + PIECE_BYTES]
                a += len(good.compress(piece))
                b += len(bad.compress(piece))
            rows.append(((a - b) / (len(text) + 1), a / (len(text) + 1)))
        return np.array(rows, float).reshape(-1, 2)

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        x = self.sizes(texts)
        return sigmoid(x @ np.array(self.coefficients[:2]) + self.coefficients[2])


def fit_quality_model(docs: DataFrame, known: DataFrame, max_per_label: int = 2000, max_chars: int = 20_000) -> QualityModel:
    """Fit on ``docs (doc_id, text)`` and their labels ``known (doc_id, quality)``.

    The dictionaries and the calibration use a bounded sample: ``max_per_label`` texts of each
    label, of at most ``max_chars`` characters. Rows with a null text or label are not used. With
    no labelled text of one kind, every text gets the share of good labels (0.5 without any).
    """
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    for row in sorted(labelled_sample(docs, known, "quality", max_per_label, max_chars).collect(), key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.text)):
        texts[row.quality].append(row.text.encode())
    counts = {r[0]: r[1] for r in known.where(F.col("quality").isin(0, 1)).groupBy("quality").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if len(texts[0]) < 2 or len(texts[1]) < 2:
        share = (good + 1) / (good + bad + 2)
        return QualityModel(b"", b"", (0.0, 0.0, float(np.log(share / (1 - share)))))
    model = QualityModel(_dictionary(texts[1][::2]), _dictionary(texts[0][::2]), (0.0, 0.0, 0.0))
    ones, zeros = texts[1][1::2], texts[0][1::2]
    x = model.sizes([*ones, *zeros])
    y = np.repeat([1.0, 0.0], [len(ones), len(zeros)])
    beta = logistic_fit(x, y)
    if beta[0] > 0:  # a better fit by the bad dictionary must not speak for a text
        beta = logistic_fit(x * [0, 1], y)
    # The sample holds other shares of the labels than the labelled rows do.
    beta[-1] += np.log(good / bad) - np.log(len(ones) / len(zeros))
    return QualityModel(model.good, model.bad, tuple(map(float, beta)))


def _encoded(column: pa.Array) -> Iterator[bytes]:
    return (value.as_py() or b"" for value in column.cast(pa.binary()))


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text; null and empty texts get the score of no text."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(_encoded(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return text_docs(docs, doc_id, text).mapInArrow(step, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, with all their columns."""
    at = docs.columns.index(text)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = model.scores(_encoded(batch.column(at))) >= threshold
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(step, docs.schema)


def labels_to_learn(labels: DataFrame) -> DataFrame:
    """Id and quality of the documents that may be learned from: those outside fold 1 of 3."""
    return labels.select("doc_id", "quality").where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold("doc_id", 3, 1))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``. Fold 1 of 3 is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality_model(docs, labels_to_learn(read_table(spark, tables_dir, "labels")))
    return score_quality(docs, model).select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
