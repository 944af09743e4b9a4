"""Table access, held-out splits, staged tables and a small logistic fit shared by the text operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_dir
from tidemark.sources.tables import read_table

__all__ = ["free_name", "in_fold", "labelled_sample", "logistic_fit", "read_table", "sigmoid", "staged", "text_docs"]


def text_docs(docs: DataFrame, *columns: str) -> DataFrame:
    """Only the named columns, so that the scan reads nothing else."""
    return docs.select(*(F.col(f"`{c}`") for c in columns))


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True for documents whose crc32 of the id's text leaves ``fold`` modulo ``folds``; false for a null id."""
    return F.coalesce(F.crc32(F.col(f"`{doc_id}`").cast("string").cast("binary")) % folds == fold, F.lit(False))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then read a table of known size instead of repeating the work, and a
    lost executor costs nothing that was finished.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def logistic_fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, weights: np.ndarray | None = None, steps: int = 30) -> np.ndarray:
    """Coefficients of a logistic regression (intercept last) by Newton steps; ``y`` may be soft labels."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.ones(len(x)) if weights is None else weights
    ridge = np.full(x.shape[1], penalty)
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ beta)
        curve = (x.T * (weights * (p * (1 - p) + 1e-6))) @ x + np.diag(ridge)
        move = np.linalg.solve(curve, x.T @ (weights * (y - p)) - ridge * beta)
        beta += move
        if np.abs(move).max() < 1e-7:
            break
    return beta


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores added until no column has it (Spark ignores case)."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name += "_"
    return name


def labelled_sample(docs: DataFrame, known: DataFrame, label: str, per_label: int, max_chars: int) -> DataFrame:
    """``doc_id, text`` and the label of up to ``per_label`` documents of each label 0 and 1, drawn by a hash of the id.

    ``known (doc_id, label)`` is narrow, so the draw moves no texts. It has a fixed number of
    rows, so it is broadcast to the scan of ``docs``. Texts of over ``max_chars`` characters and
    empty ones are then left out, which bounds the sample's size.
    """
    draws = [known.where(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for value in (0, 1)]
    drawn = F.broadcast(draws[0].union(draws[1]).select("doc_id", label))
    return text_docs(docs, "doc_id", "text").join(drawn, "doc_id").where(F.length("text").between(1, max_chars))
