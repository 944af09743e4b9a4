"""Token counts per section of a document, from one encoding of the whole text.

Encoding each section alone would split tokens that run over a boundary. Here a document is
encoded once, its tokens are mapped back to byte offsets and joined with the sections'
intervals, and a token that crosses a boundary is allocated by a stated rule.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.common import read_table, text_docs
from tidemark.llm.texts import blocks

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Runs of white space that the pattern's search for their end could give up on.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

RULES = ("start", "most", "split")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Byte-level BPE of whole texts, whatever they hold."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.one_piece = tiktoken.Encoding("one piece", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of a text. A long run of white space is one piece but for its last character, which goes with what follows."""
        ids: list[int] = []
        start = 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.pieces.encode_ordinary(text[start : run.start()])
            ids += self.one_piece.encode_ordinary(text[run.start() : end])
            start = end
        return ids + self.pieces.encode_ordinary(text[start:])


def allocate(ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section, for tokens that end at ``ends`` and sections between the neighbouring ``bounds``.

    ``start`` gives a crossing token to the section it begins in, ``most`` to the one that holds
    most of its bytes (the earliest of equals), and ``split`` shares it by bytes.
    """
    starts = np.append(0, ends[:-1]) if len(ends) else ends
    first = np.searchsorted(bounds, starts, "right") - 1
    counts = np.bincount(first, minlength=len(bounds) - 1).astype(float)
    if rule == "start":
        return counts
    for token in np.flatnonzero(ends > bounds[first + 1]):
        counts[first[token]] -= 1
        last = int(np.searchsorted(bounds, ends[token], "left"))
        parts = np.diff(np.clip(bounds[first[token] : last + 1], starts[token], ends[token])).astype(float)
        if rule == "split":
            counts[first[token] : last] += parts / parts.sum()
        else:
            counts[first[token] + int(parts.argmax())] += 1
    return counts


def count_section_tokens(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text", rule: str = "start") -> DataFrame:
    """``doc_id, section, n_chars, tokens`` for every line of every whole text.

    A section is a line with its line break; sections count from 0, and their tokens add up
    to those of the document. Null and empty texts have no section. Repeated rows are
    counted each on its own.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        for rows, texts in blocks(batches, text):
            breaks = np.flatnonzero(texts.data == 0x0A) + 1
            letters = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
            docs_of, sections, chars, tokens = [], [], [], []
            for i, value in enumerate(rows.column(1)):
                begin, end = texts.offsets[i], texts.offsets[i + 1]
                if begin == end:
                    continue
                inner = breaks[np.searchsorted(breaks, begin, "right") : np.searchsorted(breaks, end, "left")]
                bounds = np.concatenate([[begin], inner, [end]])
                ends = np.cumsum(sizes[encoder.encode(value.as_py())])
                docs_of.append(np.full(len(bounds) - 1, i))
                sections.append(np.arange(len(bounds) - 1, dtype=np.int32))
                chars.append(np.diff(letters[bounds]))
                tokens.append(allocate(ends, bounds - begin, rule))
            if docs_of:
                columns = [rows.column(0).take(pa.array(np.concatenate(docs_of))), *(pa.array(np.concatenate(c)) for c in (sections, chars, tokens))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "section", "n_chars", "tokens"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return text_docs(docs, doc_id, text).mapInArrow(step, f"doc_id {kind}, section int, n_chars bigint, tokens double")


def document_section_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every line of every document, with the ranks file ``vocabulary`` (by default byte_bpe_50k in ``TOKENIZER_DIR``)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_section_tokens(read_table(spark, tables_dir, "documents"), read_ranks(path))
