"""Quality rules whose cutoffs follow the data: quantile sketches per language and source set the limits.

Every text gets a few counts. Shares derived from them are summarised per (language,
source) in KLL sketches, which merge across tasks and from sources up to languages. The
quartiles give each group its own limits, in the manner of box-plot fences, and the
documents are then joined with the limits of their group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, staged, text_docs
from tidemark.llm.texts import SPACES, Texts, blocks, doc_sums, mix, owners, window_hashes

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CAPITALS = np.zeros(256, bool)
CAPITALS[list(range(0x41, 0x5B))] = True
LATIN = CAPITALS.copy()
LATIN[list(range(0x61, 0x7B))] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_latin")

# Signal: smallest width given to the middle half of a group, so that a group of alike texts keeps ordinary ones.
SIGNALS = {"word_length": 1.0, "symbol_share": 0.05, "repeat_share": 0.05, "dup_line_share": 0.1, "capital_share": 0.1}


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether an equal one stands before it."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    many, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    many[order[1:]] = same
    many[order[:-1]] |= same
    return many, later


# Signals that mean the same in every language.
ANY_LANGUAGE = ("symbol_share", "repeat_share", "dup_line_share")


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text of a block."""
    data, offsets = texts.data, texts.offsets
    starts, ends, words = texts.spans()
    line_breaks = np.zeros(256, bool)
    line_breaks[0x0A] = True
    line_starts, line_ends, lines = texts.spans(line_breaks)
    salt = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))  # keeps equal lines and windows of different texts apart

    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    _, later = _repeated(texts.hashes(line_starts, line_ends) ^ salt[owners(lines)])

    at, windows = window_hashes(texts.hashes(starts, ends), words, 5)
    many, _ = _repeated(windows ^ salt[owners(words)[at]])
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, at[many], 1)
    np.subtract.at(edges, at[many] + 5, 1)
    return {
        "n_words": np.diff(words),
        "word_chars": doc_sums(((data & 0xC0) != 0x80) & ~SPACES[data], offsets),
        "n_symbols": doc_sums(SYMBOLS[data], offsets),
        "n_dup_lines": doc_sums(later & with_word, lines),
        "n_repeat_words": doc_sums(np.cumsum(edges[:-1]) > 0, words),
        "n_lines": doc_sums(with_word, lines),
        "n_capitals": doc_sums(CAPITALS[data], offsets),
        "n_latin": doc_sums(LATIN[data], offsets),
    }


def count_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``doc_id, lang, source`` and the counts of every whole text; a null text counts as empty."""
    names = ["doc_id", "lang", "source", *COUNTS]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, text):
            counts = text_counts(texts)
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), rows.column(2), *(pa.array(counts[c], pa.int64()) for c in COUNTS)], names)

    kinds = [docs.schema[c].dataType.simpleString() for c in (doc_id, lang, source)]
    schema = ", ".join([f"{n} {k}" for n, k in zip(names, kinds)] + [f"{c} bigint" for c in COUNTS])
    return text_docs(docs, doc_id, lang, source, text).mapInArrow(step, schema)


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


def _signals() -> dict[str, Column]:
    return {
        "word_length": _share("word_chars", "n_words"),
        "symbol_share": _share("n_symbols", "n_words"),
        "repeat_share": _share("n_repeat_words", "n_words"),
        "dup_line_share": _share("n_dup_lines", "n_lines"),
        "capital_share": _share("n_capitals", "n_latin"),
    }


def group_limits(counted: DataFrame, least_docs: int = 50, reach: float = 3.0) -> DataFrame:
    """Lower and upper limit of every signal per (lang, source), from the quartiles of the group's sketches.

    A limit lies ``reach`` widths of the middle half outside it. A source with fewer than
    ``least_docs`` documents in a language takes the limits of the whole language, from
    its merged sketches. A language with fewer takes those of all languages for the
    signals that do not depend on language, and has no limits for the others.
    """
    sketches = staged(
        counted.select("lang", "source", *(c.alias(n) for n, c in _signals().items()))
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(s).alias(s) for s in SIGNALS)),
        "quality-sketches",
    )
    merged = sketches.groupBy(F.col("lang").alias("of_lang")).agg(F.sum("n").alias("all_n"), *(F.kll_merge_agg_double(s).alias(f"all_{s}") for s in SIGNALS))
    both = sketches.join(merged, F.col("lang").eqNullSafe(F.col("of_lang")))
    quartiles = [F.kll_sketch_get_quantile_double(F.kll_merge_agg_double(s), F.lit(q)).alias(f"{s}_{q}") for s in ANY_LANGUAGE for q in (0.25, 0.75)]
    anywhere = {} if sketches.isEmpty() else sketches.agg(*quartiles).first().asDict()
    limits = []
    for signal, width in SIGNALS.items():
        sketch = F.when(F.col("n") >= least_docs, F.col(signal)).when(F.col("all_n") >= least_docs, F.col(f"all_{signal}"))
        low, high = (F.coalesce(F.kll_sketch_get_quantile_double(sketch, F.lit(q)), F.lit(anywhere.get(f"{signal}_{q}")).cast("double")) for q in (0.25, 0.75))
        spread = F.greatest(high - low, F.lit(width)) * reach
        limits += [(low - spread).alias(f"{signal}_low"), (high + spread).alias(f"{signal}_high")]
    return staged(both.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits), "quality-limits")


def apply_quality_rules(docs: DataFrame, least_docs: int = 50, reach: float = 3.0) -> DataFrame:
    """Counts and verdict of every document of ``docs (doc_id, text, lang, source)``.

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated 5-word
    windows. ``kept``: not ``base_failed``, and every signal within the limits of the
    document's language and source. Null languages and sources form groups of their own.
    Repeated rows are judged alike, each in its own row.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = staged(count_texts(docs).withColumn("base_failed", failed), "quality-counts")
    limits = group_limits(counted.where(~F.col("base_failed")), least_docs, reach)
    within = F.lit(True)
    for name, value in _signals().items():
        within &= F.coalesce(value.between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    judged = counted.join(limits, same_group, "left")
    return judged.select("doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & within).alias("kept"), "lang", "source", *(c.alias(n) for n, c in _signals().items()))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules applied to every document."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents"))
