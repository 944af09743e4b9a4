"""A training corpus from raw documents, in five stages.

Each stage takes all documents that the one before kept and returns those it keeps. The
results between stages are written as Parquet, so a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, staged
from tidemark.llm.decontamination import drop_leaks
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.quality_classifier import fit_quality_model, keep_good, labels_to_learn
from tidemark.llm.source_mixing import mix_sources
from tidemark.llm.substring_dedup import cut_repeated_passages


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the compression classifier accepts."""
    return keep_good(docs, fit_quality_model(docs, labels_to_learn(read_table(spark, tables_dir, "labels"))))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that earlier ones have; ``n_chars`` follows the text."""
    cut = cut_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that each source weighs as the square root of its size, in random order."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus made from ``documents`` by all stages in order."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
