"""Mix sources to target weights: each document is repeated a Poisson number of times, then all copies are shuffled.

The mean number of copies is the source's target share divided by its actual share. The
count comes from inverting the Poisson distribution at a number hashed from the document's
id and a seed, so a rerun gives the same mixture and no coordination between tasks is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, read_table, staged

# Rates above this are split into parts of at most this size, whose counts add up to the same distribution.
PART_RATE = 8.0
MOST_PER_PART = 80


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) from the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def _cumulative(rate: Column) -> Column:
    """P(count <= k) of a Poisson distribution for k = 0, 1, ... as an array."""
    first = F.exp(-rate)
    start = F.struct(first.alias("p"), F.array(first).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_PER_PART)), start, add, lambda state: state["sums"])


def repetition_rates(docs: DataFrame, source: str = "source", weights: dict[str, float] | None = None, flatten: float = 0.5, size: float = 1.0) -> DataFrame:
    """Mean copies per document of each source: ``of_source, rate``.

    ``weights`` gives target shares by source; a source that is not in it gets none.
    Without ``weights`` the target share is the source's document count to the power
    ``flatten``, which lifts small sources. The mixture has ``size`` times as many
    documents as the input on average.
    """
    counts = docs.groupBy(F.col(f"`{source}`").alias("of_source")).agg(F.count("*").alias("n"))
    if weights is None:
        target = F.pow(F.col("n").cast("double"), F.lit(flatten))
    elif weights:
        target = F.coalesce(F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))[F.col("of_source")].cast("double"), F.lit(0.0))
    else:
        target = F.lit(0.0)
    counts = staged(counts.withColumn("target", target), "source-counts")
    total = counts.agg(F.sum("n").alias("n"), F.sum("target").alias("target")).first()
    scale = size * total["n"] / total["target"] if total["target"] else 0.0
    return counts.select("of_source", (F.col("target") * scale / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 0, flatten: float = 0.5, size: float = 1.0, doc_id: str = "doc_id", source: str = "source", copy_column: str | None = None) -> DataFrame:
    """``docs`` with each row repeated to meet the target weights, in random order over all partitions.

    Rows with a null source form a source of their own. Rows that share an id get the same
    number of copies. ``copy_column`` adds the copy's number, from 1, under that name (with
    underscores where the name is taken).
    """
    number, key = free_name(docs.columns, copy_column or "copy"), free_name(docs.columns, "shuffle_key")
    parts = F.greatest(F.ceil(F.col("rate") / PART_RATE), F.lit(1)).cast("int")
    rates = staged(
        repetition_rates(docs, source, weights, flatten, size).select("of_source", parts.alias("parts"), _cumulative(F.col("rate") / parts).alias("chances")),
        "source-rates",
    ).select(*(F.col(c).alias(free_name(docs.columns, f"mix_{c}")) for c in ("of_source", "parts", "chances")))
    of_source, parts, chances = (F.col(f"`{c}`") for c in rates.columns)
    row_id = F.col(f"`{doc_id}`")

    def count(part: Column) -> Column:
        chance = _uniform(row_id, part, F.lit(seed))
        return F.size(F.filter(chances, lambda c: c <= chance))

    copies = F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + count(part))
    # An empty sequence gives no rows, which drops documents drawn zero times.
    numbers = F.when(copies > 0, F.sequence(F.lit(1), copies))
    mixed = docs.join(rates, F.col(f"`{source}`").eqNullSafe(of_source)).select(*(F.col(f"`{c}`") for c in docs.columns), F.explode(numbers).alias(number))
    mixed = mixed.withColumn(key, F.xxhash64(row_id, F.col(number), F.lit(seed + 1)))
    mixed = mixed.repartition(F.col(key)).sortWithinPartitions(key).drop(key)
    return mixed if copy_column else mixed.drop(number)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that each source weighs as the square root of its size, as ``documents`` plus ``copy``."""
    return mix_sources(read_table(spark, tables_dir, "documents"), copy_column="copy")
