"""Keep expensive column expressions from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with its columns computed once per row before any later filter.

    Catalyst pushes a filter below the projection that defines the columns it tests,
    substituting their expressions; when those parse JSON, every use of a column in
    the filter parses the line again, and the projection above parses it once more.
    Passing each row through a one-element ``inline`` (a Generate node) keeps
    predicates on these columns above it, so the expressions run exactly once.
    Filters on columns that reach the scan untouched are still pushed down.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline(F.array(row)))
