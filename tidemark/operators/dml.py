"""Row-level UPDATE, DELETE and INSERT on a table held as a DataFrame.

Plain Parquet tables do not take ``UPDATE`` or ``DELETE`` statements, so these
return the table's new rows, to be written as a new version. Each is one narrow
pass over the rows: no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def update_where(table: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rows where ``predicate`` is true get ``assignments`` (cast to the column's type).

    Rows where it is false or NULL keep their values, as SQL ``UPDATE ... WHERE`` does.
    """
    types = dict(table.dtypes)
    changed = {
        name: F.when(predicate, value.cast(types[name])).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return table.withColumns(changed)


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is false or NULL, as SQL ``DELETE ... WHERE`` keeps them."""
    return table.filter(~F.coalesce(predicate, F.lit(False)))


def insert_values(
    spark: SparkSession,
    table: DataFrame,
    rows: Sequence[Sequence[object]],
    columns: Sequence[str],
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``table`` plus literal ``rows`` given for ``columns``, with no key check.

    Omitted columns take their value from ``defaults`` (NULL when absent); every
    value is cast to the table's column type.
    """
    defaults = defaults or {}
    types = dict(table.dtypes)
    literal = spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"`{c}` string" for c in columns))
    projected = []
    for name in table.columns:
        if name in columns:
            projected.append(F.col(name).cast(types[name]).alias(name))
        else:
            projected.append(defaults.get(name, F.lit(None)).cast(types[name]).alias(name))
    return table.unionByName(literal.select(*projected))
