"""Outcomes of applying a change log one file at a time, computed for all files in one job.

When each staged file is its own batch, applied in arrival order by the plain
formula (delete every touched key, then append every upsert), a key's final rows
are the upserts of the last file that touched it: earlier files are wiped out by
that file's delete. :func:`literal_by_file` computes that directly with one
aggregation and one join, instead of one job per file.

With remembered seqs, a key's stored row after a file is the newest of its changes up to
that file. :func:`rows_by_version` therefore takes a running maximum per key over the files,
and keeps each row with the range of versions that hold it: every version can be read back,
and a row that many versions share is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.merge import ORDER_FIELDS, anti_join_keys, upserts
from tidemark.operators.stateful import STATE_COLUMNS, initial_state
from tidemark.schemas import DELETE

VERSIONS_PER_BLOCK = 100_000


def literal_by_file(target: DataFrame, changes: DataFrame, file_order: DataFrame, key: str = "id") -> DataFrame:
    """Target after applying each file as its own plain-formula batch, in ``file_rank`` order.

    Changes with key 0 are ignored. No ``seq`` is compared, so a late change in a
    later file undoes a newer one, and a key can come back after its DELETE.
    Files missing from ``file_order`` are never applied.
    """
    ranked = changes.filter(F.col(key) != 0).join(file_order, on="file_path", how="inner")
    last = ranked.groupBy(key).agg(F.max("file_rank").alias("file_rank"))
    # Joining on (key, file) rather than the key alone spreads a hot key's changes
    # over its files, and keeps only the rows of its last file.
    final_upserts = ranked.join(last, on=[key, "file_rank"], how="inner")
    survivors = anti_join_keys(target, last, key)
    return survivors.unionByName(upserts(final_upserts, target.columns))


def rows_by_version(
    target: DataFrame, changes: DataFrame, batches: DataFrame, key: str = "id", batch: str = "file_path"
) -> DataFrame:
    """Stored rows of every version: the columns of ``stateful.state_schema``, ``from_version`` and ``to_version``.

    Version 1 is ``target``. ``batches`` (``file_path, version``) says which version, from 2 on, each
    file's changes lead to; a file listed under two versions is applied twice. ``batch`` names another
    column that the changes are to be batched by. A row belongs to
    the versions from ``from_version`` up to, but without, ``to_version``, which is NULL while the row still holds.
    A change older than the stored one, or applied again, changes nothing. Files missing from ``batches`` are
    never applied.

    A task holds at most one row per key and version, however many changes a hot key has.
    """
    rest = [c for c in changes.columns if c not in (key, batch, *ORDER_FIELDS)]
    applied = changes.join(batches, batch)
    newest = applied.groupBy(key, "version").agg(F.max(F.struct(*ORDER_FIELDS, *rest)).alias("newest"))
    by_version = Window.partitionBy(key).orderBy("version")
    stored = newest.withColumn("stored", F.max("newest").over(by_version.rowsBetween(Window.unboundedPreceding, 0)))
    replaced = stored.withColumn("before", F.lag("stored").over(by_version)).where(~F.col("stored").eqNullSafe(F.col("before")))
    changed = replaced.select(
        *[F.col(c) if c == key else F.col(f"stored.{c}") for c in target.columns],
        F.col("stored.seq").alias("seq"),
        (F.col("stored.op") == DELETE).alias("deleted"),
        F.col("stored.file_path").alias("change_file"),
        F.col("stored.line_no").alias("change_line"),
        F.col("version").alias("from_version"),
        F.lead("version").over(by_version).alias("to_version"),
    )
    first_change = applied.groupBy(key).agg(F.min("version").alias("to_version"))
    initial = initial_state(target).withColumn("from_version", F.lit(1)).join(first_change, key, "left")
    return initial.select(*changed.columns).unionByName(changed)


def at_version(rows: DataFrame, version: int | None = None) -> DataFrame:
    """The stored rows of one version (default: the latest), from :func:`rows_by_version`."""
    ends = F.col("to_version")
    held = ends.isNull() if version is None else (F.col("from_version") <= version) & (ends.isNull() | (ends > version))
    return rows.where(held).drop("from_version", "to_version")


def drop_versions(rows: DataFrame, oldest: int) -> DataFrame:
    """:func:`rows_by_version` without what only versions below ``oldest`` hold; those versions are then empty."""
    kept = rows.where(F.col("to_version").isNull() | (F.col("to_version") > oldest))
    return kept.withColumn("from_version", F.greatest("from_version", F.lit(oldest)))


def steps(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each visible row twice: with the ``version`` that begins it (``step`` 1) and the one that ends it (-1)."""
    begins = F.struct(F.col("from_version").alias("version"), F.lit(1).alias("step"))
    ends = F.struct(F.col("to_version").alias("version"), F.lit(-1).alias("step"))
    both = rows.where(~F.col("deleted")).select(*columns, F.inline(F.array(begins, ends)))
    return both.where(F.col("version").isNotNull())


def row_changes(rows: DataFrame, since: int = 1) -> DataFrame:
    """``version, change, values...``: table rows that each version after ``since`` added to, or removed from, the one before.

    Repeats count: a version that turns two equal rows into one has one ``removed`` row. A row
    written again with the same values gives none.
    """
    values = [c for c in rows.columns if c not in (*STATE_COLUMNS, "from_version", "to_version")]
    later = steps(rows, *values).where(F.col("version") > max(since, 1))
    net = later.groupBy("version", *values).agg(F.sum("step").alias("n")).where("n <> 0")
    change = F.when(F.col("n") > 0, "added").otherwise("removed").alias("change")
    return net.select("version", change, *values, F.explode(F.sequence(F.lit(1), F.abs("n"))).alias("copy")).drop("copy")


def daily_figures(rows: DataFrame, days: DataFrame, key: str = "id", price: str = "price") -> DataFrame:
    """``day, n_products, n_added, n_removed, n_repriced, avg_price`` for the versions in ``days`` (``day, version``).

    ``rows`` come from :func:`rows_by_version`, with one row per key. Prices are summed as decimals, so
    that what one day adds and a later one takes away cancels exactly; only prices of 1e17 or more are summed as doubles.
    """
    begins, ends = F.col("step") == 1, F.col("step") == -1
    small = F.abs(price) < 1e17
    per_key = steps(rows, key, price).groupBy("version", key).agg(
        F.count_if(begins).alias("new"),
        F.count_if(ends).alias("old"),
        F.max(F.when(begins, F.col(price))).alias("new_price"),
        F.max(F.when(ends, F.col(price))).alias("old_price"),
        F.sum(F.when(F.col(price).isNotNull(), F.col("step"))).alias("priced"),
        F.sum(F.when(small, F.col(price)).cast("decimal(28,10)") * F.col("step")).alias("exact"),
        F.sum(F.when(~small, F.col(price) * F.col("step"))).alias("large"),
    )
    repriced = (F.col("new") > 0) & (F.col("old") > 0) & ~F.col("new_price").eqNullSafe(F.col("old_price"))
    per_version = per_key.groupBy("version").agg(
        F.sum(F.col("new") - F.col("old")).alias("growth"),
        F.count_if(F.col("old") == 0).alias("n_added"),
        F.count_if(F.col("new") == 0).alias("n_removed"),
        F.count_if(repriced).alias("n_repriced"),
        *[F.sum(c).alias(c) for c in ("priced", "exact", "large")],
    )
    # One row per day from here on.
    so_far = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    total = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("growth", "priced", "exact", "large")}
    price_sum = total["exact"].cast("double") + total["large"]
    every = days.join(per_version, "version", "full").select(
        "day",
        total["growth"].alias("n_products"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_added", "n_removed", "n_repriced")],
        F.when(total["priced"] > 0, price_sum / total["priced"]).alias("avg_price"),
    )
    return every.where(F.col("day").isNotNull())


def version_sizes(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """``versions`` (a ``version`` column and any others) with ``n_rows``, the visible rows of each.

    Each row counts up where it begins and down where it ends. The sums run within blocks of versions and
    across the blocks' totals, so no task sorts all versions.
    """
    changes = steps(rows).groupBy("version").agg(F.sum("step").alias("step"))
    block = F.floor(F.col("version") / VERSIONS_PER_BLOCK)
    placed = versions.join(changes, "version", "left").withColumn("step", F.coalesce("step", F.lit(0))).withColumn("block", block)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("block").agg(F.sum("step").alias("total"))
    offsets = totals.select("block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("block").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    sizes = placed.withColumn("running", F.sum("step").over(within)).join(offsets, "block")
    return sizes.select(*versions.columns, (F.col("offset") + F.col("running")).alias("n_rows"))
