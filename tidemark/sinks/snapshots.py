"""A table kept as numbered, immutable Parquet versions plus a commit log.

Without a table format, this is how a Spark job publishes a new state of a table
atomically:

- version ``n`` is written by one Spark write to ``<root>/data/v=<n>``; a failed or
  interrupted write leaves a folder that no log entry names, and the retry of
  version ``n`` overwrites it;
- it becomes visible only when its commit record, a small JSON file, is renamed
  into place as ``<root>/log/v=<n>.json`` (written under a ``_``-prefixed name
  first). Readers take the highest logged version, so they see either the old or
  the new version, never a half-written one;
- a version lists the data folders that make it up: a copy-on-write commit lists its
  own folder, an append lists the previous folders plus the new one;
- the commit record carries the micro-batch id that produced it, so a replayed
  micro-batch can be recognised.

One writer per table is assumed (one streaming query, or one batch job).
Old versions stay readable until :meth:`SnapshotStore.prune` removes them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.conversions import range_number
from tidemark.sinks import fs

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("parts", T.ArrayType(T.StringType())),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class SnapshotStore:
    """Versioned Parquet table at ``root``; see the module documentation."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._log_cache: list[dict] = []
        self._written: set[int] = set()
        self._stale = True

    # -- layout ---------------------------------------------------------------
    def _data_path(self, version: int) -> str:
        return f"{self.root}/data/v={version:08d}"

    def _log_path(self, version: int) -> str:
        return f"{self.root}/log/v={version:08d}.json"

    @staticmethod
    def _below_root(path: str) -> str:
        return path[path.rindex("/data/v=") + 1 :]

    # -- reading --------------------------------------------------------------
    def _log(self) -> list[dict]:
        """Commit records, oldest first: one small file per version, each read once.

        The log folder is listed again only after :meth:`refresh`.
        """
        if self._stale:
            listed = {}
            for path in fs.list_dir(self.spark, f"{self.root}/log"):
                name = path.rsplit("/", 1)[-1]
                if name.startswith("v=") and name.endswith(".json"):
                    listed[int(name[2:-5])] = path
            cached = {r["version"]: r for r in self._log_cache if r["version"] in listed}
            for version, path in listed.items():
                if version not in cached:
                    cached[version] = json.loads(fs.read_text(self.spark, path))
            self._log_cache = [cached[v] for v in sorted(cached)]
            self._stale = False
        return self._log_cache

    def refresh(self) -> SnapshotStore:
        """Look for commit records written since the last look (by this or another process)."""
        self._stale = True
        return self

    def latest_version(self) -> int:
        log = self._log()
        return log[-1]["version"] if log else 0

    def last_batch_id(self, source: str | None = None) -> int | None:
        """Batch id of the newest commit, or of the newest commit made by ``source``."""
        for record in reversed(self._log()):
            if source is None or record.get("source") == source:
                return record["batch_id"]
        return None

    def folders(self) -> list[str]:
        """Data folders of the latest version, relative to the root."""
        log = self._log()
        return [self._below_root(p) for p in log[-1]["parts"]] if log else []

    def versions(self) -> DataFrame:
        """``version, batch_id, source, n_rows, committed_at`` of every retained version."""
        rows = [
            (r["version"], r["batch_id"], r["source"], r["n_rows"], dt.datetime.fromisoformat(r["committed_at"]))
            for r in self._log()
        ]
        schema = T.StructType([f for f in LOG_SCHEMA.fields if f.name != "parts"])
        return self.spark.createDataFrame(rows, schema)

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of ``version`` (default: the latest); an empty frame before the first commit."""
        log = self._log()
        if not log:
            return self.spark.createDataFrame([], self.schema)
        if version is None:
            entry = log[-1]
        else:
            matches = [r for r in log if r["version"] == version]
            if not matches:
                raise ValueError(f"version {version} of {self.root} is not readable")
            entry = matches[0]
        return self._read_parts(entry["parts"])

    def _read_parts(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*parts)

    # -- writing --------------------------------------------------------------
    def commit(
        self,
        rows: DataFrame,
        *,
        batch_id: int | None = None,
        source: str | None = None,
        append: bool = False,
        count_where: str | None = None,
    ) -> int:
        """Write ``rows`` as the next version and publish it; returns the version number.

        ``append`` makes the version the previous one plus ``rows``, instead of exactly
        ``rows``. ``n_rows`` in the log counts the version's rows, or only those
        matching the SQL condition ``count_where``; it is gathered while writing.
        """
        log = self._log()
        version = (log[-1]["version"] if log else 0) + 1
        path = self._data_path(version)
        counted = F.count_if(F.expr(count_where)) if count_where else F.count(F.lit(1))
        obs = Observation(f"commit_{version}_{uuid.uuid4().hex[:8]}")
        observed = rows.select(*self.schema.fieldNames()).observe(obs, counted.alias("n"))
        observed.write.mode("overwrite").parquet(path)
        n_new = obs.get["n"]
        if append and log:
            parts = [*log[-1]["parts"], path]
            n_rows = (log[-1]["n_rows"] or 0) + n_new
        else:
            parts = [path]
            n_rows = n_new
        return self._publish(version, parts, n_rows, batch_id, source)

    def _publish(
        self,
        version: int,
        parts: list[str],
        n_rows: int,
        batch_id: int | None,
        source: str | None,
        **extra,
    ) -> int:
        """Make ``version`` visible by renaming its commit record into place."""
        record = {
            "version": version,
            "batch_id": batch_id,
            "source": source,
            "n_rows": n_rows,
            "parts": parts,
            "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            **extra,
        }
        pending = f"{self.root}/log/_v={version:08d}.json.pending"
        fs.write_text(self.spark, pending, json.dumps(record))
        if not fs.rename(self.spark, pending, self._log_path(version)):
            raise RuntimeError(f"version {version} of {self.root} was committed by another writer")
        self._log().append(record)
        self._written.add(version)
        return version

    def prune(self, keep: int) -> list[int]:
        """Keep the newest ``keep`` versions; delete the others' commit records and data.

        Only versions that this object wrote are removed, and only data folders that no
        retained version lists. Returns the removed version numbers.
        """
        log = self._log()
        if keep < 1:
            raise ValueError("keep must be at least 1")
        dropped = [r for r in log[:-keep] if r["version"] in self._written]
        kept = [r for r in log if r not in dropped]
        written = {self._below_root(self._data_path(v)) for v in self._written}
        used = {self._below_root(p) for r in kept for p in r["parts"]}
        unused = {self._below_root(p) for r in dropped for p in [*r["parts"], self._data_path(r["version"])]} - used
        for r in dropped:
            fs.delete(self.spark, self._log_path(r["version"]))
        for folder in sorted(unused):
            if folder.split("/bucket=")[0] in written and not any(p.startswith(folder + "/") for p in used):
                fs.delete(self.spark, f"{self.root}/{folder}")
        self._log_cache = kept
        return [r["version"] for r in dropped]


class BucketedStore(SnapshotStore):
    """A :class:`SnapshotStore` whose versions are made of one folder per key bucket.

    By default ``bucket = floor(key / width)``: neighbouring keys share a bucket, so
    batches of new, increasing keys touch few buckets. With ``hash_buckets = n``,
    ``bucket = xxhash64(key) mod n`` instead: buckets hold about equal shares of the
    rows however the keys cluster, at the price of batches touching more buckets.
    Rows with a NULL key sit in their own bucket either way.

    A commit of a batch rewrites only the buckets its keys fall in: the new version
    lists the new folders of those buckets plus the unchanged folders of all others,
    so its cost follows the touched buckets, not the table, while readers still
    switch versions atomically through the commit record. A bucket left with no row
    is simply no longer listed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        key: str = "id",
        width: int = 1_000_000,
        hash_buckets: int | None = None,
    ):
        super().__init__(spark, root, schema)
        self.key = key
        self.width = width
        self.hash_buckets = hash_buckets

    def bucket_of(self, key: Column) -> Column:
        if self.hash_buckets:
            hashed = F.pmod(F.xxhash64(key), F.lit(self.hash_buckets)).cast("long")
            return F.when(key.isNotNull(), hashed)
        return range_number(key, self.width)

    @staticmethod
    def _bucket_name(part: str) -> str:
        return part.rsplit("/", 1)[-1][len("bucket="):]

    def _write_buckets(self, rows: DataFrame, version: int, count_where: str | None) -> dict[str, tuple[str, int]]:
        """Write ``rows`` by bucket under version ``version``: ``{bucket: (folder, counted rows)}``.

        Rows are first brought together by bucket, so that a task writes few files; a
        bucket too large for one task is split over several.
        """
        path = self._data_path(version)
        out = rows.select(*self.schema.fieldNames(), self.bucket_of(F.col(self.key)).alias("bucket"))
        out.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(path)
        folders = {f.rsplit("/bucket=", 1)[1]: f for f in fs.list_dir(self.spark, path) if "/bucket=" in f}
        if not folders:
            return {}
        written = self.spark.read.schema(f"{self.schema.toDDL()}, bucket string").parquet(path)
        counted = F.count_if(F.expr(count_where)) if count_where else F.count(F.lit(1))
        counts = {r["bucket"]: r["n"] for r in written.groupBy("bucket").agg(counted.alias("n")).collect()}
        return {b: (folder, counts.get(None if b == "__HIVE_DEFAULT_PARTITION__" else b, 0)) for b, folder in folders.items()}

    def commit(self, rows: DataFrame, *, batch_id=None, source=None, append=False, count_where=None) -> int:
        """Write ``rows`` as the whole next version (``append`` is not supported)."""
        if append:
            raise ValueError("a bucketed store replaces buckets; it does not append")
        log = self._log()
        version = (log[-1]["version"] if log else 0) + 1
        written = self._write_buckets(rows, version, count_where)
        parts = [folder for folder, _ in written.values()]
        counts = {b: n for b, (_, n) in written.items()}
        return self._publish(version, parts, sum(counts.values()), batch_id, source, bucket_rows=counts)

    def read_buckets(self, buckets: list[int]) -> DataFrame:
        """Rows of the latest version in the given buckets only."""
        log = self._log()
        if not log:
            return self.spark.createDataFrame([], self.schema)
        wanted = {str(b) for b in buckets}
        return self._read_parts([p for p in log[-1]["parts"] if self._bucket_name(p) in wanted])

    def commit_buckets(
        self,
        rows: DataFrame,
        buckets: list[int],
        *,
        batch_id: int | None = None,
        source: str | None = None,
        count_where: str | None = None,
    ) -> int:
        """Publish a version where ``buckets`` hold exactly ``rows`` and every other bucket is unchanged.

        ``rows`` must only hold keys of those buckets.
        """
        log = self._log()
        version = (log[-1]["version"] if log else 0) + 1
        replaced = {str(b) for b in buckets}
        previous = log[-1] if log else {"parts": [], "bucket_rows": {}}
        kept_parts = [p for p in previous["parts"] if self._bucket_name(p) not in replaced]
        counts = {b: n for b, n in previous.get("bucket_rows", {}).items() if b not in replaced}
        written = self._write_buckets(rows, version, count_where)
        for bucket, (folder, n) in written.items():
            kept_parts.append(folder)
            counts[bucket] = n
        return self._publish(version, kept_parts, sum(counts.values()), batch_id, source, bucket_rows=counts)
