import datetime as dt
import os


from pyspark.sql import functions as F
from tidemark.operators import envelope as E
from tidemark.sinks import fs
from tidemark.sinks.partitioned import PartitionedTarget
from tidemark.sinks.snapshots import BucketedStore, SnapshotStore
from tidemark.schemas import TARGET_COLUMNS, TARGET_SCHEMA
from tidemark.sources import staging

T0 = dt.datetime(2026, 3, 1, 12, 0, 0, 123456)


def frame(spark, rows):
    return spark.createDataFrame(rows, TARGET_SCHEMA)


def test_versions_append_time_travel_and_prune(spark, work_dir):
    store = SnapshotStore(spark, f"{work_dir}/t", TARGET_SCHEMA)
    assert store.read().count() == 0 and store.latest_version() == 0
    v1 = store.commit(frame(spark, [(1, "a", 1.0, T0), (None, "n", None, None)]), source="initial")
    v2 = store.commit(frame(spark, [(2, "b", 2.0, T0)]), source="append", append=True)
    v3 = store.commit(frame(spark, [(3, "c", 3.0, T0)]), batch_id=7, source="replace")
    assert (v1, v2, v3) == (1, 2, 3)
    assert sorted(r["id"] or 0 for r in store.read(1).collect()) == [0, 1]
    assert sorted(r["id"] or 0 for r in store.read(2).collect()) == [0, 1, 2]
    assert [r["id"] for r in store.read().collect()] == [3]
    other = SnapshotStore(spark, f"{work_dir}/t", TARGET_SCHEMA)
    assert other.latest_version() == 3 and other.last_batch_id() == 7
    assert [tuple(r) for r in other.versions().select("version", "n_rows").orderBy("version").collect()] == [
        (1, 2),
        (2, 3),
        (3, 1),
    ]
    assert store.prune(keep=2) == [1]
    assert [r["version"] for r in SnapshotStore(spark, f"{work_dir}/t", TARGET_SCHEMA).versions().collect()] == [2, 3]
    # version 2 still lists version 1's data folder, so that folder must survive
    assert sorted(r["id"] or 0 for r in store.read(2).collect()) == [0, 1, 2]
    assert store.prune(keep=1) == [2]
    assert not fs.exists(spark, f"{work_dir}/t/data/v=00000001")
    assert [r["id"] for r in store.read().collect()] == [3]


def test_partitioned_target_rewrites_only_touched_buckets(spark, work_dir):
    rows = [(1, "a", 1.0, T0), (2, "b", 1.0, T0), (1500, "c", 1.0, T0), (3100, "d", 1.0, T0), (None, "n", 1.0, T0)]
    target = PartitionedTarget(spark, f"{work_dir}/p", TARGET_COLUMNS, width=1000)
    target.create(frame(spark, rows))
    root = target.root.replace("file:", "")
    untouched = sorted(os.listdir(f"{root}/bucket=3"))
    before = {n: os.path.getmtime(f"{root}/bucket=3/{n}") for n in untouched}
    line = '{{"source_metadata":{{"change_type":"{op}","seq":1}},"payload":{{"id":{id}}}}}'
    lines = spark.createDataFrame(
        [
            ("gs://b/cdc-staging/public_products/f.jsonl", 1, line.format(op="DELETE", id=1500)),
            ("gs://b/cdc-staging/public_products/f.jsonl", 2, line.format(op="UPDATE", id=2)),
            ("gs://b/cdc-staging/public_products/f.jsonl", 3, line.format(op="INSERT", id=7200)),
        ],
        "file_path string, line_no long, line string",
    )
    emptied = target.apply(E.parse_changes(lines))
    assert emptied == [1]
    got = sorted((r["bucket"], r["id"], r["name"]) for r in target.read().collect() if r["id"] is not None)
    assert got == [(0, 1, "a"), (0, 2, None), (3, 3100, "d"), (7, 7200, None)]
    assert not os.path.exists(f"{root}/bucket=1")
    assert {n: os.path.getmtime(f"{root}/bucket=3/{n}") for n in untouched} == before
    assert sum(1 for r in target.read().collect() if r["id"] is None) == 1
    later = PartitionedTarget(spark, target.root, TARGET_COLUMNS, width=1000)
    gone = E.parse_changes(lines.limit(1).selectExpr("file_path", "line_no", "replace(line, '1500', '3100') AS line"))
    assert later.apply(gone) == [3] and later.read().where("bucket = 3").isEmpty()


def test_bucketed_store_rewrites_only_touched_buckets(spark, work_dir):
    store = BucketedStore(spark, f"{work_dir}/b", TARGET_SCHEMA, "id", width=10)
    store.commit(frame(spark, [(1, "a", 1.0, T0), (15, "b", 1.0, T0), (27, "c", 1.0, T0), (None, "n", 1.0, T0)]))
    first = set(store._log()[-1]["parts"])
    store.commit_buckets(frame(spark, [(12, "x", 2.0, T0)]), [1, 2])
    parts = set(store._log()[-1]["parts"])
    kept = first & parts
    assert {p.rsplit("=", 1)[-1] for p in kept} == {"0", "__HIVE_DEFAULT_PARTITION__"}
    assert {p.rsplit("=", 1)[-1] for p in parts - kept} == {"1"}
    got = sorted((r["id"] if r["id"] is not None else -1, r["name"]) for r in store.read().collect())
    assert got == [(-1, "n"), (1, "a"), (12, "x")]
    assert sorted(r["id"] or -1 for r in store.read(1).collect()) == [-1, 1, 15, 27]
    assert [tuple(r) for r in store.versions().select("version", "n_rows").collect()] == [(1, 4), (2, 3)]
    assert sorted(r["id"] for r in store.read_buckets([1]).collect()) == [12]
    store.prune(keep=1)
    assert sorted(r["id"] or -1 for r in store.read().collect()) == [-1, 1, 12]


def test_a_version_without_its_commit_record_is_never_read(spark, work_dir):
    store = SnapshotStore(spark, f"{work_dir}/c", TARGET_SCHEMA)
    store.commit(frame(spark, [(1, "a", 1.0, T0)]))
    # A crash after writing version 2's data but before publishing its commit record.
    frame(spark, [(2, "half", 2.0, T0)]).write.parquet(f"{work_dir}/c/data/v=00000002")
    reader = SnapshotStore(spark, f"{work_dir}/c", TARGET_SCHEMA)
    assert reader.latest_version() == 1
    assert [r["id"] for r in reader.read().collect()] == [1]
    # The retry writes version 2 again, replacing the orphaned folder.
    assert reader.commit(frame(spark, [(3, "c", 3.0, T0)])) == 2
    assert [r["id"] for r in SnapshotStore(spark, f"{work_dir}/c", TARGET_SCHEMA).read().collect()] == [3]


def test_partitioned_target_when_every_touched_bucket_empties(spark, work_dir):
    target = PartitionedTarget(spark, f"{work_dir}/q", TARGET_COLUMNS, width=10)
    target.create(frame(spark, [(1, "a", 1.0, T0), (25, "b", 1.0, T0)]))
    line = '{"source_metadata":{"change_type":"DELETE","seq":1},"payload":{"id":1}}'
    lines = spark.createDataFrame(
        [("gs://b/cdc-staging/public_products/f.jsonl", 1, line)], "file_path string, line_no long, line string"
    )
    assert target.apply(E.parse_changes(lines)) == [0]
    assert [r["id"] for r in target.read().collect()] == [25]


def test_hash_buckets_spread_clustered_keys_and_keep_results(spark, work_dir):
    rows = [(k, f"n{k}", 1.0, T0) for k in range(1000, 1064)] + [(None, "nokey", 0.0, T0)]
    store = BucketedStore(spark, f"{work_dir}/h", TARGET_SCHEMA, "id", hash_buckets=8)
    store.commit(frame(spark, rows))
    per_bucket = store.read().groupBy(store.bucket_of(F.col("id")).alias("b")).count().collect()
    assert len([r for r in per_bucket if r["b"] is not None]) == 8
    touched = [r["b"] for r in frame(spark, [(1001, "x", 2.0, T0)]).select(store.bucket_of(F.col("id")).alias("b")).collect()]
    keep = store.read_buckets(touched).filter(F.col("id") != 1001)
    store.commit_buckets(keep.unionByName(frame(spark, [(1001, "x", 2.0, T0)])), touched)
    got = {r["id"]: r["name"] for r in store.read().collect()}
    assert len(got) == 65 and got[1001] == "x" and got[1063] == "n1063" and got[None] == "nokey"
