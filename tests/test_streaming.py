import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from tidemark.operators import envelope as E
from tidemark.operators import merge as M
from tidemark.operators import stateful as S
from tidemark.schemas import TARGET_SCHEMA
from tidemark.sources import notifications as N
from tidemark.sources import staging

COLS = ["id", "name", "price", "updated_at"]
T0 = dt.datetime(2026, 1, 1)
BASE = [(7, "old", 1.0, T0), (8, "keep", 2.0, T0), (None, "nokey", 3.0, T0), (8, "keep", 2.0, T0)]


def change(op, key, seq, **payload):
    """A change line; values are made up for the test."""
    return json.dumps({"source_metadata": {"change_type": op, "seq": seq}, "payload": {"id": key, **payload}})


# Files in landing order: late and repeated changes, broken lines, another table's file.
FILES = {
    "public_products/2026/03/02/a.jsonl": [
        change("INSERT", 1, 10, name="one", price="1.50", updated_at="2026-03-02T00:00:00Z"),
        change("UPDATE", 7, 12, name="seven", price=7.0),
        "{broken",
    ],
    "public_products/2026/03/02/b.jsonl": [change("DELETE", 7, 20), ""],
    "public_products/2026/03/03/c.jsonl": [
        change("UPDATE", 7, 15, name="late"),
        change("UPDATE", 1, 11, name="one-b", updated_at="2026-03-03 01:02:03.5"),
    ],
    "public_products/2026/03/03/d.jsonl": [change("UPDATE", 1, 11, name="one-b", updated_at="2026-03-03 01:02:03.5")],
    "public_products/2026/03/04/e.jsonl": ["[1]", change("insert", 9, 30)],
    "public_categories/2026/03/04/f.jsonl": [change("INSERT", 1, 99, label="other table")],
    "public_products/2026/03/04/g.jsonl.tmp": [change("INSERT", 5, 99)],
}


def lay_out(work_dir: str, names) -> str:
    """Write the named files under <work>/cdc-staging, one second apart in landing order."""
    local = work_dir.replace("file://", "").replace("file:", "")
    root = f"{local}/cdc-staging"
    start = time.time() - 600
    for i, name in enumerate(names):
        path = f"{root}/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(FILES[name]) + "\n")
        os.utime(path, (start + i, start + i))
    return root


def expected(spark, root):
    lines = staging.read_change_files(spark, root)
    target = spark.createDataFrame(BASE, TARGET_SCHEMA)
    return brute.bag(tuple(r) for r in M.apply_changes(target, E.parse_changes(lines)).collect())


def test_lines_are_numbered_across_file_splits(spark, work_dir):
    # Made-up lines of uneven length, in files whose names hold a space and a plus sign.
    texts = {f"{name}.jsonl": [f"{name} {i} " + "x" * (i * 37 % 90) for i in range(n)] for name, n in [("a b", 400), ("c+d", 150), ("e", 1), ("f", 0)]}
    folder = f"{work_dir}/split".removeprefix("file:")
    os.makedirs(folder)
    for name, lines in texts.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\r\n" for line in lines))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        frame = staging.read_change_files(spark, folder)
        got = sorted((r["file_path"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in frame.collect())
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert got == sorted((name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1))


class Boom(RuntimeError):
    pass


def test_notifications_drive_reads_of_the_announced_files(spark, work_dir):
    # Deliveries made up for the test; one announces a file removed before it was read.
    root = lay_out(work_dir, list(FILES))
    bucket = root[: -len("/cdc-staging")]
    names = ["cdc-staging/public_products/2026/03/02/a.jsonl", "cdc-staging/public_products/2026/03/03/c.jsonl",
             "cdc-staging/public_products/2026/03/02/gone.jsonl", "cdc-staging/public_products/2026/03/02/a.jsonl"]
    # The marker needs a slash before it, so the laid-out folder is announced one level up.
    rows = [(i, T0, bytearray(json.dumps({"bucket": bucket.rsplit("/", 1)[0], "name": bucket.rsplit("/", 1)[1] + "/" + n}).encode()),
             ("b", "OBJECT_FINALIZE", "1", "JSON_API_V1")) for i, n in enumerate(names)]
    batch = spark.createDataFrame(rows, N.NOTIFICATION_SCHEMA)
    resolve = N.file_reader(spark, folder="/public_products/", scheme="file://")
    got = sorted((r["file_path"].rsplit("/", 1)[-1], r["line_no"]) for r in resolve(batch).collect())
    assert got == [("a.jsonl", 1), ("a.jsonl", 2), ("a.jsonl", 3), ("c.jsonl", 1), ("c.jsonl", 2)]
