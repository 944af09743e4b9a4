"""Reports over hand-written rows (all made up for these tests), with the expected rows typed out."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.operators import capture as X
from tidemark.plans import reports

UTC = dt.timezone.utc
FOLDER = "gs://lake/cdc-staging/public_products/2031/05/06/"
CHANGE = "file_path string, line_no long, id long, seq long"


def at(hour, minute=0):
    return dt.datetime(2031, 5, 6, hour, minute, tzinfo=UTC)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def write(spark, folder, **frames):
    for name, (data, schema) in frames.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_late_changes(spark):
    changes = spark.createDataFrame(
        [("a", 1, 7, 50), ("a", 2, 8, 10), ("b", 1, 7, 40), ("b", 2, 7, 60), ("c", 1, 7, 55), ("c", 2, 8, 10), ("c", 3, 7, None), ("unlisted", 1, 7, 1)],
        CHANGE,
    )
    order = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "file_path string, file_rank int")
    assert rows(X.late_changes(changes, order)) == [("b", 1, 7, 40, 50), ("c", 1, 7, 55, 60)]


def test_capture_latency(spark):
    stamps = ["2031-05-06T10:00:00Z", "2031-05-06T12:30:00.5+02:00", "yesterday", None]
    lines = spark.createDataFrame([("a", n, json.dumps({"source_timestamp": s})) for n, s in enumerate(stamps)] + [("b", 1, "{}")], "file_path string, line_no long, line string")
    objects = spark.createDataFrame([("a", at(11)), ("b", at(11))], "path string, modification_time timestamp")
    assert rows(X.capture_latency(lines, objects)) == [("a", 2, 1799.5, 3600.0)]


def test_reconcile(spark):
    schema = "id long, name string"
    source = spark.createDataFrame([(1, "same"), (2, "old"), (3, "gone"), (5, None), (6, "twice")], schema)
    target = spark.createDataFrame([(1, "same"), (2, "new"), (4, "stray"), (5, None), (6, "twice"), (6, "twice"), (None, "no key")], schema)
    assert rows(X.reconcile(source, target)) == sorted(
        [(1, 1, 1, "equal"), (2, 1, 1, "different"), (3, 1, 0, "missing"), (4, 0, 1, "extra"), (5, 1, 1, "equal"), (6, 1, 2, "duplicate"), (None, 0, 1, "extra")],
        key=repr,
    )


def test_notification_backlog(spark, work_dir):
    def delivery(n, name, when):
        data = json.dumps({"bucket": "lake", "name": f"x/cdc-staging/{name}"}).encode()
        return (n, when, data, {"eventType": "OBJECT_FINALIZE"})

    names = ["public_products/a.jsonl", "public_products/b.jsonl", "public_products/b.jsonl", "public_products/c.jsonl", "public_products/d.jsonl", "public_categories/e.jsonl"]
    times = [at(8, 5), at(8, 59), at(10), at(9), at(9, 30), at(7)]
    path = "gs://lake/x/cdc-staging/public_products/"
    folder = write(
        spark,
        f"{work_dir}/tables",
        notifications=([delivery(n, *x) for n, x in enumerate(zip(names, times, strict=True))], "message_id long, publish_time timestamp, data binary, attributes struct<eventType:string>"),
        applied_files=([(path + "a.jsonl",), (path + "a.jsonl",), (path + "d.jsonl",)], "file_path string"),
        change_lines=([(path + f, n, "broken") for f in ("a.jsonl", "b.jsonl") for n in (1, 2, 3)], "file_path string, line_no long, line string"),
    )
    assert rows(reports.notification_backlog(spark, folder).withColumn("publish_hour", F.hour("publish_hour"))) == [(8, 2, 1, 3, 0), (9, 2, 1, 0, 1)]


def test_schema_drift(spark, work_dir):
    lines = ['{"payload": {"id": 1, "Name": "x", "tags": [1], "price": 1.5}}', '{"payload": {"id": "1", "name": null, "more": {"a": true}, "on": false}}', '{"payload": 3}', "broken"]
    folder = write(spark, f"{work_dir}/tables", change_lines=([(f"{FOLDER}{n}.jsonl", 1, line) for n, line in enumerate(lines)], "file_path string, line_no long, line string"))
    got = {(r.field, r.json_type): (r.n_lines, r.first_file[-7:], r.in_target) for r in reports.schema_drift(spark, folder).collect()}
    assert got == {
        ("id", "number"): (1, "0.jsonl", True),
        ("Name", "string"): (1, "0.jsonl", False),
        ("tags", "array"): (1, "0.jsonl", False),
        ("price", "number"): (1, "0.jsonl", True),
        ("id", "string"): (1, "1.jsonl", True),
        ("name", "null"): (1, "1.jsonl", True),
        ("more", "object"): (1, "1.jsonl", False),
        ("on", "boolean"): (1, "1.jsonl", False),
    }
