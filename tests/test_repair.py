"""Version history, missed files, corrections, quarantine and published tables, over rows made up for these tests."""

import datetime as dt
import json
import threading
import time

import pytest
from pyspark.sql import functions as F

from tidemark.functions.conversions import range_number
from tidemark.operators import envelope as E
from tidemark.operators import stateful as S
from tidemark.operators import versions as V
from tidemark.plans import catalog, repair, reports
from tidemark.schemas import LINE_SCHEMA, TARGET_SCHEMA
from tidemark.sinks import catalog as K
from tidemark.sources import notifications as N

DAY = "gs://lake/x/cdc-staging/public_products/2031/05/06/"
NOW = dt.datetime(2031, 5, 6, 10)


def line(op, key, seq=None, name=None, price=None, **extra):
    payload = {k: v for k, v in (("id", key), ("name", name), ("price", price)) if v is not None}
    return json.dumps({"source_metadata": {k: v for k, v in (("change_type", op), ("seq", seq)) if v is not None}, "payload": payload, **extra})


def tables(spark, folder, files, mirror=(), source=(), applied=()):
    """Write the tables that the jobs read; ``files`` maps a file's name to its lines."""
    lines = [(DAY + name, n, text) for name, texts in files.items() for n, text in enumerate(texts, 1)]
    frames = {
        "change_lines": spark.createDataFrame(lines, LINE_SCHEMA),
        "mirror_products": spark.createDataFrame([(*r, None) for r in mirror], TARGET_SCHEMA),
        "products_src": spark.createDataFrame([(*r, None) for r in source], "id long, name string, price double, updated_at timestamp").selectExpr(
            "id", "name", "cast(price as decimal(10,2)) as price", "cast(updated_at as timestamp_ntz) as updated_at"
        ),
        "applied_files": spark.createDataFrame([(DAY + a, 1, NOW) for a in applied], "file_path string, batch_id long, applied_at timestamp"),
    }
    for name, frame in frames.items():
        frame.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_versions_of_a_key_that_spans_many_ranges(spark, work_dir):
    schema = "id long, seq long, file_path string, line_no long, op string, name string"
    names = ["a", "a", "b", None, None, "b", "DELETE", "DELETE", "b", "c"]
    changes = [(7, seq, "f", seq, "DELETE" if (name := names[seq // 7 % 10]) == "DELETE" else "UPDATE", None if name == "DELETE" else name) for seq in range(700)]
    changes += [(7, None, "f", 1, "INSERT", "first"), (7, 3, "e", 9, "DELETE", None), (8, 5, "f", 1, "INSERT", "x"), (9, 5, "f", 1, "DELETE", None)]
    by_range = V.changes_by_range(spark.createDataFrame(changes + changes[:50], schema), f"{work_dir}/ranges", ranges=23)
    assert by_range.where("id = 7").select("part").distinct().count() > 10
    expected, last = [], None
    for key in (7, 8, 9):
        last, version = "DELETE", 0
        for _, seq, _, _, op, name in sorted((c for c in changes if c[0] == key and c[2] == "f"), key=lambda c: -1 if c[1] is None else c[1]):
            state = "DELETE" if op == "DELETE" else (name,)
            if state != last:
                if last != "DELETE":
                    expected[-1] = (*expected[-1][:4], seq, False)
                if state != "DELETE":
                    version += 1
                    expected.append((key, version, name, seq, None, True))
            last = state
    assert rows(V.key_versions(by_range, ["name"])) == sorted(expected, key=repr)


def test_missed_files_are_applied_once(spark, work_dir):
    files = {
        "a.jsonl": [line("INSERT", 1, 10, "one"), line("UPDATE", 2, 50, "newer"), line("DELETE", 4, 10)],
        "b.jsonl": [line("UPDATE", 1, 20, "one b"), line("UPDATE", 2, 40, "older"), line("INSERT", 3, 10, "three"), "{broken", line("DELETE", 5, 10), line("UPDATE", 6, 1, "six")],
    }
    data = tables(spark, f"{work_dir}/tables", files, mirror=[(4, "four", 1.0), (5, "five", 1.0), (6, "six", None), (6, "six", None), (None, "no key", None)], applied=["a.jsonl"])
    found = repair.catch_up_missed_files(spark, data, f"{work_dir}/job")
    assert rows(found) == sorted([(1, "changed", "one b", None, None), (3, "added", "three", None, None), (5, "removed", None, None, None), (6, "changed", "six", None, None)], key=repr)
    assert spark.read.parquet(f"{work_dir}/job/after-2/quarantine").count() == 1
    assert repair.catch_up_missed_files(spark, data, f"{work_dir}/job").count() == 0


def test_corrections_leave_nothing_to_correct(spark, work_dir):
    source = [(1, "same", 1.0), (2, "new \"text\" é", 2.5), (3, None, None), (5, "twice", 5.0)]
    mirror = [(1, "same", 1.0), (2, "old", 2.0), (4, "stray", None), (5, "twice", 5.0), (5, "twice", 5.0), (None, "no key", None)]
    data = tables(spark, f"{work_dir}/tables", {"a.jsonl": [line("UPDATE", 2, 10**12, "old", 2.0)]}, mirror, source)
    wanted = [("UPDATE", 2, 'new "text" é', 2.5, None), ("INSERT", 3, None, None, None), ("DELETE", 4, None, None, None), ("UPDATE", 5, "twice", 5.0, None)]
    assert rows(repair.repair_mirror(spark, data, f"{work_dir}/job")) == sorted(wanted, key=repr)
    assert rows(spark.read.parquet(f"{work_dir}/job/reconciliation-3").where("status <> 'equal'")) == [(None, 0, 1, "extra")]
    assert repair.repair_mirror(spark, data, f"{work_dir}/job").count() == 0


def test_each_cause_of_a_difference(spark, work_dir):
    lines = [
        line("UPDATE", 1, 10, "old"), line("UPDATE", 1, 20, "new", "12,50"), line("update", 1, 15, "new"),
        line("UPDATE", 2, 10, "old"), line("UPDATE", 2, 5, "x", "abc"),
        line("Insert", 3, 1, "three"), line("Insert", 4, None, "four"), line("UPDATE", 5, None, "old"), line("TRUNCATE", "5", 1),
    ]
    source = [(i, "new", None) for i in range(1, 7)]
    data = tables(spark, f"{work_dir}/tables", {"a.jsonl": lines}, [(6, "old", None), (None, "no key", None)], source)
    assert rows(repair.explain_differences(spark, data)) == sorted([
        (1, "different", "rejected", "bad_value"), (2, "different", "unexplained", None), (3, "missing", "rejected", "unknown_op"),
        (4, "missing", "untouched", None), (5, "different", "rejected", "unknown_op"), (6, "different", "untouched", None), (None, "extra", "untouched", None),
    ], key=repr)


def test_quarantined_changes_return_without_undoing_newer_ones(spark, work_dir):
    lines = [
        line("UPDATE", 1, 30, "newest"), line("update", 1, 20, "late"), line("Delete", 2, 5), line(None, 3, 5, "three", _metadata_change_type="insert"),
        line(" UPDATE", 4, 5, "padded"), line("ınsert", 4, 5, "dotless"), line("TRUNCATE", 4, 5), line("update", 4, 5, "x", "abc"), line("update", "x1", 5),
        line("odd", 5, 5, "five", _metadata_change_type="UPDATE"),
    ]
    data = tables(spark, f"{work_dir}/tables", {"a.jsonl": lines}, [(2, "two", None), (4, "four", None)])
    found = repair.replay_quarantine(spark, data, f"{work_dir}/job").select("line_no", "op", "id", "name", "applied")
    assert rows(found) == [(2, "UPDATE", 1, "late", False), (3, "DELETE", 2, None, True), (4, "INSERT", 3, "three", True)]
    store = repair._opened(spark, data, f"{work_dir}/job")
    assert store.latest_version() == 3
    assert rows(S.visible(store.read()).select("id", "name")) == [(1, "newest"), (3, "three"), (4, "four")]
    assert rows(spark.read.parquet(f"{work_dir}/job/quarantine").select("line_no")) == sorted([(n,) for n in range(5, 11)], key=repr)


def test_a_reader_sees_a_published_version_by_name_alone(spark, work_dir):
    parts = ("spark_catalog", "publish_test", "products")
    K.create_namespace(spark, *parts[:2])
    spark.createDataFrame([(1, "old", 1.0, None), (2, "kept", None, None)], TARGET_SCHEMA).write.parquet(f"{work_dir}/v1")
    K.create_published_table(spark, parts, TARGET_SCHEMA, work_dir, f"{work_dir}/v1")
    reader = spark.newSession()
    by_name = "SELECT id, name FROM publish_test.products ORDER BY id"
    assert rows(reader.sql(by_name)) == [(1, "old"), (2, "kept")]
    changes = E.parse_changes(spark.createDataFrame([(DAY + "a.jsonl", 1, line("UPDATE", 1, 5, "new")), (DAY + "a.jsonl", 2, line("INSERT", 3, 5, "more"))], LINE_SCHEMA))
    catalog.publish_changes(changes, parts, f"{work_dir}/v2")
    assert rows(reader.sql(by_name)) == [(1, "new"), (2, "kept"), (3, "more")]
    spark.sql("INSERT INTO publish_test.products (id, name) VALUES (4, 'by hand')")
    assert spark.table("publish_test.products").count() == 4


def test_table_format_is_a_parameter_and_names_left_by_others_are_taken_over(spark, work_dir):
    data = tables(spark, f"{work_dir}/tables", {}, [(1, "one", None)])
    name = K.quoted(catalog.CATALOG, catalog.NAMESPACE, catalog.TABLE)
    K.create_namespace(spark, catalog.CATALOG, catalog.NAMESPACE)
    K.forget(spark, (catalog.CATALOG, catalog.NAMESPACE, catalog.TABLE))
    spark.sql(f"CREATE TABLE {name} (other INT) USING csv LOCATION '{work_dir}/elsewhere'")
    assert catalog.create_table(spark, data, provider="orc").count() == 4
    assert spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Provider'").first()["data_type"] == "orc"
    assert rows(spark.table(name).select("id", "name")) == [(1, "one")]
    assert catalog.initialize_target_table(spark, data).count() == 2
    spark.sql(f"INSERT INTO {name} VALUES (3, 'by hand', 1.5, current_timestamp())")
    assert spark.table(name).count() == 3


def test_stored_bytes_and_changes_add_up(spark, work_dir):
    lines = [line("UPDATE", 1, s, f"n{s}") for s in range(5)] + [line("DELETE", 2, 1), line("DELETE", -1, 1), line("INSERT", -(2**63), 1, "least"), line("INSERT", 25, 1, "x")]
    data = tables(spark, f"{work_dir}/tables", {"a.jsonl": lines}, [(2, "two", None), (31, "quiet", None), (None, "no key", None)])
    found = reports.bucket_sizes(spark, data, width=10)
    assert found.where("n_bytes <= 0").count() == 0
    assert rows(found.drop("n_bytes")) == sorted(
        [(0, 1, 1, 6, 5), (-1, 0, 1, 1, 1), (-922337203685477581, 1, 0, 1, 1), (2, 1, 0, 1, 1), (3, 1, 0, 0, 0), (None, 1, 0, 0, 0)], key=repr
    )


def test_range_numbers_are_exact_at_the_ends(spark):
    keys = [-(2**63), -1_000_001, -1_000_000, -1, 0, 999_999, 1_000_000, 2**63 - 1, None]
    found = spark.createDataFrame([(k,) for k in keys], "k long").select("k", range_number(F.col("k"), 1_000_000)).collect()
    assert [r[1] for r in found] == [None if k is None else k // 1_000_000 for k in keys]


@pytest.mark.parametrize("setting", ["true", "false"])
def test_the_last_value_of_a_repeated_name_counts_in_any_session(spark, setting):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", setting)
    text = '{"source_metadata": {"change_type": "UPDATE", "seq": 1, "seq": 2}, "payload": {"id": 1, "id": 7, "name": "a", "name": "b"}}'
    parsed = E.parse_changes(spark.createDataFrame([(DAY + "a.jsonl", 1, text)], LINE_SCHEMA))
    assert rows(parsed.select("seq", "id", "name")) == [(2, 7, "b")]


def test_lines_of_few_announced_files_are_picked_by_the_scan(spark, work_dir):
    data = tables(spark, f"{work_dir}/tables", {"a.jsonl": [line("DELETE", 1)], "b.jsonl": [line("DELETE", 2)]})
    record = json.dumps({"bucket": "lake", "name": f"{DAY[len('gs://lake/'):]}a.jsonl"}).encode()
    batch = N.from_broker(spark.createDataFrame([(bytearray(record),)], "value binary"))
    found = N.lines_of_batch(spark.read.parquet(f"{data}/change_lines.parquet"), batch, "/public_products/")
    assert found.count() == 1
    assert "PushedFilters: [In(file_path" in found._jdf.queryExecution().toString() or "EqualTo(file_path" in found._jdf.queryExecution().toString()


def backfilled(spark, folder, *extra_lines, objects=("a.jsonl", "b.jsonl")):
    sent_again = {"read_method": "postgresql-backfill"}
    files = {
        "a.jsonl": [line("INSERT", 1, 10, "one"), line("INSERT", 2, 10, "two"), line("INSERT", 3, 10, "three"), line("DELETE", 4, 20)],
        "b.jsonl": [line("INSERT", 1, 100, "one", **sent_again), line("INSERT", 5, 150, "new"), *extra_lines],
    }
    tables(spark, folder, files, mirror=[(2, "two", 1.0), (6, "six", 1.0), (6, "six again", 1.0), (None, "keyless", 1.0)])
    listed = spark.createDataFrame([(DAY + name, NOW, 1) for name in objects], "path string, modification_time timestamp, length long")
    listed.write.parquet(f"{folder}/staged_objects.parquet")
    return folder


def test_sweep_removes_rows_that_a_backfill_left_out(spark, work_dir):
    folder = backfilled(spark, f"{work_dir}/tables")
    swept = repair.sweep_after_backfill(spark, folder, work_dir=f"{work_dir}/job").select("id", "name", "last_seq", "removed")
    assert rows(swept) == [(2, "two", 10, True), (3, "three", 10, True), (6, "six again", None, True), (6, "six", None, True)]
    store = repair._opened(spark, folder, f"{work_dir}/job")
    assert {r["name"] for r in S.visible(store.read()).collect()} == {"one", "new", "keyless"}
    late = spark.createDataFrame([("z", 1, 99, "UPDATE", 6, "late", 1.0, None)], "file_path string, line_no long, seq long, op string, id long, name string, price double, updated_at timestamp")
    assert S.visible(S.apply_with_state(store.read(), late)).where("id = 6").count() == 0
    assert repair.sweep_after_backfill(spark, folder, work_dir=f"{work_dir}/job").count() == 0


@pytest.mark.parametrize("gap", ["rejected", "compressed"])
def test_sweep_keeps_all_rows_after_an_incomplete_backfill(spark, work_dir, gap):
    rejected = [line("UPSERT", 2, 100, "two", read_method="postgresql-backfill")] if gap == "rejected" else []
    objects = ["b.jsonl", "c.jsonl.gz"] if gap == "compressed" else ["b.jsonl"]
    folder = backfilled(spark, f"{work_dir}/tables", *rejected, objects=objects)
    swept = repair.sweep_after_backfill(spark, folder, work_dir=f"{work_dir}/job")
    assert rows(swept.select("id", "removed")) == [(2, False), (3, False), (6, False), (6, False)]
    assert S.visible(repair._opened(spark, folder, f"{work_dir}/job").read()).count() == 6 + 1


def test_no_backfill_leaves_nothing_to_sweep(spark, work_dir):
    folder = tables(spark, f"{work_dir}/tables", {"a.jsonl": [line("INSERT", 1, 10, "one")]}, mirror=[(2, "two", 1.0)])
    spark.createDataFrame([], "path string, modification_time timestamp, length long").write.parquet(f"{folder}/staged_objects.parquet")
    assert repair.sweep_after_backfill(spark, folder, work_dir=f"{work_dir}/job").count() == 0
