"""Versions of a table to which files of changes were applied one after another (all rows are made up for these tests)."""

import pytest

from tidemark.operators import history as H
from tidemark.operators import latency as L
from tidemark.operators import stateful as S

CHANGE = "id long, op string, name string, seq long, file_path string, line_no long"


@pytest.fixture()
def target(spark):
    return spark.createDataFrame([(1, "one"), (2, "two"), (2, "two again"), (None, "keyless")], "id long, name string")


@pytest.fixture()
def changes(spark):
    return spark.createDataFrame(
        [
            (1, "UPDATE", "uno", 50, "a", 1),
            (3, "INSERT", "three", 10, "a", 2),
            (3, "INSERT", "three", 10, "a", 2),
            (1, "UPDATE", "late", 40, "b", 1),
            (2, "DELETE", None, 60, "b", 2),
            (2, "UPDATE", "too late", 55, "c", 1),
            (3, "UPDATE", "tres", None, "c", 2),
            (1, "DELETE", None, 70, "c", 3),
            (9, "INSERT", "unlisted", 99, "unlisted", 1),
        ],
        CHANGE,
    )


def names(state):
    return sorted(r["name"] for r in S.visible(state).collect())


def sizes(rows, versions):
    return [tuple(r) for r in H.version_sizes(rows, versions).orderBy("version").collect()]


def test_each_version_reads_back(spark, target, changes):
    batches = spark.createDataFrame([("a", 2), ("b", 3), ("c", 4)], "file_path string, version int")
    rows = H.rows_by_version(target, changes, batches).persist()
    assert names(H.at_version(rows, 1)) == ["keyless", "one", "two", "two again"]
    assert names(H.at_version(rows, 2)) == ["keyless", "three", "two", "two again", "uno"]
    assert names(H.at_version(rows, 3)) == ["keyless", "three", "uno"]
    assert names(H.at_version(rows, 4)) == names(H.at_version(rows)) == ["keyless", "three"]
    tombstones = H.at_version(rows).where("deleted").select("id", "seq", "change_file", "change_line")
    assert sorted(map(tuple, tombstones.collect())) == [(1, 70, "c", 3), (2, 60, "b", 2)]


def test_order_and_replays_do_not_matter(spark, target, changes):
    for batches in ([("c", 2), ("b", 3), ("a", 4)], [("a", 2), ("a", 3), ("b", 4), ("b", 5), ("c", 6), ("c", 7)]):
        rows = H.rows_by_version(target, changes, spark.createDataFrame(batches, "file_path string, version int"))
        assert names(H.at_version(rows)) == ["keyless", "three"]


def test_sizes_across_blocks_and_after_dropping_versions(spark, target, changes, monkeypatch):
    monkeypatch.setattr(H, "VERSIONS_PER_BLOCK", 2)
    batches = spark.createDataFrame([("a", 2), ("b", 3), ("c", 4)], "file_path string, version int")
    versions = spark.createDataFrame([(1,), (2,), (3,), (4,)], "version int")
    rows = H.rows_by_version(target, changes, batches).persist()
    assert sizes(rows, versions) == [(1, 4), (2, 5), (3, 3), (4, 2)]
    kept = H.drop_versions(rows, 3)
    assert sizes(kept, versions.where("version >= 3")) == [(3, 3), (4, 2)]
    assert names(H.at_version(kept, 3)) == names(H.at_version(rows, 3))
    assert H.at_version(kept, 2).count() == 0


def test_no_changes(spark, target, changes):
    batches = spark.createDataFrame([], "file_path string, version int")
    rows = H.rows_by_version(target, changes, batches)
    assert names(H.at_version(rows)) == ["keyless", "one", "two", "two again"]


def test_rows_that_each_version_adds_and_removes(spark):
    target = spark.createDataFrame([(1, "same"), (1, "same"), (2, "old")], "id long, name string")
    changes = spark.createDataFrame(
        [(1, "UPDATE", "same", 1, "a", 1), (2, "UPDATE", "new", 1, "a", 2), (2, "INSERT", "new", 2, "b", 1), (2, "DELETE", None, 3, "c", 1)], CHANGE
    )
    batches = spark.createDataFrame([("a", 2), ("b", 3), ("c", 4)], "file_path string, version int")
    feed = H.row_changes(H.rows_by_version(target, changes, batches)).persist()
    expected = [(2, "added", 2, "new"), (2, "removed", 1, "same"), (2, "removed", 2, "old"), (4, "removed", 2, "new")]
    assert sorted(map(tuple, feed.collect())) == expected
    assert sorted(map(tuple, H.row_changes(H.rows_by_version(target, changes, batches), since=2).collect())) == expected[3:]


def test_daily_figures(spark):
    target = spark.createDataFrame([(1, "one", 0.1), (2, "two", None)], "id long, name string, price double")
    changes = spark.createDataFrame(
        [
            (1, "UPDATE", "renamed", 0.1, 1, "f", 1, "mon"),
            (3, "INSERT", "dear", 1e30, 2, "f", 2, "mon"),
            (3, "DELETE", None, None, 3, "f", 3, "tue"),
            (2, "UPDATE", "two", 0.3, 4, "f", 4, "tue"),
            (9, "DELETE", None, None, 5, "f", 5, "wed"),
        ],
        "id long, op string, name string, price double, seq long, file_path string, line_no long, day string",
    )
    days = spark.createDataFrame([("mon", 2), ("tue", 3), ("wed", 4)], "day string, version int")
    figures = H.daily_figures(H.rows_by_version(target, changes, days, batch="day"), days)
    assert sorted(map(tuple, figures.collect())) == [("mon", 3, 1, 0, 0, 5e29), ("tue", 2, 0, 1, 1, 0.2), ("wed", 2, 0, 0, 0, 0.2)]


def test_latency_quantiles_and_pending_changes(spark):
    lines = [("early" if n % 2 else "late", f"change {n}", 0, "mon") for n in range(1, 101)]
    lines += [("late", "change 1", 0, "mon"), ("never", "pending", 0, "mon"), ("never", "pending too", 0, "tue")]
    applied = [("early", 1.25), ("early", 9.0), ("late", 1.5)]
    files = spark.createDataFrame(applied, "file_path string, at double").selectExpr("file_path", "timestamp_micros(bigint(at * 1e6)) as applied_at")
    got = L.sync_latency(spark.createDataFrame(lines, "file_path string, line string, made_us long, day string"), files)
    assert sorted(map(tuple, got.collect())) == [("mon", 100, 1, 1.25, 1.5, 1.5), ("tue", 0, 1, None, None, None)]
