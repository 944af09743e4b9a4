"""The archive of change lines, and files restored from lines (all lines are made up for these tests)."""

import datetime as dt

from tidemark.sinks.archive import LineArchive
from tidemark.sources import staging

A = "gs://lake/cdc-staging/public_products/2031/05/06/a.jsonl"
B = "gs://lake/cdc-staging/public_products/2031/05/07/b.jsonl"
C = "gs://lake/cdc-staging/public_shops/undated/c.jsonl"
LINES = [
    (A, 1, "sent once"),
    (A, 2, "sent again "),
    (B, 1, "sent again "),
    (B, 2, "sent again "),
    (B, 3, "sent again"),
    (C, 1, "sent again "),
    (C, 2, ""),
    ("gs://lake/elsewhere/d.jsonl", 1, "not staged"),
]
ARCHIVED = [
    ("public_products", dt.date(2031, 5, 6), A, 1, 1, "sent once"),
    ("public_products", dt.date(2031, 5, 7), B, 2, 3, "sent again "),
    ("public_products", dt.date(2031, 5, 7), B, 3, 1, "sent again"),
    ("public_shops", None, C, 1, 1, "sent again "),
    ("public_shops", None, C, 2, 1, ""),
]


def archived(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[2:4])


def test_runs_in_any_order_give_the_same_archive(spark, work_dir):
    lines = spark.createDataFrame(LINES, "file_path string, line_no long, line string")
    assert archived(LineArchive(spark, f"{work_dir}/once").add(lines)) == ARCHIVED
    several = LineArchive(spark, f"{work_dir}/several")
    assert several.read().count() == 0
    for path in (B, A, B, C):
        several.add(lines.where(lines.file_path == path))
    assert archived(several.read()) == ARCHIVED
    assert archived(several.add(lines)) == ARCHIVED


def test_unfinished_run_does_not_count(spark, work_dir):
    lines = spark.createDataFrame(LINES, "file_path string, line_no long, line string")
    archive = LineArchive(spark, f"{work_dir}/archive")
    archive.add(lines.where(lines.file_path == A))
    lines.write.parquet(f"{work_dir}/archive/run-2/lines")
    assert archive.latest() == 1
    assert archived(archive.add(lines)) == ARCHIVED
    assert archive.latest() == 3
