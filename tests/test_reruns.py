"""Jobs run again on their own work folder, and inputs laid out in unusual but valid ways."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions import conversions as C
from tidemark.functions import jsonfields as J
from tidemark.plans import apply, capture, notify
from tidemark.sources import tables
from tidemark.sources.notifications import NOTIFICATION_SCHEMA, file_reader, notification_stream


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job", [apply.batch_apply_change_log, apply.apply_categories_changes, capture.backfill_target_table])
def test_second_run_gives_the_same_rows(spark, data_root, work_dir, job):
    source = f"{data_root}/sf0.001"
    assert rows(job(spark, source, work_dir)) == rows(job(spark, source, work_dir))


def test_notified_apply_goes_on_after_a_restart(spark, data_root, work_dir):
    """Half of the notifications first, then the rest as more files of the same table."""
    source, copy = f"{data_root}/sf0.001", f"{work_dir}/tables"
    for name in ("mirror_products", "change_lines"):
        tables.read_table(spark, source, name).write.parquet(tables.table_path(copy, name))
    sent = tables.read_table(spark, source, "notifications")
    first = sent.where("message_id % 2 = 0")
    first.repartition(3).write.parquet(tables.table_path(copy, "notifications"))
    once = rows(notify.stream_apply_notified_files(spark, copy, f"{work_dir}/job"))
    assert once == rows(notify.stream_apply_notified_files(spark, copy, f"{work_dir}/job"))
    sent.where("message_id % 2 = 1").repartition(2).write.mode("append").parquet(tables.table_path(copy, "notifications"))
    whole = rows(notify.stream_apply_notified_files(spark, copy, f"{work_dir}/job"))
    assert whole != once and whole == rows(notify.stream_apply_notified_files(spark, source))
    assert notify.notification_stream(spark, copy).count() == sent.count()


def test_only_a_single_object_is_parsed(spark):
    lines = ['{"a":1}', ' {"a":{"b":[1]}} ', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1} , }', '{"a":1}]', "[1]", "null", "", '{"a":', '{"a":1},"end of line"]']
    parsed = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, x string").select("i", J.parse_object(F.col("x")).isNotNull().alias("ok"))
    assert [r.i for r in parsed.orderBy("i").collect() if r.ok] == [0, 1]


def test_text_with_a_final_newline_is_no_number_or_time(spark):
    row = spark.createDataFrame([("12.5\n", "2026-03-02T00:00:00Z\n", 9007199254999999999)], "n string, t string, k long")
    got = row.select(C.numeric_text_to_double(row.n), C.iso_to_instant(row.t), C.range_number(row.k, 1_000_000), C.range_number(-row.k, 1_000_000)).first()
    assert tuple(got) == (None, None, 9007199254999, -9007199255000)
