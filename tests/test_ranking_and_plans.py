import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators import capture as X
from tidemark.operators import envelope as E
from tidemark.operators import ranking
from tidemark.plans import apply, catalog, parsing, reports
from tidemark.sources import tables


def test_rank_rows_matches_sql_rank_with_ties_and_nulls(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for _ in range(400):
        ts = None if rng.random() < 0.1 else base + dt.timedelta(minutes=rng.randint(0, 30))
        key = None if rng.random() < 0.1 else rng.randint(0, 20)
        rows.append((key, ts))
    df = spark.createDataFrame(rows, "id long, updated_at timestamp").repartition(5)
    order = [F.col("updated_at").desc_nulls_last(), F.col("id").asc_nulls_last()]
    got = sorted((r["pos"], r["id"] if r["id"] is not None else -1, r["updated_at"] or base) for r in
                 ranking.rank_rows(df, ["updated_at", "id"], order, "pos").collect())

    def sort_key(r):
        k, ts = r
        return (ts is None, -(ts - base).total_seconds() if ts else 0, k is None, k if k is not None else 0)

    ordered = sorted(rows, key=sort_key)
    expected = []
    for i, r in enumerate(ordered):
        pos = next(j for j, o in enumerate(ordered) if sort_key(o) == sort_key(r)) + 1
        expected.append((pos, r[0] if r[0] is not None else -1, r[1] or base))
    assert got == sorted(expected)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    """The plan adaptive execution settled on, after running ``df``."""
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


def test_apply_runs_without_python_or_cartesian_products(spark, data_root):
    plan = _final_plan(apply.apply_changes(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    # both branches need the winners; the second reuses the first one's shuffle,
    # so each change line is parsed once
    assert "ReusedExchange" in plan
    assert plan.count("parseJson") == 1


def test_parsing_parses_each_line_once(spark, data_root):
    plan = _plan(parsing.parse_change_events(spark, f"{data_root}/sf0.001"))
    assert plan.count("parseJson") == 1
    assert "PushedFilters: [IsNotNull(file_path), StringEndsWith(file_path,.jsonl)" in plan


def test_lookup_filter_reaches_the_scan(spark, data_root):
    plan = _plan(catalog.lookup_by_key(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,4100)]" in plan


def test_approx_keys_per_day_within_tolerance(spark, data_root):
    changes = E.parse_changes(tables.change_lines(spark, f"{data_root}/sf0.01"))
    approx = {r["day"]: r["approx_keys"] for r in X.approx_keys_per_day(changes, "/public_products/").collect()}
    day = F.to_date(F.regexp_extract("file_path", r"/public_products/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1), "yyyy/MM/dd")
    exact = {r["day"]: r["n"] for r in changes.groupBy(day.alias("day")).agg(F.count_distinct("id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_catalog_set_up_keeps_the_rows_of_an_existing_mirror(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    mirror = tables.read_table(spark, tables_dir, "mirror_products").select("id", "name", "price", "updated_at")
    for set_up in (catalog.create_table, catalog.create_namespace):
        set_up(spark, tables_dir).collect()
        named = spark.table(f"{catalog.CATALOG}.{catalog.NAMESPACE}.{catalog.TABLE}")
        assert named.count() == mirror.count() and named.exceptAll(mirror).isEmpty()


def test_payload_fields_are_counted_without_sorting_them(spark, data_root):
    plan = _plan(reports.schema_drift(spark, f"{data_root}/sf0.001"))
    # The part that reads the lines stands below the plan's last exchange of counts.
    counting = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "Generate explode" in counting
    assert "HashAggregate" in counting
    assert "Sort" not in counting
