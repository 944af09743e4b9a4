import datetime as dt
import json
import random

import pytest

import brute
from tidemark.operators import envelope as E
from tidemark.operators import history as H
from tidemark.operators import merge as M
from tidemark.operators import stateful as S
from tidemark.sources import staging, tables

COLS = ["id", "name", "price", "updated_at"]
P = "gs://b/cdc-staging/cdc-staging/public_products/2026/03/02/"


def target_frame(spark, rows):
    return spark.createDataFrame(rows, "id long, name string, price double, updated_at timestamp")


def change(op, key, seq=None, **payload):
    """A change line; values are made up for the test."""
    return json.dumps({"source_metadata": {"change_type": op, "seq": seq}, "payload": {"id": key, **payload}})


def changes_frame(spark, files):
    """``files``: {file name: [line, ...]} -> parsed valid changes."""
    rows = [(P + name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    return E.parse_changes(lines)


T0 = dt.datetime(2026, 1, 1)
BASE = [(7, "old", 1.0, T0)]


def rows_of(df):
    return brute.bag(tuple(r[c] for c in COLS) for r in df.collect())


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_apply_matches_brute_force(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    target = tables.read_table(spark, d, "mirror_products").select(*COLS)
    changes = E.parse_changes(tables.change_lines(spark, d))
    valid, _ = brute.parse([tuple(r) for r in tables.change_lines(spark, d).collect()])
    base = [tuple(r) for r in target.collect()]
    assert rows_of(M.apply_changes(target, changes)) == brute.bag(brute.apply_latest(base, valid))
    assert rows_of(M.apply_literal(target, changes)) == brute.bag(brute.apply_literal(base, valid))


def test_latest_per_key_breaks_ties_by_path_then_line(spark):
    files = {
        "a.jsonl": [change("UPDATE", 1, 5, name="a1"), change("UPDATE", 1, 5, name="a2")],
        "b.jsonl": [change("UPDATE", 1, 5, name="b1"), change("UPDATE", 2, None, name="n"), change("UPDATE", 2, 1, name="s")],
    }
    got = {r["id"]: r["name"] for r in M.latest_per_key(changes_frame(spark, files)).collect()}
    assert got == {1: "b1", 2: "s"}


def test_two_upserts_of_one_key(spark):
    ch = changes_frame(spark, {"f.jsonl": [change("UPDATE", 7, 1, price=2.0), change("UPDATE", 7, 2, price=3.0)]})
    target = target_frame(spark, BASE)
    assert rows_of(M.apply_changes(target, ch)) == brute.bag([(7, None, 3.0, None)])
    assert rows_of(M.apply_literal(target, ch)) == brute.bag([(7, None, 2.0, None), (7, None, 3.0, None)])


def test_upsert_then_delete_in_one_batch(spark):
    lines = [change("INSERT", 1004, 1, price=77.7), change("UPDATE", 1004, 2, price=88.8), change("DELETE", 1004, 3)]
    ch = changes_frame(spark, {"f.jsonl": lines})
    target = target_frame(spark, BASE)
    assert rows_of(M.apply_changes(target, ch)) == brute.bag(BASE)
    assert sum(1 for r in M.apply_literal(target, ch).collect() if r["id"] == 1004) == 2


def test_key_zero_is_a_real_key_except_in_literal_mode(spark):
    ch = changes_frame(spark, {"f.jsonl": [change("INSERT", 0, 1, name="zero")]})
    target = target_frame(spark, BASE)
    assert (0, "zero", None, None) in rows_of(M.apply_changes(target, ch))
    assert rows_of(M.apply_literal(target, ch)) == brute.bag(BASE)


def test_untouched_rows_null_keys_and_duplicates_stay(spark):
    base = BASE + [(None, "nokey", 1.0, T0), (8, "dup", 1.0, T0), (8, "dup", 2.0, T0)]
    ch = changes_frame(spark, {"f.jsonl": [change("DELETE", 99, 1), change("UPDATE", 50, 1, name="new")]})
    got = rows_of(M.apply_changes(target_frame(spark, base), ch))
    assert got == brute.bag(base + [(50, "new", None, None)])


def test_renumbering_update_keeps_the_old_key(spark):
    ch = changes_frame(spark, {"f.jsonl": [change("UPDATE", 8, 1, name="old")]})
    got = rows_of(M.apply_changes(target_frame(spark, BASE), ch))
    assert got == brute.bag(BASE + [(8, "old", None, None)])


def test_delete_by_keys_and_anti_join(spark):
    base = [(1, "a", None, None), (1, "a2", None, None), (2, "b", None, None), (None, "n", None, None)]
    keys = spark.createDataFrame([(1,), (1,), (3,)], "id long")
    got = rows_of(M.delete_by_keys(target_frame(spark, base), keys))
    assert got == brute.bag([(2, "b", None, None), (None, "n", None, None)])


def test_batch_counts_and_commits(spark):
    files = {
        "a.jsonl": [change("UPDATE", 1, 1), change("UPDATE", 1, 2), change("DELETE", 2, 3)],
        "b.jsonl": ["{bad", ""],
        "c.jsonl": [change("DELETE", 5, 1)],
    }
    rows = [(P + n, i + 1, line) for n, ls in files.items() for i, line in enumerate(ls)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    changes = E.parse_changes(lines)
    counts = {r["file_path"][len(P):]: tuple(r)[1:] for r in M.batch_counts(changes).collect()}
    assert counts == {"a.jsonl": (3, 2, 2), "c.jsonl": (1, 0, 1)}
    commits = {r["file_path"][len(P):]: r["commits"] for r in M.batch_commits(E.classify(lines)).collect()}
    assert commits == {"a.jsonl": True, "b.jsonl": False, "c.jsonl": True}


def _apply_batches(spark, base, batches):
    state = S.initial_state(target_frame(spark, base))
    for batch in batches:
        state = S.apply_with_state(state, batch).checkpoint()
    return state


def test_late_change_cannot_undo_a_newer_delete(spark):
    first = changes_frame(spark, {"1.jsonl": [change("DELETE", 7, 9)]})
    second = changes_frame(spark, {"2.jsonl": [change("UPDATE", 7, 5, name="stale")]})
    state = _apply_batches(spark, BASE, [first, second])
    assert rows_of(S.visible(state)) == brute.bag([])
    tomb = [r for r in state.collect() if r["id"] == 7]
    assert len(tomb) == 1 and tomb[0]["deleted"] and tomb[0]["seq"] == 9


@pytest.mark.parametrize("seed", [1, 2])
def test_stateful_apply_ignores_batching_order_and_replays(spark, data_root, seed):
    d = f"{data_root}/sf0.001"
    target = tables.read_table(spark, d, "mirror_products").select(*COLS)
    changes = E.parse_changes(tables.change_lines(spark, d))
    expected = rows_of(M.apply_changes(target, changes))
    files = [r["file_path"] for r in changes.select("file_path").distinct().collect()]
    rng = random.Random(seed)
    rng.shuffle(files)
    groups = [files[i : i + 4] for i in range(0, len(files), 4)]
    batches = [changes.filter(changes.file_path.isin(g)) for g in groups]
    batches = batches + batches[:1]  # a replayed batch
    state = _apply_batches(spark, [tuple(r) for r in target.collect()], batches)
    assert rows_of(S.visible(state)) == expected


def test_compaction_keeps_visible_rows(spark):
    ch = changes_frame(spark, {"f.jsonl": [change("DELETE", 7, 5), change("DELETE", 9, 50), change("UPDATE", 3, 1, name="x")]})
    state = S.apply_with_state(S.initial_state(target_frame(spark, BASE)), ch)
    compacted = S.compact_tombstones(state, 10)
    assert rows_of(S.visible(compacted)) == rows_of(S.visible(state))
    assert sorted(r["id"] for r in compacted.collect() if r["deleted"]) == [9]


def test_literal_by_file_lets_the_last_file_win(spark):
    files = {
        "1.jsonl": [change("DELETE", 7, 9)],
        "2.jsonl": [change("UPDATE", 7, 5, name="late"), change("UPDATE", 7, 6, name="late2")],
        "3.jsonl": [change("UPDATE", 0, 1, name="zero"), change("INSERT", 4, 1, name="four")],
        "4.jsonl": [change("DELETE", 4, 2)],
    }
    ch = changes_frame(spark, files)
    order = spark.createDataFrame([(P + f"{i}.jsonl", i) for i in range(1, 5)], "file_path string, file_rank int")
    got = rows_of(H.literal_by_file(target_frame(spark, BASE), ch, order))
    assert got == brute.bag([(7, "late", None, None), (7, "late2", None, None)])


def test_arrival_order_ranks_by_time_then_path(spark):
    objects = spark.createDataFrame(
        [("b", T0, 1), ("a", T0, 1), ("c", dt.datetime(2025, 1, 1), 1)],
        "path string, modification_time timestamp, length long",
    )
    assert [tuple(r) for r in staging.arrival_order(objects).orderBy("file_rank").collect()] == [
        ("c", 1),
        ("a", 2),
        ("b", 3),
    ]
