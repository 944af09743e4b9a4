"""Properties of the apply: batching, order and replays do not matter; snapshot diffs round-trip."""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from tidemark.operators import capture as X
from tidemark.operators import envelope as E
from tidemark.operators import merge as M
from tidemark.operators import stateful as S
from tidemark.schemas import TARGET_SCHEMA

P = "gs://b/cdc-staging/cdc-staging/public_products/2026/03/02/"
T0 = dt.datetime(2026, 1, 1)
BASE = [(1, "base", 1.0, T0), (2, "base", 2.0, T0), (2, "dup", 2.0, T0), (None, "nokey", 0.0, T0)]

# Made-up changes on a few keys, so that keys repeat, seqs tie and some are missing.
change = st.tuples(
    st.sampled_from(["INSERT", "UPDATE", "DELETE"]),
    st.integers(min_value=0, max_value=4),
    st.one_of(st.none(), st.integers(min_value=0, max_value=6)),
    st.text(alphabet="abé ", max_size=3),
)


def _lines(spark, files):
    rows = []
    for f, changes in enumerate(files):
        for i, (op, key, seq, name) in enumerate(changes):
            payload = {"id": key} if op == "DELETE" else {"id": key, "name": name, "price": f"{key}.5"}
            line = json.dumps({"source_metadata": {"change_type": op, "seq": seq}, "payload": payload})
            rows.append((f"{P}f{f:02d}.jsonl", i + 1, line))
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def _bag(df):
    return brute.bag(tuple(r) for r in df.collect())


@settings(max_examples=6, deadline=None)
@given(
    files=st.lists(st.lists(change, min_size=1, max_size=4), min_size=1, max_size=4),
    order=st.randoms(use_true_random=False),
    split=st.integers(min_value=1, max_value=3),
)
def test_batching_order_and_replays_do_not_change_the_result(spark, files, order, split):
    changes = E.parse_changes(_lines(spark, files)).checkpoint()
    target = spark.createDataFrame(BASE, TARGET_SCHEMA)
    expected = _bag(M.apply_changes(target, changes))
    valid, _ = brute.parse([tuple(r) for r in _lines(spark, files).collect()])
    assert expected == brute.bag(brute.apply_latest(BASE, valid))

    names = [f"{P}f{f:02d}.jsonl" for f in range(len(files))]
    order.shuffle(names)
    batches = [names[i : i + split] for i in range(0, len(names), split)]
    batches.append(batches[0])  # a replayed batch
    state = S.initial_state(target)
    for batch in batches:
        state = S.apply_with_state(state, changes.filter(changes.file_path.isin(batch))).checkpoint()
    assert _bag(S.visible(state)) == expected


snapshot = st.dictionaries(
    st.integers(min_value=0, max_value=6),
    st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([Decimal("1.25"), Decimal("2.50"), None])),
    max_size=5,
)


@settings(max_examples=6, deadline=None)
@given(old=snapshot, new=snapshot)
def test_applying_a_snapshot_diff_gives_the_new_snapshot(spark, old, new):
    schema = "id long, name string, price decimal(10,2), updated_at timestamp_ntz"

    def frame(d):
        return spark.createDataFrame([(k, n, p, T0) for k, (n, p) in d.items()], schema)

    events = X.snapshot_changes(spark, frame(old), frame(new), seq=1)
    as_changes = events.select("*", (events.id + 1).alias("line_no")).withColumn("file_path", events.op)
    applied = M.apply_changes(X.source_as_target(spark, frame(old)), as_changes)
    assert _bag(applied) == _bag(X.source_as_target(spark, frame(new)))
    assert events.count() == sum(1 for k in set(old) | set(new) if old.get(k) != new.get(k))
