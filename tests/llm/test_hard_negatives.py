"""Hard negatives against plain loops over all pairs, on made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives
from tidemark.llm.hard_negatives import mine_hard_negatives, usable

SCHEMA = "vec_id long, embedding array<double>, label int, score string, vector int"


def expected(rows, is_anchor):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, va, la in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted(((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in rows if i != a))
        for p, positive, _ in [r for r in scored if r[2] == la][:5]:
            window = [(-n, i) for n, i, label in scored if label != la and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(a, positive, rank, i, -p, n) for rank, (n, i) in enumerate(window[:3], 1)}
    return out


def mined(spark, rows, is_anchor):
    table = usable(spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA).repartition(3), "vec_id", "label", "embedding")
    found = [tuple(r) for r in mine_hard_negatives(table, table.where(is_anchor(F.col("vec_id")))).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("scale, passes", [(1, 1), (1, 3), (3_000, 1), (200_000, 1)])
def test_all_pairs(spark, monkeypatch, scale, passes):
    draw = random.Random(scale)
    centres = [[draw.gauss(0, scale) for _ in range(12)] for _ in range(4)]
    rows = [(i, [c + draw.gauss(0, scale) for c in centres[i % 4]], draw.choice([i % 4, i % 3])) for i in range(400)]
    rows += [(i, rows[7][1], i % 2) for i in range(400, 480)]
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_PASS", 48 // passes)
    monkeypatch.setattr(hard_negatives, "CHUNK", 17)
    assert mined(spark, rows, lambda i: i % 10 == 0) == expected(rows, lambda i: i % 10 == 0)


def test_few_and_odd_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [-1.0, 0.0], 1), (2, [0.0, 0.0], 2), (3, [], 1), (4, [0.5], 2), (5, [0.9, 0.1, 3.0], 1), (6, [0.8, 0.2], 2)]
    rows += [(7, None, 1), (8, [1.0, None], 1), (9, [float("nan"), 1.0], 1), (10, [float("inf"), 1.0], 1), (11, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    assert mined(spark, rows, lambda i: i >= 0) == expected(rows, lambda i: i >= 0)
    assert mined(spark, rows, lambda i: i < 0) == set()
    assert mined(spark, [], lambda i: i >= 0) == set()
