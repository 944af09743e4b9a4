"""The manifest against a tree built level by level in plain Python, on made-up rows."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.llm.merkle_manifest import build_manifest, fold

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, leaf int, tree string, id string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grown(nodes):
    """All levels of a tree, each node the digest of up to three below it."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i : i + 3])) for i in range(0, len(out[-1]), 3)])
    return out


def beside(tree, place):
    out = ""
    for level in tree[:-1]:
        start = place - place % 3
        out += "".join(level[start:place] + level[place + 1 : start + 3])
        place //= 3
    return out


def expected(rows):
    """``(id, text) -> leaf, subroot, root, proof`` by the stated order of leaves."""
    groups = defaultdict(set)
    for row in rows:
        groups[row[1]].add(row)
    trees = {}
    for group, members in groups.items():
        ids = [r[0] for r in members]
        loose = {r for r in members if r[0] is None or ids.count(r[0]) > 1}
        order = sorted(members - loose) + sorted(loose, key=leaf_of)
        trees[group] = order, grown([leaf_of(r) for r in order])
    names = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    top = grown([trees[g][1][-1][0] for g in names])
    out = {}
    for at, group in enumerate(names):
        order, tree = trees[group]
        for place, row in enumerate(order):
            out[row] = (leaf_of(row), tree[-1][0], top[-1][0], beside(tree, place) + beside(top, at))
    return out


def manifest(spark, rows, **options):
    return build_manifest(spark.createDataFrame([(*r, 1, "t", "i") for r in rows], SCHEMA), COLUMNS, **options)


def check(spark, rows):
    found = sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, r.proof) for r in manifest(spark, rows).collect())
    want = expected(rows)
    assert found == sorted((r[0] or -1, *want[r]) for r in rows)


def test_groups_of_many_sizes_and_scattered_ids(spark):
    rows = [(i * 7 - 9_000, "big", f"text {i}") for i in range(2_500)]
    rows += [(i * 2**40, "wide", "é\n" * (i % 3)) for i in range(-40, 40)]
    rows += [(5, "one", ""), (5, None, None), (2**63 - 1, "edge", "x"), (-(2**63), "edge", "y"), (63, "edge", "z"), (64, "edge", "z")]
    rows += [(i, f"s{i % 800}", "t") for i in range(10_000, 10_900)]
    check(spark, rows)


def test_repeated_rows_and_rows_without_an_id(spark):
    check(spark, [(1, "a", "x"), (1, "a", "x"), (2, "a", "x"), (2, "a", "y"), (3, "a", None), (None, "a", "x"), (None, "a", "x"), (None, "a", "z"), (None, None, None)])


def test_a_changed_value_does_not_fold_to_the_root(spark):
    rows = [(i, "ab"[i % 2], f"{i}\n" if i % 3 else str(i)) for i in range(30)]
    found = {"text": F.regexp_replace("text", "\n", "")}
    for row in manifest(spark, rows, found=found).collect():
        assert (row.folded_root == row.root) == (row.doc_id % 3 == 0)


def test_no_rows(spark):
    assert manifest(spark, []).count() == 0


def test_fold_puts_the_node_where_the_bar_stands():
    assert fold("b", ["a|c", "|"]) == sha(sha("abc"))
