"""A Merkle tree over a table, so that any row can be proved to belong to one published digest.

Each group of rows (a source, say) has its own tree, with leaves in the order of their ids, and
the groups' roots form one more tree. A leaf's place is its rank among the ids of its group. It
comes from bitmaps instead of a sort: every group has a bitmap of its ids, kept as its non-zero
64-bit words, and a directory with the number of ids before each word. With their places known,
leaves are dealt into blocks of 729 slots, and each block is reduced by six levels at once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, staged, text_docs
from tidemark.operators.ranking import rank_rows

FAN_OUT = 3
BLOCK_LEVELS = 6
BLOCK = FAN_OUT**BLOCK_LEVELS

# A directory level covers 2**16 ids, the next 2**32, then 2**48, so no part of it holds over 2**17 entries.
WORD_BITS = 6
DIRECTORY_SHIFTS = (10, 16, 16)

NODE = "tree string, size long, rank long, digest string, below_tree string, below_block long"
PATH = "tree string, block long, root string, subroot string, siblings array<string>"
PROOF = "leaf string, subroot string, root string, proof string, folded_root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or ``-`` where it is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _shift(name: str, value: Column, bits: Column) -> Column:
    return F.call_function(name, value, bits.cast("int"))


def _running_counts(entries: DataFrame, shifts: Sequence[int] = DIRECTORY_SHIFTS) -> DataFrame:
    """Bitmap entries ``tree, loose, at, n`` with ``before``, the ids of the tree in earlier ones, and ``size``, all its ids."""
    if not shifts:
        whole = Window.partitionBy("tree")
        earlier = whole.orderBy("loose", "at").rowsBetween(Window.unboundedPreceding, -1)
        return entries.withColumns({"before": F.coalesce(F.sum("n").over(earlier), F.lit(0)), "size": F.sum("n").over(whole)})
    page = F.shiftright("at", shifts[0])
    pages = _running_counts(entries.groupBy("tree", "loose", page.alias("at")).agg(F.sum("n").alias("n")), shifts[1:])
    earlier = Window.partitionBy("tree", "loose", "page").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    inside = entries.withColumn("page", page).withColumn("inside", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    offsets = pages.select("tree", "loose", F.col("at").alias("page"), "before", "size")
    return inside.join(offsets, ["tree", "loose", "page"]).withColumn("before", F.col("before") + F.col("inside")).drop("page", "inside")


def _bitmap(leaves: DataFrame) -> DataFrame:
    """Non-zero words of each tree's bitmap of keys, with how many keys and how many rows each has."""
    bit = _shift("shiftleft", F.lit(1).cast("long"), F.col("key").bitwiseAND(63))
    words = leaves.groupBy("tree", "loose", F.shiftright("key", WORD_BITS).alias("at")).agg(F.bit_or(bit).alias("bits"), F.count("*").alias("rows"))
    return staged(words.withColumn("n", F.bit_count("bits").cast("long")), "manifest-bitmap")


def _keyed(leaves: DataFrame, loose: Column) -> DataFrame:
    """The key that orders a leaf: its id, or for loose leaves, which follow the others, 60 bits of its digest."""
    of_digest = F.conv(F.substring("digest", 1, 15), 16, 10).cast("long")
    return leaves.withColumns({"loose": loose, "key": F.when(loose, of_digest).otherwise(F.col("id"))})


def _told_apart(leaves: DataFrame) -> DataFrame:
    """Leaves of a table with repeated ids: equal rows become one, and different rows under one id become loose."""
    distinct = leaves.groupBy("id", "tree", "digest", "found").agg(F.sum("copies").alias("copies"))
    shared = distinct.groupBy("tree", "id").agg(F.count("*").alias("n")).where("n > 1 and id is not null").select("tree", "id", F.lit(True).alias("shared"))
    marked = distinct.join(shared, ["tree", "id"], "left")
    return staged(_keyed(marked, F.col("id").isNull() | F.col("shared").isNotNull()).drop("shared"), "manifest-leaves")


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``rank`` in their tree and the tree's ``size``."""
    leaves = _keyed(leaves, F.col("id").isNull())
    bitmap = _bitmap(leaves)
    if not bitmap.where("rows > n").isEmpty():
        leaves = _told_apart(leaves)
        bitmap = _bitmap(leaves)
    directory = _running_counts(bitmap.select("tree", "loose", "at", "n"))
    lookup = bitmap.select("tree", "loose", "at", "bits").join(directory, ["tree", "loose", "at"])
    lower = F.bitwise_not(_shift("shiftleft", F.lit(-1).cast("long"), F.col("key").bitwiseAND(63)))
    found = leaves.withColumn("at", F.shiftright("key", WORD_BITS)).join(lookup, ["tree", "loose", "at"])
    return found.withColumn("rank", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower))).drop("key", "loose", "at", "bits", "before", "n")


def levels(nodes: list[str], size: int) -> list[list[str]]:
    """A block's nodes and the levels above them: six, or up to the root where the whole tree of ``size`` nodes fits in."""
    out = [nodes]
    while len(out) <= BLOCK_LEVELS and size > 1:
        size = math.ceil(size / FAN_OUT)
        out.append([digest("".join(out[-1][i : i + FAN_OUT])) for i in range(0, len(out[-1]), FAN_OUT)])
    return out


def siblings(tree: list[list[str]], slot: int) -> list[str]:
    """Per level, the run of a slot without its own node: the nodes before it, a bar, and those after it."""
    out = []
    for level in tree[:-1]:
        start = slot - slot % FAN_OUT
        out.append("".join(level[start:slot]) + "|" + "".join(level[slot + 1 : start + FAN_OUT]))
        slot //= FAN_OUT
    return out


def fold(node: str, path: Sequence[str]) -> str:
    """The root that a node and the siblings on its path lead to."""
    for run in path:
        node = digest(run.replace("|", node))
    return node


def _slots(nodes: pa.Table) -> tuple[list[int], list[list[str]]]:
    """The slot of each row of one block, and the block's levels. Rows with equal slots are copies."""
    slots = [rank % BLOCK for rank in nodes["rank"].to_pylist()]
    by_slot = dict(zip(slots, nodes["digest"].to_pylist()))
    return slots, levels([by_slot[slot] for slot in range(len(by_slot))], nodes["size"][0].as_py())


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("rank") / BLOCK)).groupBy("tree", "block")


def _reduced(nodes: DataFrame) -> DataFrame:
    """The top node of each block; these are the nodes of a tree six levels lower."""

    def top(rows: pa.Table) -> pa.Table:
        tree, size, rank = (rows[name][0].as_py() for name in ("tree", "size", "rank"))
        node = [tree, math.ceil(size / BLOCK), rank // BLOCK, _slots(rows)[1][-1][0], tree, rank // BLOCK]
        return pa.table([[value] for value in node], names=["tree", "size", "rank", "digest", "below_tree", "below_block"])

    return _blocks(nodes.select("tree", "size", "rank", "digest")).applyInArrow(top, NODE)


def _roots(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The roots of all trees, and the rounds of nodes that led to them, the lowest first."""
    rounds = []
    largest = BLOCK + 1
    while largest > 1:
        nodes = staged(_reduced(nodes), "manifest-nodes")
        largest = nodes.agg(F.max("size")).first()[0] or 1
        rounds.append(nodes)
    return nodes, rounds[:-1]


def _paths(nodes: DataFrame, above: DataFrame, of_groups: bool = False) -> DataFrame:
    """The path of each upper node, from the paths of the blocks' tops; ``of_groups`` where the nodes are the groups' roots."""

    def step(rows: pa.Table, top: pa.Table) -> pa.Table:
        slots, tree = _slots(rows)
        root, subroot, rest = (top[name][0].as_py() for name in ("root", "subroot", "siblings"))
        paths = [siblings(tree, slot) + rest for slot in slots]
        subroots = rows["digest"] if of_groups else pa.array([subroot] * len(slots), pa.string())
        return pa.table([rows["below_tree"], rows["below_block"], [root] * len(slots), subroots, paths], names=["tree", "block", "root", "subroot", "siblings"])

    return staged(_blocks(nodes).cogroup(above.groupBy("tree", "block")).applyInArrow(step, PATH), "manifest-paths")


def build_manifest(
    rows: DataFrame, columns: Sequence[str], row_id: str = "doc_id", group: str = "source", found: Mapping[str, Column] | None = None
) -> DataFrame:
    """``row_id, leaf, subroot, root, proof, folded_root`` for every row of a table.

    ``leaf`` is the digest of ``columns``, ``subroot`` the root of the row's group, ``root`` that of
    all groups (a null group first, then by their bytes). ``proof`` has the digests beside the row's
    path to the root, from the leaf up and left to right. ``folded_root`` is the root that the row as
    found now leads to by its proof: ``found`` gives the columns whose values are to be checked
    against the manifest. It equals ``root`` only if the row is unchanged.

    Equal rows are one leaf, and each of them gets its proof. Rows without an id and different rows
    that share one follow the group's other leaves, in the order of their digests. An empty table
    gives no rows.
    """
    now = [(found or {}).get(c, F.col(f"`{c}`")) for c in columns]
    leaf = row_digest([F.col(f"`{c}`") for c in columns])
    changed = F.lit(False)
    for name, value in (found or {}).items():
        changed = changed | ~value.eqNullSafe(F.col(f"`{name}`"))
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    kind = rows.schema[row_id].dataType.simpleString()
    leaves = rows.select(
        F.col(f"`{row_id}`").cast("long").alias("id"), tree.alias("tree"), leaf.alias("digest"), F.when(changed, row_digest(now)).alias("found"), F.lit(1).cast("long").alias("copies")
    )
    leaves = staged(_placed(staged(leaves, "manifest-leaves")), "manifest-slots")

    subroots, rounds = _roots(leaves)
    trees = subroots.select("tree", "digest")
    groups = trees.count()
    ranked = rank_rows(trees, ["tree"], [F.col("tree").asc()], "rank")
    upper = ranked.select(
        F.lit("").alias("tree"), F.lit(groups).cast("long").alias("size"), (F.col("rank") - 1).alias("rank"), "digest", F.col("tree").alias("below_tree"), F.lit(0).cast("long").alias("below_block")
    )
    upper = staged(upper, "manifest-subroots")
    top, upper_rounds = _roots(upper)
    paths = top.select("tree", F.lit(0).cast("long").alias("block"), F.col("digest").alias("root"), F.lit(None).cast("string").alias("subroot"), F.array().cast("array<string>").alias("siblings"))
    for nodes in reversed(upper_rounds):
        paths = _paths(nodes, paths)
    paths = _paths(upper, paths, of_groups=True)
    for nodes in reversed(rounds):
        paths = _paths(nodes, paths)

    def prove(slots_of: pa.Table, top: pa.Table) -> pa.Table:
        slots, block = _slots(slots_of)
        root, subroot, rest = (top[name][0].as_py() for name in ("root", "subroot", "siblings"))
        above = "".join(rest).replace("|", "")
        out: dict[str, list] = {name: [] for name in ("id", "leaf", "subroot", "root", "proof", "folded_root")}
        for slot, row_id, leaf, now, copies in zip(slots, *(slots_of[name].to_pylist() for name in ("id", "digest", "found", "copies"))):
            own = siblings(block, slot)
            values = (row_id, leaf, subroot, root, "".join(own).replace("|", "") + above, fold(now or leaf, own + rest))
            for name, value in zip(out, values):
                out[name] += [value] * copies
        return pa.table([pa.array(out["id"], pa.int64()), *(pa.array(out[name], pa.string()) for name in list(out)[1:])], names=list(out))

    proved = _blocks(leaves).cogroup(paths.groupBy("tree", "block")).applyInArrow(prove, f"id long, {PROOF}")
    return proved.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", row_id)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of ``documents``, checked against a copy in which half of the texts have lost their line breaks."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = text_docs(read_table(spark, tables_dir, "documents"), *columns)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proved = build_manifest(docs, columns, found={"text": text})
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
