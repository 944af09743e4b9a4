"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A text's shingles are its runs of five words, each weighted by how often it occurs. Every
shingle sends arrivals of a Poisson process whose rate is its weight to random slots of the
signature, and stops once it comes too late for all of them; each slot keeps the shingle
that arrived first. Two texts agree in a slot with the probability Jaccard similarity of
their shingles. Bands of slots bring similar texts together, and their similarity is then
computed exactly from the texts.

Equal texts are merged before that. Links join texts into classes. Within a band's group a
text that has been joined to a class is not compared with the rest of that class again, and
large groups are compared part by part, so no group has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, read_table, staged, text_docs
from tidemark.llm.texts import Texts, blocks, mix, owners, window_hashes

SHINGLE_WORDS = 5
BANDS = 20
BAND_SLOTS = 5
SLOTS = BANDS * BAND_SLOTS
PART_BYTES = 2 << 20  # of text in one part of a large group
LEAST_BYTES = 1000  # that a text counts for at least, which bounds the number of texts in a part


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and counts of each text's distinct shingles, and the offsets between texts.

    A text of one to four words is one shingle. Hashes ascend within a text.
    """
    starts, ends, words = texts.spans()
    hashes = texts.hashes(starts, ends)
    sizes = np.diff(words)
    at, found = window_hashes(hashes, words, SHINGLE_WORDS)
    doc = owners(words)[at]
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    if len(short):
        totals = np.array([mix(hashes[words[t] : words[t + 1]] + np.arange(sizes[t], dtype=np.uint64)).sum(dtype=np.uint64) for t in short])
        found, doc = np.append(found, mix(totals)), np.append(doc, short)
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    begins = np.flatnonzero(first)
    counts = np.diff(np.append(begins, len(found)))
    return found[begins], counts, np.searchsorted(doc[begins], np.arange(len(texts) + 1))


def signatures(hashes: np.ndarray, weights: np.ndarray, offsets: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """For each text (row) the shingle that arrives first in each slot; zeros for a text without shingles."""
    n = len(offsets) - 1
    first = np.full(n * slots, np.inf)
    winner = np.zeros(n * slots, np.uint64)
    doc = owners(offsets)
    elements, rates, times = hashes, weights.astype(float), np.zeros(len(hashes))
    step = 0
    while len(elements):
        step += 1
        draw = mix(elements + np.uint64(2 * step * 0x9E3779B97F4A7C15 % (1 << 64)))
        times = times - np.log(((draw >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / rates
        slot = doc * slots + (mix(draw + np.uint64(0xD1B54A32D192ED03)) % np.uint64(slots)).astype(np.int64)
        better = np.flatnonzero(times < first[slot])
        better = better[np.argsort(-times[better], kind="stable")]  # of equal slots, the earliest arrival is written last
        first[slot[better]] = times[better]
        winner[slot[better]] = elements[better]
        latest = first.reshape(n, slots).max(1)
        alive = times < latest[doc]
        elements, rates, times, doc = elements[alive], rates[alive], times[alive], doc[alive]
    return winner.reshape(n, slots)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The larger of the plain and the probability Jaccard similarity of two (hashes, counts)."""
    shared, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    union = len(a[0]) + len(b[0]) - len(shared)
    if not len(shared):
        return 0.0
    plain = len(shared) / union
    if a[1].max() == 1 and b[1].max() == 1:
        return plain
    left, right = a[1][in_a].astype(float), b[1][in_b].astype(float)
    ratio = left / right
    order = np.argsort(ratio, kind="stable")
    # For shingle i the sum over all j of max(a_j / a_i, b_j / b_i): the first term where j's ratio is no smaller.
    above = a[1].sum() - np.append(0, np.cumsum(left[order]))[np.searchsorted(ratio[order], ratio)]
    below = b[1].sum() - right.sum() + np.append(0, np.cumsum(right[order]))[np.searchsorted(ratio[order], ratio)]
    return max(plain, float((1 / (above / left + below / right)).sum()))


def band_keys(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``id``, ``copy`` (a digest of the text), ``size`` (its bytes) and ``bands`` (one key for each band) of every text that has a word."""
    with_digest = docs.select(F.col(f"`{doc_id}`").alias("id"), F.md5(F.col(f"`{text}`").cast("binary")).alias("copy"), F.col(f"`{text}`").alias("text"))
    kind = with_digest.schema["id"].dataType.simpleString()

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text"):
            hashes, counts, offsets = shingles(texts)
            slots = signatures(hashes, counts, offsets).reshape(-1, BANDS, BAND_SLOTS)
            keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), slots.shape[:2])
            for i in range(BAND_SLOTS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + slots[:, :, i])
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.ravel().view(np.int64)))
            whole = pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(np.diff(texts.offsets)), bands], ["id", "copy", "size", "bands"])
            yield whole.filter(pa.array(np.diff(offsets) > 0))

    return with_digest.where("id is not null").mapInArrow(step, f"id {kind}, copy string, size bigint, bands array<bigint>")


def groups_to_compare(banded: DataFrame) -> DataFrame:
    """``id, band, part, other_part`` for every member of every set of texts to compare, from rows ``(id, size, bands)``.

    Texts that meet in several bands with the same company are compared in one of them. A
    group of over ``PART_BYTES`` is dealt into parts, and each two parts are compared on their
    own, which bounds what a task holds and still brings every two members together.
    """
    rows = banded.select("id", F.greatest("size", F.lit(LEAST_BYTES)).alias("size"), F.explode("bands").alias("band"))
    groups = rows.groupBy("band").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("id")).alias("company"), F.sum("size").alias("size")).where("members > 1")
    groups = groups.groupBy("members", "company").agg(F.min("band").alias("band"), F.min("size").alias("size"))
    parts = groups.select("band", F.ceil(F.col("size") / PART_BYTES).cast("int").alias("parts"))
    dealt = rows.join(parts, "band").select("id", "band", "parts", F.pmod(F.xxhash64("id", "band"), "parts").cast("int").alias("own"))
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own")))
    dealt = dealt.select("id", "band", "own", F.explode(others).alias("other"))
    return dealt.select("id", "band", F.least("own", "other").alias("part"), F.greatest("own", "other").alias("other_part"))


def components(hashes: np.ndarray, counts: np.ndarray, offsets: np.ndarray, threshold: float) -> np.ndarray:
    """For each text the first text that it is joined to by links of ``threshold`` or more.

    Every text reached is compared with all that are not reached yet, so no link between two
    components is missed, while those inside a component need not all be computed.
    """
    n, sizes = len(offsets) - 1, np.diff(offsets)
    of = owners(offsets)
    repeats = np.bincount(of, counts > 1, n) > 0
    share = counts / np.bincount(of, counts, n)[of]
    _, codes, found_in = np.unique(hashes, return_inverse=True, return_counts=True)
    common = np.flatnonzero(found_in[codes] > 1)  # a shingle of one text alone adds to no intersection
    text, code, part = of[common], codes[common], share[common]
    bounds = np.searchsorted(text, np.arange(n + 1))
    own = [(code[i:j], part[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
    theirs, root, waiting = np.zeros(len(found_in)), np.arange(n), np.ones(n, bool)
    one = lambda i: (hashes[offsets[i] : offsets[i + 1]], counts[offsets[i] : offsets[i + 1]])
    for start in range(n):
        reached = [start] if waiting[start] else []
        while reached:
            x = reached.pop()
            if waiting[x]:
                waiting[x] = False
                left = waiting[text]
                text, code, part = text[left], code[left], part[left]
            if not len(text):
                break
            theirs[own[x][0]] = own[x][1]
            met = theirs[code]
            theirs[own[x][0]] = 0
            shared = np.bincount(text, met > 0, n)
            near = shared >= threshold * (sizes + sizes[x] - shared)
            # The probability similarity is at most the overlap of the two distributions.
            for y in np.flatnonzero((np.bincount(text, np.minimum(met, part), n) >= threshold - 1e-9) & ~near & (repeats | repeats[x])):
                near[y] = similarity(one(x), one(y)) >= threshold
            new = np.flatnonzero(near & waiting)
            if len(new):
                root[new], waiting[new] = start, False
                left = waiting[text]
                text, code, part = text[left], code[left], part[left]
                reached.extend(new.tolist())
    return root


def similar_texts(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` that join the members of each group whose ``texts (id, text)`` reach the threshold, directly or by way of others."""
    kind = texts.schema["id"].dataType.simpleString()

    def step(group: pa.Table) -> pa.Table:
        sets = [shingles(part) for _, part in blocks(group.combine_chunks().to_batches(), "text")]
        hashes, counts = (np.concatenate([s[i] for s in sets]) for i in (0, 1))
        offsets = np.append(0, np.cumsum(np.concatenate([np.diff(s[2]) for s in sets])))
        root = components(hashes, counts, offsets, threshold)
        joined = np.flatnonzero(root != np.arange(len(root)))
        ids = group.column("id")
        return pa.table({"a": ids.take(pa.array(root[joined])), "b": ids.take(pa.array(joined))})

    # The members are narrow rows; hashing them leaves the texts unsorted.
    with_text = texts.join(members.hint("shuffle_hash"), "id")
    return with_text.groupBy("band", "part", "other_part").applyInArrow(step, f"a {kind}, b {kind}").where("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``id, class_id`` of every end of ``links (a, b)``: the smallest id that can be reached.

    Each round takes the smallest label among the neighbours and then the label of that
    label, so the number of rounds grows with the logarithm of the longest chain.
    """
    edges = staged(links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a")), "links")
    labels = staged(edges.groupBy("id").agg(F.min("other").alias("near")).select("id", F.least("id", "near").alias("class_id")), "classes")
    while True:
        near = edges.join(labels.select(F.col("id").alias("other"), F.col("class_id").alias("near")), "other").groupBy("id").agg(F.min("near").alias("near"))
        lower = labels.join(near, "id").select("id", F.col("class_id").alias("was"), F.least("class_id", "near").alias("class_id"))
        jump = labels.select(F.col("id").alias("class_id"), F.col("class_id").alias("root"))
        moved = staged(lower.join(jump, "class_id", "left").select("id", "was", F.least("class_id", "root").alias("class_id")), "classes")
        labels = moved.select("id", "class_id")
        if moved.where("was != class_id").isEmpty():
            return labels


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` of every document.

    ``class_id`` is the smallest id among the documents joined by links of ``threshold`` or
    more. Texts without a word, null ones too, stand alone, as do rows without an id (class null).
    """
    banded = staged(band_keys(docs, doc_id, text), "bands")
    originals = staged(banded.groupBy("copy").agg(F.min("id").alias("original")), "originals")
    distinct = banded.join(originals.select(F.col("original").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    members = staged(groups_to_compare(distinct), "members")
    links = staged(similar_texts(members, text_docs(docs, doc_id, text).toDF("id", "text"), threshold), "similar")
    per_text = originals.join(connected(links).withColumnRenamed("id", "original"), "original", "left")
    classes = banded.select("id", "copy").join(per_text, "copy").select("id", F.coalesce("class_id", "original").alias("class_id")).dropDuplicates(["id"])
    every = docs.select(F.col(f"`{doc_id}`").alias("doc_id"))
    return every.join(classes, F.col("doc_id") == F.col("id"), "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; rows without an id stay."""
    classes = near_duplicate_classes(docs, doc_id, text, threshold)
    name = free_name(docs.columns, "copy_of")
    copies = staged(classes.where("class_id != doc_id").select(F.col("doc_id").alias(name)), "copies")
    return docs.join(copies, F.col(f"`{doc_id}`") == F.col(name), "left_anti")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
