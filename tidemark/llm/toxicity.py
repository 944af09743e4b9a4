"""Toxicity scores by weak supervision.

Many voters look for words and word stems in a text: entries that labelled texts show to be
typical of toxic ones, and the words of a lexicon, if one is given. A generative label model
learns from how often the voters agree, over all documents, how accurate each is and which
of them repeat each other. Its posterior labels train a linear classifier over the single
entries, whose output is calibrated on the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import in_fold, labelled_sample, logistic_fit, read_table, sigmoid, staged, text_docs
from tidemark.llm.texts import NON_LETTERS, Texts, blocks, lowered, owners

# Patterns looked up for every word: the word itself and its first bytes, if it is longer.
STEMS = (0, 4, 5)
VOTERS_PER_STEM = 6
VOTERS = 1 + len(STEMS) * VOTERS_PER_STEM


def _patterns(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of pattern: hash, number of the text, and hash of the word before, of every word that has one."""
    starts, ends, words = texts.spans(NON_LETTERS)
    doc = owners(words)
    whole = texts.hashes(starts, ends)
    before = np.zeros(len(whole), np.uint64)
    before[1:] = whole[:-1]
    for kind, size in enumerate(STEMS):
        if size:
            long = ends - starts > size
            hashes = texts.hashes(starts[long], starts[long] + size)
        else:
            long, hashes = slice(None), whole
        # The lowest bits tell the kind, so that a word never equals another's stem.
        yield (hashes & ~np.uint64(3)) | np.uint64(kind), doc[long], before[long]


def _word_hash(word: str) -> int:
    texts = Texts(pa.array([word]))
    return int(next(_patterns(texts))[0][0])


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the entries in ascending order, each one's voter and weight, and the bias last in ``weights``."""

    entries: np.ndarray
    voters: np.ndarray
    weights: np.ndarray

    def hits(self, texts: Texts) -> np.ndarray:
        """Which entries (columns) occur in which texts (rows)."""
        found = np.zeros((len(texts), len(self.entries)), bool)
        near = np.zeros(1 << 16, bool)
        near[(self.entries >> np.uint64(48)).astype(np.int64)] = True
        for hashes, doc, _ in _patterns(texts):
            likely = near[(hashes >> np.uint64(48)).astype(np.int64)]
            hashes, doc = hashes[likely], doc[likely]
            at = np.minimum(np.searchsorted(self.entries, hashes), len(self.entries) - 1)
            same = self.entries[at] == hashes
            found[doc[same], at[same]] = True
        return found

    def votes(self, hits: np.ndarray) -> np.ndarray:
        return np.column_stack([hits[:, self.voters == v].any(1) for v in range(VOTERS)])

    def scores(self, texts: Texts) -> np.ndarray:
        return sigmoid(self.hits(texts) @ self.weights[:-1] + self.weights[-1])


def find_entries(sample: DataFrame, lexicon: Sequence[str] = (), most: int = 300, evidence: tuple[float, ...] = (7.0, 8.0, 10.0)) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and voters of the lexicon and of up to ``most`` patterns typical of toxic texts in ``sample (text, toxic)``.

    A pattern must occur in more toxic texts than chance allows, and after different words in
    most of them: one that only recurs with a copied passage does not count. ``evidence`` is
    the least log odds against chance for each of ``STEMS``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(lowered(batches, "text"), "text"):
            toxic = rows.column(rows.schema.get_field_index("toxic")).to_numpy(zero_copy_only=False) == 1
            for hashes, doc, before in _patterns(texts):
                order = np.lexsort((doc, hashes))
                hashes, doc = hashes[order], doc[order]
                contexts = np.where(toxic[doc], np.uint64(1) << (before[order] & np.uint64(63)), np.uint64(0))
                first = np.ones(len(hashes), bool)
                first[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
                starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, int)
                sums = lambda x: np.add.reduceat(x.astype(np.int64), starts) if len(starts) else np.zeros(0, np.int64)
                masks = np.bitwise_or.reduceat(contexts, starts) if len(starts) else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[starts].view(np.int64)), pa.array(sums(first & toxic[doc])), pa.array(sums(first & ~toxic[doc])), pa.array(masks.view(np.int64))],
                    ["hash", "toxic", "clean", "contexts"],
                )

    sizes = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    chosen: list[tuple[int, int]] = []
    if sizes.get(1) and sizes.get(0):
        counted = sample.mapInArrow(count, "hash bigint, toxic bigint, clean bigint, contexts bigint").groupBy("hash")
        counted = counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_or("contexts").alias("contexts"))
        share = sizes[1] / (sizes[0] + sizes[1])
        part = F.col("toxic") / (F.col("toxic") + F.col("clean"))
        against = F.col("toxic") * F.log(part / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - part) / (1 - share))).otherwise(0)
        least = F.array(*map(F.lit, evidence))[F.col("hash").bitwiseAND(3).cast("int")]
        varied = F.bit_count("contexts") >= F.greatest(F.lit(3), F.least("toxic", F.lit(64)) * 0.35)
        typical = counted.where((F.col("toxic") > 0) & (F.col("clean") <= 0.02 * F.col("toxic")) & varied).withColumn("against", against).where(F.col("against") >= least)
        chosen = [(r.hash, r.hash & 3) for r in typical.orderBy(F.desc("against"), "hash").limit(most).collect()]
    voters = {_word_hash(word): 0 for word in lexicon}
    placed = [0] * len(STEMS)
    for value, kind in chosen:
        if (value := value % (1 << 64)) not in voters:
            voters[value] = 1 + kind * VOTERS_PER_STEM + placed[kind] % VOTERS_PER_STEM
            placed[kind] += 1
    entries = np.array(sorted(voters), np.uint64)
    return entries, np.array([voters[int(e)] for e in entries])


def agreements(docs: DataFrame, model: ToxicityModel, text: str = "text") -> tuple[int, np.ndarray]:
    """Number of documents, and how many of them each pair of voters votes for together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((VOTERS, VOTERS), np.int64), 0
        for _, texts in blocks(lowered(batches, text), text):
            votes = model.votes(model.hits(texts)).astype(np.int64)
            total += votes.T @ votes
            n += len(votes)
        pairs = np.append(total.ravel(), n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pairs)), pa.int32()), pa.array(pairs)], ["pair", "n"])

    summed = text_docs(docs, text).mapInArrow(count, "pair int, n bigint").groupBy("pair").agg(F.sum("n")).collect()
    both = np.zeros(VOTERS * VOTERS + 1)
    for pair, n in summed:
        both[pair] = n
    return int(both[-1]), both[:-1].reshape(VOTERS, VOTERS)


@dataclass(frozen=True)
class LabelModel:
    """How often each voter votes on toxic and on clean texts, and how much each adds to the others."""

    prior: float
    toxic_rate: np.ndarray
    clean_rate: np.ndarray
    novelty: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Chance that a text with these votes is toxic. A silent voter abstains; only when all are silent does that speak for a clean text."""
        yes = np.log(self.toxic_rate / self.clean_rate) * self.novelty
        silence = (np.log((1 - self.toxic_rate) / (1 - self.clean_rate)) * self.novelty).sum()
        return sigmoid(np.log(self.prior / (1 - self.prior)) + votes @ yes + np.where(votes.any(1), 0, silence))


def fit_label_model(n: int, both: np.ndarray, prior: float) -> LabelModel:
    """Accuracies and correlations of the voters from their agreements alone, given the share of toxic texts.

    Voters that err independently have covariances that factor into one number per voter,
    found from triplets. What a pair agrees on beyond that is correlation; correlated
    voters share their weight.
    """
    rate = np.diag(both) / max(n, 1)
    covariance = both / max(n, 1) - np.outer(rate, rate)
    strength = np.zeros(VOTERS)
    for v in range(VOTERS):
        others = [o for o in range(VOTERS) if o != v and rate[o] > 0]
        # Voters for different languages never meet and say nothing about each other.
        triplets = [covariance[v, a] * covariance[v, b] / covariance[a, b] for i, a in enumerate(others) for b in others[:i] if min(covariance[a, b], covariance[v, a], covariance[v, b]) > 1e-12]
        strength[v] = np.sqrt(max(np.median(triplets), 0)) if triplets and rate[v] > 0 else 0
    gap = strength / np.sqrt(prior * (1 - prior))
    least = 0.5 / (n + 1)
    clean = np.clip(rate - prior * gap, least, 0.5)
    toxic = np.clip(rate + (1 - prior) * gap, clean, 1 - 1e-3)
    spread = np.sqrt(prior * toxic * (1 - toxic) + (1 - prior) * clean * (1 - clean))
    extra = np.clip((covariance - np.outer(strength, strength)) / np.maximum(np.outer(spread, spread), 1e-12), 0, 1)
    np.fill_diagonal(extra, 0)
    return LabelModel(prior, toxic, clean, 1 / (1 + extra.sum(1)))


def fit_toxicity_model(docs: DataFrame, known: DataFrame, lexicon: Sequence[str] = (), max_per_label: int = 6000, max_chars: int = 20_000) -> ToxicityModel:
    """Learn from the labels ``known (doc_id, toxic)`` and from the agreement of the voters on all of ``docs``.

    Entries, classifier and calibration use at most ``max_per_label`` labelled texts of each
    label, of up to ``max_chars`` characters, drawn by a hash of the id. Without toxic labels the
    words of ``lexicon`` (in lower case) alone vote.
    """
    shares = {r[0]: r[1] for r in known.where(F.col("toxic").isin(0, 1)).groupBy("toxic").count().collect()}
    prior = (shares.get(1, 0) + 1) / (sum(shares.values()) + 10)
    sample = staged(labelled_sample(docs, known, "toxic", max_per_label, max_chars).select("text", "toxic"), "toxicity-sample")
    entries, voters = find_entries(sample, lexicon)
    model = ToxicityModel(entries, voters, np.zeros(len(entries) + 1))
    label_model = fit_label_model(*agreements(docs, model), prior)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(lowered(batches, "text"), "text"):
            found = np.packbits(model.hits(texts), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in found], pa.binary()), rows.column(1)], ["hits", "toxic"])

    kind = sample.schema["toxic"].dataType.simpleString()
    rows = sample.mapInArrow(hits, f"hits binary, toxic {kind}").groupBy("hits", "toxic").count().collect()
    found = np.array([np.unpackbits(np.frombuffer(r[0], np.uint8))[: len(entries)] for r in rows], float).reshape(len(rows), len(entries))
    truth, many = np.array([r[1] for r in rows], float), np.array([r[2] for r in rows], float)
    if not len(rows):
        found, truth, many = np.zeros((1, len(entries))), np.zeros(1), np.full(1, 1000.0)
    # A text without labels near it still tells what each lexicon entry means.
    alone = np.eye(len(entries))[voters == 0]
    x = np.vstack([found, alone])
    posterior = label_model.posterior(model.votes(x > 0).astype(float))
    posterior[len(found) :] = np.maximum(posterior[len(found) :], 0.9)
    posterior = np.clip(posterior, 0.01, 0.99)  # certainty would let the bias grow until one entry alone says nothing
    toxic, clean = max(many[truth == 1].sum(), 1), max(many[truth == 0].sum(), 1)
    # The sample holds more toxic texts than the corpus; weights restore the true shares.
    true_share = np.where(truth == 1, prior / toxic, (1 - prior) / clean) * (toxic + clean)
    weights = np.append(many * true_share, np.ones(len(alone)))
    beta = logistic_fit(x, posterior, penalty=0.1, weights=weights)
    if (truth == 1).any() and (truth == 0).any():
        raw = found @ beta[:-1] + beta[-1]
        slope, shift = logistic_fit(np.clip(raw, -12, 12)[:, None], truth, penalty=1.0, weights=many * true_share)
        if slope > 0:
            beta = beta * slope
            beta[-1] += shift
    return ToxicityModel(entries, voters, beta)


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every whole text; null and empty texts get the score of no entry."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(lowered(batches, text), text):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(model.scores(texts), pa.float64())], ["doc_id", "score"])

    return text_docs(docs, doc_id, text).mapInArrow(step, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``. Labels of fold 2 of 4 are held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    known = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold("doc_id", 4, 2))
    model = fit_toxicity_model(docs, known)
    return score_toxicity(docs, model).select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
