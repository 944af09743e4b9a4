"""Encode and decode whole texts with a lower-casing word BPE vocabulary, with the ids of frequent words looked up.

Most words of a corpus are repeats of few. These are counted over all texts, encoded once, and
compiled with their ids into a lexicon (:mod:`tidemark.llm.word_lexicon`) that Spark hands to every
machine, where its workers map the file into memory. All other words are merged pair by pair. The ids
are those of the ``tokenizers`` library for the same vocabulary file, whose tables of letters,
numbers, white space and lower case are asked once and stored beside the lexicon.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, staged, text_docs
from tidemark.llm.texts import mix, running_hash, span_hash
from tidemark.llm.word_lexicon import compile_lexicon, look_up, pack, unpack
from tidemark.session import scratch_dir
from tidemark.sinks import fs

LEXICON_WORDS = 1 << 17
LONGEST_WORD = 48  # bytes of the longest word that the lexicon takes
BLOCK_CHARS = 1 << 18
NO_MERGE = 1 << 30

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

SPACE, LETTER, SINGLE, OTHER = range(4)  # digits and special tokens stand alone
LAST_LETTER = 0x34000  # no letter, number or space has a code point beyond
FIRST_SPECIAL = 0xD800  # special tokens become code points that no valid text has
WORD_END = "</w>"


def byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and special tokens of a ``tokenizers`` file of this family."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids = model["vocab"]
        pairs = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.first = [ids[c] for c in byte_letters()]
        self.last = [ids[c + WORD_END] for c in byte_letters()]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in {**ids, **self.special}.items()}
        keys = np.array([a << 32 | b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks, self.merged = keys[order], order, np.array([m for _, m in self.merges.values()], np.int64)

    def encode_word(self, word: bytes) -> list[int]:
        """Merge the pair of the lowest rank, the leftmost of equals, until none is left."""
        symbols = [self.first[b] for b in word[:-1]] + [self.last[word[-1]]]
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols)))
        queue: list[tuple[int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols) and (merge := self.merges.get((symbols[left], symbols[right]))):
                heapq.heappush(queue, (merge[0], left, merge[1]))

        for left in range(len(symbols) - 1):
            offer(left, left + 1)
        while queue:
            _, left, merged = heapq.heappop(queue)
            right = after[left]
            if right >= len(symbols) or self.merges.get((symbols[left], symbols[right]), (0, -1))[1] != merged:
                continue
            symbols[left], symbols[right] = merged, -1
            after[left] = after[right]
            before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [s for s in symbols if s >= 0]


    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids, by one merge in every word at a time. Meant for short words."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, owner = np.array(self.first)[data], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes)[sizes > 0] - 1
        symbols[ends] = np.array(self.last)[data[ends]]
        done = []
        while len(symbols):
            pair = symbols << 32
            pair[:-1] |= symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.where(self.pairs[at] == pair, self.ranks[at], NO_MERGE)
            last = np.append(owner[1:] != owner[:-1], True)
            rank[last] = NO_MERGE
            starts = np.append(0, np.flatnonzero(last)[:-1] + 1)
            lengths = np.diff(np.append(starts, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            open_words = best < NO_MERGE
            done.append((owner[~open_words], symbols[~open_words]))
            left = np.flatnonzero(open_words & (rank == best))
            left = left[np.append(True, owner[left[1:]] != owner[left[:-1]])] if len(left) else left
            symbols[left] = self.merged[rank[left]]
            open_words[left + 1] = False
            symbols, owner = symbols[open_words], owner[open_words]
        owner, symbols = (np.concatenate(column) for column in zip(*done)) if done else (sizes[:0], sizes[:0])
        return np.bincount(owner, minlength=len(words)), symbols[np.argsort(owner, kind="stable")]


def letter_table() -> np.ndarray:
    """Lower case (24 bits) and class (the rest) of every code point, as the ``tokenizers`` library has them."""
    points = [p for p in range(LAST_LETTER) if not 0xD800 <= p < 0xE000]
    text = "".join(map(chr, points))
    kinds = np.full(len(points), OTHER, np.uint32)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (SINGLE, r"\p{N}+")):
        split = tokenizers.pre_tokenizers.Split(tokenizers.Regex(pattern), "removed", invert=True)
        for _, (start, end) in split.pre_tokenize_str(text):
            kinds[start:end] = kind
    # A line break after each character keeps them apart where lower case is longer than one character.
    lower = tokenizers.normalizers.Lowercase().normalize_str("\n".join(map(chr, points)))
    single = [a if len(b) != 1 else ord(b) for a, b in zip(points, lower.replace("\n\n\n", "\n\0\n").split("\n"))]
    table = np.arange(0x110000, dtype=np.uint32) | OTHER << 24
    table[points] = kinds << 24 | np.array(single, np.uint32)
    table[FIRST_SPECIAL:0xE000] = np.arange(FIRST_SPECIAL, 0xE000, dtype=np.uint32) | SINGLE << 24
    table[0x0A] = SPACE << 24 | 0x0A
    return table


class Words:
    """The words of many texts: a number for each word in turn, the distinct words, and the words before each text."""

    def __init__(self, texts: list[str], table: np.ndarray):
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        kind_and_letter = table[codes]
        letters, kinds = kind_and_letter & 0xFFFFFF, kind_and_letter >> 24
        new = np.ones(len(kinds), bool)
        new[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == SINGLE)
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(kinds))
        self._join_endings(letters, kinds, starts, ends)
        real = (kinds[starts] != SPACE) & (ends > starts)
        starts, ends = starts[real], ends[real]
        hashes = span_hash(running_hash(mix(letters.astype(np.uint64) + np.uint64(1))), starts, ends)
        self.numbers, distinct = pd.factorize(hashes)
        first = np.zeros(len(distinct), np.int64)
        first[self.numbers[::-1]] = np.arange(len(starts))[::-1]
        self.distinct = [letters[a:b].tobytes().decode("utf-32-le", "surrogatepass") for a, b in zip(starts[first], ends[first])]
        bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.offsets = np.searchsorted(starts, bounds)

    @staticmethod
    def _join_endings(letters: np.ndarray, kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """A lone apostrophe takes s, t, m, d, re, ve or ll from the word after it."""
        lone = np.flatnonzero((letters[starts] == ord("'")) & (ends - starts == 1))
        lone = lone[lone + 1 < len(starts)]
        lone = lone[kinds[starts[lone + 1]] == LETTER]
        at = starts[lone + 1]
        one = np.isin(letters[at], [ord(c) for c in "stmd"])
        pair = letters[at].astype(np.int64) << 32 | letters[np.minimum(at + 1, len(letters) - 1)]
        two = np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]) & (ends[lone + 1] - at > 1)
        taken = one + 2 * two
        ends[lone] += taken
        starts[lone + 1] += taken


def prepared(text: str | None, special: Callable[[str], str]) -> str:
    """A text with special tokens as single code points, composed characters, and dotted capital I spelled out."""
    text = text or ""
    if text.isascii() and "<" not in text:
        return text
    text = special(text)
    if not text.isascii() and max(text) >= "\u0300":
        compose = tokenizers.normalizers.NFC().normalize_str
        text = re.sub("[^\ud800-\udfff]+", lambda run: compose(run[0]), text)
    return text.replace("\u0130", "i\u0307")


def text_blocks(batches: Iterator[pa.RecordBatch], special: dict[str, int]) -> Iterator[tuple[pa.Array, list[int], list[str]]]:
    """Ids of rows, the row of each piece, and the pieces: whole texts, long ones cut at white space, about a million characters at a time."""
    codes = {token: chr(FIRST_SPECIAL + i) for i, token in enumerate(special)}
    found = re.compile("|".join(map(re.escape, sorted(codes, key=len, reverse=True))) or r"(?!)")

    def marked(text: str) -> str:
        return found.sub(lambda token: codes[token[0]], text)

    cut = re.compile(r"[ \n\t]")
    for batch in batches:
        first, rows, pieces, size = 0, [], [], 0
        for row, value in enumerate(batch.column(1)):
            text, start = prepared(value.as_py(), marked), 0
            while True:
                end = len(text)
                if end - start > BLOCK_CHARS and (space := cut.search(text, start + BLOCK_CHARS)):
                    end = space.end()
                rows.append(row - first)
                pieces.append(text[start:end])
                size += end - start
                start = end
                if start == len(text):
                    break
            if size > BLOCK_CHARS:
                yield batch.column(0).slice(first, row + 1 - first), rows, pieces
                first, rows, pieces, size = row + 1, [], [], 0
        if rows:
            yield batch.column(0).slice(first), rows, pieces


def in_parts(rows: list[int], pieces: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of a block, so many at a time that their work arrays stay small however long one text is."""
    start, size = 0, 0
    for i, piece in enumerate(pieces, 1):
        size += len(piece)
        if size > BLOCK_CHARS or i == len(pieces):
            yield rows[start:i], pieces[start:i]
            start, size = i, 0


def count_words(docs: DataFrame, table: str, special: dict[str, int], text: str = "text") -> DataFrame:
    """``word, n`` over all texts, for words that fit the lexicon."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = unpack(SparkFiles.get(table))[0]
        for _, rows, pieces in text_blocks(batches, special):
            for _, part in in_parts(rows, pieces):
                words = Words(part, letters)
                counts = np.bincount(words.numbers, minlength=len(words.distinct))
                kept = [(w, n) for w, n in zip(words.distinct, counts.tolist()) if len(w) <= LONGEST_WORD and not "\ud800" <= w[0] < "\ue000"]
                if kept:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*kept)], ["word", "n"])

    counted = text_docs(docs, text).select(F.lit(None).cast("int").alias("nothing"), F.col(f"`{text}`").alias("text"))
    return counted.mapInArrow(step, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _share(spark: SparkSession, data: bytes, name: str) -> str:
    """Put a small file into every machine's folder of Spark files; returns its name there."""
    path = scratch_dir(spark, name)
    fs.write_bytes(spark, path, data)
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def frequent_words(counts: DataFrame, size: int) -> list[str]:
    """At most ``size`` of the most frequent words: all those above a count, found from the number of words per range of counts."""
    ranged = staged(counts.where("n > 1"), "word-counts").withColumn("magnitude", F.floor(F.log2("n") * 8))
    words = {r["magnitude"]: r["count"] for r in ranged.groupBy("magnitude").count().collect()}
    least, total = max(words, default=0) + 1, 0
    while words and total + words.get(least - 1, 0) <= size and least > min(words):
        least -= 1
        total += words.get(least, 0)
    return list(ranged.where(F.col("magnitude") >= least).select("word").toPandas()["word"])


def build_lexicon(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", size: int = LEXICON_WORDS) -> str:
    """Compile up to ``size`` of the most frequent words of all texts with their ids; returns the name of the file that workers map."""
    spark = docs.sparkSession
    letters = letter_table()
    counts = count_words(docs, _share(spark, pack([letters]), "letters"), vocabulary.special, text)
    words = sorted(w for w in map(str.encode, frequent_words(counts, size)) if len(w) <= LONGEST_WORD)
    sizes, ids = vocabulary.encode_words(words)
    return _share(spark, pack([letters, np.append(0, np.cumsum(sizes)), ids, *compile_lexicon(words)]), "lexicon")


def encoder(vocabulary: Vocabulary, lexicon: str) -> Step:
    """The work of :func:`encode_texts` in one task."""
    special = list(vocabulary.special.values())

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, bounds, values, *automaton = unpack(SparkFiles.get(lexicon))
        bounds = bounds.astype(np.int64)

        def ids_of(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Runs of ids and their sizes, and the run of each distinct word."""
            encoded = [w.encode("utf-8", "surrogatepass") for w in words]
            number = look_up(automaton, [w if len(w) <= LONGEST_WORD else b"" for w in encoded])
            known = np.flatnonzero(number >= 0)
            sizes, ids = np.diff(bounds)[number[known]], values
            ids = ids[np.repeat(bounds[number[known]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            special_or_long = np.array([len(e) > LONGEST_WORD or "\ud800" <= w[0] < "\ue000" for w, e in zip(words, encoded)], bool)
            short = np.flatnonzero((number < 0) & ~special_or_long)
            short_sizes, short_ids = vocabulary.encode_words([encoded[i] for i in short])
            rest = np.flatnonzero(special_or_long)
            others = [special[m : m + 1] if 0 <= (m := ord(words[i][0]) - FIRST_SPECIAL) < len(special) else vocabulary.encode_word(encoded[i]) for i in rest]
            run = np.empty(len(words), np.int64)
            run[np.concatenate([known, short, rest])] = np.arange(len(words))
            return np.concatenate([sizes, short_sizes, [*map(len, others)]]).astype(np.int64), np.concatenate([ids, short_ids, *others]).astype("<u4"), run

        for ids, rows, pieces in text_blocks(batches, vocabulary.special):
            out: list[list[bytes]] = [[] for _ in range(len(ids))]
            for part_rows, part in in_parts(rows, pieces):
                words = Words(part, letters)
                sizes, known, run = ids_of(words.distinct)
                tokens, ends = gather(known, sizes, run[words.numbers])
                data, ends = tokens.tobytes(), np.append(0, ends)[words.offsets] * 4
                for i, row in enumerate(part_rows):
                    out[row].append(data[ends[i] : ends[i + 1]])
            yield pa.RecordBatch.from_arrays([ids, pa.array([b"".join(p) for p in out], pa.binary())], ["doc_id", "ids"])

    return step


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, lexicon: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids`` for every whole text: its token ids as little-endian 32-bit numbers back to back.

    Null and empty texts have no ids. Special tokens written out in a text get their own ids.
    Repeated rows are encoded each on its own.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    return text_docs(docs, doc_id, text).mapInArrow(encoder(vocabulary, lexicon), f"doc_id {kind}, ids binary")


def gather(values: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values`` (of the given sizes, back to back) in the picked order, and where each ends."""
    starts = np.cumsum(sizes) - sizes
    lengths = sizes[picks]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts[picks] - ends + lengths, lengths) + np.arange(total)], ends


def decoder(vocabulary: Vocabulary) -> Step:
    """The work of :func:`decode_ids` in one task."""
    tokens = vocabulary.tokens

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = [(" " + tokens[i]).encode() if i in tokens else b"" for i in range(max(tokens) + 2)]
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        letters = np.frombuffer(b"".join(spelled), np.uint8)
        for batch in batches:
            texts = []
            for value in batch.column(1):
                ids = np.minimum(np.frombuffer(value.as_py() or b"", "<u4"), len(spelled) - 1)
                parts = (gather(letters, sizes, ids[i : i + BLOCK_CHARS])[0].tobytes() for i in range(0, len(ids), BLOCK_CHARS))
                texts.append(b"".join(parts)[1:])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "ids", "text"])

    return step


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, ids, text`` from ``doc_id, ids``: the tokens as the vocabulary spells them, joined by spaces; unknown ids are left out."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decoder(vocabulary), f"doc_id {kind}, ids binary, text string")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests (by default with word_bpe_49k in ``TOKENIZER_DIR``)."""
    words = Vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = text_docs(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    encode, decode = encoder(words, build_lexicon(docs, words)), decoder(words)
    # One Python worker does both, which takes half the memory of two.
    decoded = docs.mapInArrow(lambda batches: decode(encode(batches)), "doc_id long, ids binary, text string")
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return decoded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
