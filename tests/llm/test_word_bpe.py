"""Word BPE against the ``tokenizers`` library, and the word automaton against a sorted list."""

import os
import random
import unicodedata

import numpy as np
import pytest
import tokenizers

from tidemark.llm import word_bpe
from tidemark.llm.word_lexicon import compile_lexicon, look_up


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    """Made-up texts with every kind of character, endings after apostrophes, special tokens and very long words."""
    draw = random.Random(5)
    points = [p for p in range(0x110000) if not 0xD800 <= p < 0xE000]
    texts = [None, "", " \n\t", "Don't we'LL they've I'm 'tis ''s !'s 's's x'", "a<|endoftext|>b <|startoftext|>'s <|nothing|>", "İSTANBUL ΑΣ ΣΑΣ é e\u0301 \u1e9b\u0323", "ab " * 5]
    texts += ["".join(map(chr, draw.sample(points, 400))) for _ in range(40)]
    texts += ["".join(c for c in map(chr, range(start, start + 0x400)) if unicodedata.category(c) != "Cs") for start in range(0, 0x3000, 0x400)]
    texts += [" ".join("".join(draw.choices("etaoinshr'", k=draw.randint(1, 14))) for _ in range(3_000)), "ab" * 30_000, "word and " * 150_000]
    return texts


def test_ids_and_text_are_those_of_the_library(spark, vocabulary_path):
    library = tokenizers.Tokenizer.from_file(vocabulary_path)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, word int")
    vocabulary = word_bpe.Vocabulary(vocabulary_path)
    encoded = word_bpe.encode_texts(docs, vocabulary, word_bpe.build_lexicon(docs, vocabulary, size=500))
    rows = {r.doc_id: r for r in word_bpe.decode_ids(encoded, vocabulary).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(rows[i].ids), "<u4").tolist() == ids, i
        assert rows[i].text == library.decode(ids, skip_special_tokens=False)


def test_no_rows(spark, vocabulary_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vocabulary = word_bpe.Vocabulary(vocabulary_path)
    assert word_bpe.encode_texts(docs, vocabulary, word_bpe.build_lexicon(docs, vocabulary)).count() == 0


def test_the_automaton_numbers_exactly_its_words():
    draw = random.Random(3)
    words = sorted({"".join(draw.choices("abc", k=draw.randint(1, 7))).encode() + draw.choice([b"", b"ing", b"ed"]) for _ in range(2_000)})
    lexicon = compile_lexicon(words)
    assert look_up(lexicon, words).tolist() == list(range(len(words)))
    others = [w + b"x" for w in words[:50]] + [b"", b"zz", *(w[:-1] for w in words if w[:-1] not in set(words))]
    assert set(look_up(lexicon, others).tolist()) == {-1}
    assert len(lexicon[0]) < sum(map(len, words)) / 4
    assert look_up(compile_lexicon([]), [b"a"]).tolist() == [-1]
