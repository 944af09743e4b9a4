"""Web pages with careless markup, and texts with very long runs of white space; all made up."""

import os
import time

import pytest

from tidemark.llm.html_tree import parse
from tidemark.llm.page_text import main_text, reference_page
from tidemark.llm.token_attribution import Encoder, read_ranks


@pytest.mark.parametrize(
    "page, text",
    [
        ('<article><p title="a hidden gem">Two</p></article>', "Two"),
        ('<article><p class="text hidden md:block">Two</p></article>', "Two"),
        ("<article><p title=it's>First</p><p>Don't</p></article>", "First\nDon't"),
        ('<article><p data-x="5" tall">First</p></article>', "First"),
        ('<article>a<p hidden>b</p><p style="display: none">c</p><p data-note="display:none">d</p></article>', "a\nd"),
        ('<article><a title="1 > 0" href=x>more</a></article>', "more"),
        ("<article>a < b and <!-- c", "a < b and"),
        ("<h1>Top</h1>\n<article><h2>a</h2>t</article>", "Top\na\nt"),
        ("<h2>Site</h2><article><h1>a</h1>t</article>", "a\nt"),
        ("<article>" + "<b>" * 1_000 + "x<p>y</p>z</article><footer>no</footer>", "x\ny\nz"),
        ("<article>" + "<div>" * 1_000 + "x" + "</div>" * 1_000 + "z</article>w", "x\nz"),
        ("<article>" + "<i>" * 1_000 + "x<span hidden>y<b>y</b></span>z</article>", "xz"),
    ],
)
def test_careless_markup_loses_no_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<a ", "<b>", "<b><p>", "<div>", "<li><ul><b>", "<!", '<a b="', "<a b='\">", "</p>", '<p =">'])
def test_time_grows_with_the_length_of_a_page(part):
    start = time.time()
    page = part * (300_000 // len(part)) + "x"
    reference_page(page)
    main_text(page)
    assert time.time() - start < 20


def test_an_element_keeps_its_first_attribute_of_a_name():
    node = parse('<p class=a CLASS="b" id=\'c\' data-class="d" role=e/>').items[0]
    assert node.names == "a #c e/"


def test_long_runs_of_white_space_are_encoded_as_the_vocabulary_has_them():
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoder = Encoder(ranks)
    for text in ("a" + " " * 20_000 + "b c", " " * 20_000, "a\n" + "\n \t" * 10_000 + "b", " " * 15_000 + "1" + "　" * 12_000 + "!"):
        assert encoder.encode(text) == encoder.pieces.encode_ordinary(text)
    ids = encoder.encode("x" + " " * 2_000_000 + "y")
    names = {i: token for token, i in ranks.items()}
    assert b"".join(names[i] for i in ids) == b"x" + b" " * 2_000_000 + b"y"
    assert ids[-1] == ranks[b" y"]
