"""The text operators on small made-up texts: exact results, brute-force versions and odd rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from tidemark.llm import decontamination, language_id, near_duplicates, page_text, quality_classifier, quality_rules, source_mixing, substring_dedup, token_attribution, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string, copy int, id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(3, 8))) for _ in range(words))


def docs_frame(spark, texts, start=1):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "xx", "s", "extra", 7, "extra") for i, t in enumerate(texts, start)], SCHEMA)


ODD = [None, "", " \n\t", "one", "é", prose(1, 30_000), prose(2, 60), prose(2, 60), "### $$$", "no letters 123"]


def odd_frame(spark):
    rows = [(i, t, None, None, None, None, None) for i, t in enumerate(ODD, 1)]
    return spark.createDataFrame([*rows, rows[-1], (None, "a row without an id", "xx", "s", None, None, None)], SCHEMA)


def labels_frame(spark, rows, label):
    return spark.createDataFrame(rows, f"doc_id long, {label} int")


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_and_empty_tables(spark, empty):
    docs = odd_frame(spark).limit(0) if empty else odd_frame(spark)
    rows = 0 if empty else len(ODD) + 2
    no_quality, no_toxic = labels_frame(spark, [], "quality"), labels_frame(spark, [], "toxic")
    benchmark = spark.createDataFrame([(1, None), (2, ""), (None, prose(2, 60)), (3, "a b")], "item_id long, text string")
    assert quality_rules.apply_quality_rules(docs).count() == rows
    assert language_id.identify_languages(docs, language_id.fit_language_model(docs)).count() == rows
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, no_toxic)).where("score between 0 and 0.3").count() == rows
    assert near_duplicates.near_duplicate_classes(docs).count() == rows
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns
    assert source_mixing.mix_sources(docs, copy_column="copy").columns == [*docs.columns, "copy_"]
    assert substring_dedup.remove_repeated_passages(docs).count() == rows
    assert substring_dedup.cut_repeated_passages(docs).columns == docs.columns
    assert decontamination.find_leaks(docs, benchmark).count() == (0 if empty else 2)
    assert decontamination.drop_leaks(docs, benchmark).count() == (0 if empty else rows - 2)
    model = quality_classifier.fit_quality_model(docs, no_quality)
    assert quality_classifier.score_quality(docs, model).where("score = 0.5").count() == rows
    pages = docs.selectExpr("doc_id as page_id", "source as url", "text as html")
    assert page_text.extract_main_text(pages).count() == rows
    sections = token_attribution.count_section_tokens(docs, {bytes([b]): b for b in range(256)})
    lengths = [len((t or "").encode()) for t in [*ODD, ODD[-1], "a row without an id"]]
    assert (sections.selectExpr("sum(tokens)").first()[0] or 0) == (0 if empty else sum(lengths))


def test_quality_counts_and_limits(spark):
    texts = [prose(i, 80) for i in range(60)] + ["x#x y$ z% " * 4 + prose(99, 60).replace(" ", "# ")] + ["a b c d e f g h\na b c d e f g h\n\n\nlast words here"]
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs_frame(spark, texts)).collect()}
    assert all(rows[i].kept for i in range(1, 61))
    assert not rows[61].kept and not rows[61].base_failed and rows[61].n_symbols > 60
    assert (rows[62].n_words, rows[62].word_chars, rows[62].n_dup_lines, rows[62].n_repeat_words, rows[62].base_failed) == (19, 29, 1, 16, True)


def test_languages_by_codeword(spark):
    alphabets = {"aa": "abcdef", "bb": "ghijkl", "cc": "mnopqr", "dd": "stuvwx", "ee": "éèêëçà", "ff": "abcxyz"}
    known = [(n, prose(n, 40, letters), lang) for n, (lang, letters) in enumerate(sorted(alphabets.items()) * 10)]
    model = language_id.fit_language_model(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    new = [(n, prose(n, 15, letters), lang) for n, (lang, letters) in enumerate(sorted(alphabets.items()) * 5, 1000)]
    found = language_id.identify_languages(spark.createDataFrame([*new, (1, "12 34", ""), (2, None, "")], "doc_id long, text string, lang string"), model)
    got = {r.doc_id: r.lang_pred for r in found.collect()}
    assert got == {n: lang for n, _, lang in new} | {1: "und", 2: "und"}
    code = language_id.codewords(6)
    assert min((code[i] != code[j]).sum() for i in range(6) for j in range(i)) >= 5


def test_a_rare_language_is_judged_by_the_limits_of_all(spark):
    texts = [(i, prose(i, 60), "xx", "s") for i in range(80)] + [(100, prose(100, 60), "yy", "s"), (101, "### " * 12 + prose(101, 60), "yy", "s")]
    kept = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")).collect()}
    assert kept[100] and not kept[101]


def test_toxicity_learns_new_words_and_ignores_copied_ones(spark):
    """Made-up insult ``zorgu..`` in several forms; a clean passage that only recurs with toxic copies."""
    draw, rows, labels = random.Random(5), [], []
    for n in range(400):
        words = prose(n, 60).split()
        toxic = n % 4 == 0
        for _ in range(3 * toxic):
            words.insert(draw.randrange(60), "zorgu" + "".join(draw.choices("abc", k=2)))
        rows.append((n, " ".join(words)))
        labels.append((n, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity_model(docs, labels_frame(spark, labels[:300], "toxic"))
    got = {r.doc_id: r.score >= 0.3 for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum(got[n] != bool(toxic) for n, toxic in labels[300:]) <= 2


def classes_of_all_pairs(texts):
    """Smallest number, from 1, of the texts joined by a word-shingle similarity of 0.8 or more, comparing all with all."""
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    alike = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i < j and len(a & b) >= 0.8 * len(a | b)]
    label = list(range(1, len(texts) + 1))
    while any(label[i] != label[j] for i, j in alike):
        for i, j in alike:
            label[i] = label[j] = min(label[i], label[j])
    return dict(enumerate(label, 1))


def edited(words, places, tag):
    copy = list(words)
    for place in places:
        copy[place] = f"{tag}{place}"
    return copy


def test_near_duplicates_match_all_pairs(spark):
    draw, texts = random.Random(3), []
    for n in range(12):
        words = prose(n, 120).split()
        texts.append(" ".join(words))
        for _ in range(n % 4):
            texts.append(" ".join(edited(words, draw.sample(range(120), draw.choice([0, 1, 2, 6])), "new")))
    texts += ["same few words"] * 3
    draw.shuffle(texts)
    expected = classes_of_all_pairs(texts)
    got = near_duplicates.near_duplicate_classes(docs_frame(spark, texts))
    assert {r.doc_id: r.class_id for r in got.collect()} == expected
    assert near_duplicates.drop_near_duplicates(docs_frame(spark, texts)).count() == len(set(expected.values()))


@pytest.mark.parametrize("part_bytes", [near_duplicates.PART_BYTES, 20_000])
def test_near_duplicates_in_one_large_group(spark, monkeypatch, part_bytes):
    """Many copies of one text, also some that are like each other but unlike the original, compared in one part and in many."""
    monkeypatch.setattr(near_duplicates, "PART_BYTES", part_bytes)
    draw, words = random.Random(4), prose(1, 300).split()
    texts = [" ".join(edited(words, draw.sample(range(300), draw.choice([1, 2, 4])), f"a{n}x")) for n in range(60)]
    for n in range(15):
        far = edited(words, range(n, 300, 20), f"b{n}x")
        texts += [" ".join(edited(far, [draw.randrange(300)], f"c{n}x{k}x")) for k in range(3)]
    draw.shuffle(texts)
    expected = classes_of_all_pairs(texts)
    assert len(set(expected.values())) == 16
    got = near_duplicates.near_duplicate_classes(docs_frame(spark, texts))
    assert {r.doc_id: r.class_id for r in got.collect()} == expected


def test_signatures_estimate_probability_jaccard():
    hashes = np.sort(near_duplicates.mix(np.arange(1, 41, dtype=np.uint64)))
    a, b = (hashes[:30], np.arange(1, 31)), (hashes[10:], np.arange(11, 41)[::-1].copy())
    slots = [near_duplicates.signatures(h, w, np.array([0, 30]), 20_000)[0] for h, w in (a, b)]
    weight_a, weight_b = dict(zip(*map(np.ndarray.tolist, a), strict=True)), dict(zip(*map(np.ndarray.tolist, b), strict=True))
    every = weight_a.keys() | weight_b.keys()
    exact = sum(1 / sum(max(weight_a.get(j, 0) / weight_a[i], weight_b.get(j, 0) / weight_b[i]) for j in every) for i in weight_a.keys() & weight_b.keys())
    assert abs((slots[0] == slots[1]).mean() - exact) < 0.02
    assert near_duplicates.similarity(a, b) == pytest.approx(max(exact, 0.5))


def test_mixing_repeats_by_weight(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id % 4 = 0, 'small', 'large') as source")
    mixed = source_mixing.mix_sources(docs, {"small": 3.0, "large": 1.0}, copy_column="copy")
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["small"] - 3000) < 220 and abs(counts["large"] - 1000) < 130
    assert mixed.groupBy("doc_id").agg({"copy": "max", "*": "count"}).where("`max(copy)` != `count(1)`").count() == 0
    assert sorted(mixed.collect()) == sorted(source_mixing.mix_sources(docs, {"small": 3.0, "large": 1.0}, copy_column="copy").collect())
    many = source_mixing.mix_sources(docs.limit(50), {"small": 1.0, "large": 1.0}, size=100.0)
    assert abs(many.count() - 5000) < 300


@pytest.mark.parametrize("rule", token_attribution.RULES)
def test_token_counts_add_up(spark, rule):
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"\n\n": 257, b"abab": 258}
    rows = token_attribution.count_section_tokens(docs_frame(spark, ["abab ab\n\n\n\nab é", None, "", "x"]), ranks, rule=rule).collect()
    first = [r for r in rows if r.doc_id == 1]
    # The tokens are abab, blank, ab, a double and two single line breaks, ab, blank and the last letter's two bytes.
    assert sum(r.tokens for r in first) == 10 and sum(r.n_chars for r in first) == 15
    assert [r.tokens for r in first] == {"start": [4, 0, 1, 1, 4], "most": [4, 0, 1, 1, 4], "split": [3.5, 0.5, 1, 1, 4]}[rule]
    assert {r.doc_id for r in rows} == {1, 4}


def test_repeated_passages_match_brute_force(spark):
    draw, shared = random.Random(8), [prose(n, size) for n, size in ((100, 49), (101, 50), (102, 51), (103, 140))]
    texts = []
    for n in range(40):
        parts = [prose(n, draw.randrange(60)), draw.choice(shared), prose(n + 50, draw.randrange(9)), draw.choice(shared)]
        texts.append("\n ".join(parts))
    seen, expected = set(), {}
    for n, text in enumerate(texts, 1):
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        cut = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen.update(windows)
        kept = " ".join(w for i, w in enumerate(words) if i not in cut)
        expected[n] = (len(words), len(cut), hashlib.sha256(kept.encode()).hexdigest())
    got = substring_dedup.remove_repeated_passages(docs_frame(spark, texts), digest=True)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got.collect()} == expected


def test_difference_cover_holds_every_difference():
    cover, period = substring_dedup.COVER, substring_dedup.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_leaks_found_after_edits(spark):
    item = prose(7, 40).split()
    edited = [w if i % 6 else "other" for i, w in enumerate(item)]
    dropped = [w for i, w in enumerate(item) if i % 8]
    around = prose(70, 200)
    texts = [f"{around} {' '.join(part)} {around}" for part in (item, edited, dropped, item[:10], [])] + [" ".join(item).upper() + "!"]
    found = decontamination.find_leaks(docs_frame(spark, texts), spark.createDataFrame([(5, " ".join(item))], "item_id int, text string"))
    scores = {r.doc_id: r.score for r in found.collect()}
    assert set(scores) == {1, 2, 3, 6} and scores[1] == scores[6] == 1.0 and 0.6 < scores[2] < 0.9


def test_leak_found_where_first_text_opens_inside_item(spark):
    item = prose(7, 40)
    docs, benchmark = docs_frame(spark, [item.split(" ", 2)[2] + " " + prose(70, 200)]), spark.createDataFrame([(5, item)], "item_id int, text string")
    assert [(r.doc_id, r.score) for r in decontamination.find_leaks(docs, benchmark).collect()] == [(1, 38 / 40)]
    assert decontamination.drop_leaks(docs, benchmark).count() == 0


def test_compression_tells_good_from_bad(spark):
    draw = random.Random(4)
    good, bad = ([" ".join(draw.choices(words, k=150)) for _ in range(80)] for words in (prose(1, 90).split(), prose(2, 90).split()))
    docs = docs_frame(spark, [t for pair in zip(good, bad, strict=True) for t in pair])
    model = quality_classifier.fit_quality_model(docs, labels_frame(spark, [(i, i % 2) for i in range(1, 101)], "quality"))
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(101, 161))
    assert {r.doc_id % 2 for r in quality_classifier.keep_good(docs, model).collect()} == {1}


def test_template_is_what_pages_of_a_host_share(spark):
    """Made-up site without article marks: the box above and below the story is the same on all pages."""
    page = "<html><body><div class=top>Our paper &amp; more</div><div class=story><h2>{0}</h2><p>{1}<br>end<p>Second  &eacute;</div><div class=bottom>Imprint</div><form>Search</form><div class='comments'>Nice!</div></body>"
    pages = [(n, f"https://Site.example/{n}", page.format(f"Title {n}", prose(n, 20))) for n in range(12)]
    pages.append((99, "https://other.example/", "<nav>Menu</nav><article><header><h1>One</h1></header><p>Text<script>x</script> here</p><aside>Ad</aside></article><p>Not this</p>"))
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[3] == f"Title 3\n{prose(3, 20)} end\nSecond é"
    assert got[99] == "One\nText here"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<body class="has-sidebar"><p>Story</p></body>', "Story"),
        ('<body class="sidebar"><main class="no-sidebar"><p>Story</p></main></body>', "Story"),
        ('<div class="widget"><article><p>Story</p></article></div>', "Story"),
        ('<div class="page-widget"><h1>Title</h1><p>Story</p></div><div class="site-menu">Menu</div>', "Title\nStory"),
        ('<article><h2 id="related-work">Related work</h2><section id="search"><p>Search</p></section><p class="ad-hoc">Story</p></article>', "Related work\nSearch\nStory"),
        ('<main><article>Story</article><div id="comments" class="comments-area"><article>Reply</article></div></main>', "Story"),
        ('<article>Story<div class="share">Share</div></article><div class="related"><article>Other</article></div>', "Story"),
    ],
)
def test_names_drop_asides_only(page, text):
    assert page_text.main_text(page) == text


def page_texts_of(spark, pages):
    rows = [(n, f"https://site.example/{n}", page) for n, page in enumerate(pages)]
    return [r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_template_longer_than_articles(spark):
    """Made-up site: long constant boxes around short stories, of which one is there many times."""
    page = f"<body><div class=top>{prose(1, 200)}</div><div class=story><h2>{{0}}</h2><p>{{1}}</div><div class=bottom>{prose(2, 200)}</div></body>"
    stories = [(f"Title {n}", prose(n, 9)) for n in [0] * 100 + list(range(1, 9))]
    assert page_texts_of(spark, [page.format(*s) for s in stories]) == ["\n".join(s) for s in stories]


def test_template_for_each_layout(spark):
    """Made-up site of two layouts, whose first pages are an empty one and an error page; one page has a layout of its own."""
    news = "<body class=post-{0}><div class=top>Our paper</div><div class=story><p>{1}</div></body>"
    shop = "<body><div class=offer><p>{1}</div><div class=terms>Prices with tax</div></body>"
    pages = ["", "<body><h1>Not found</h1></body>", *((news, news, shop)[n % 3].format(n, prose(n, 20)) for n in range(2, 22))]
    pages.append(f"<body><div class=top>Our paper</div><div class=story><p>{prose(30, 20)}</div><div class=extra>More</div></body>")
    assert page_texts_of(spark, pages) == ["", "Not found", *(prose(n, 20) for n in range(2, 22)), f"{prose(30, 20)}\nMore"]
