"""The main text of web pages, by wrapper induction over the pages of each host.

The pages of a host fall into layouts by the upper levels of their trees, and one page of each
layout is its reference. Every other page's tree is aligned with the reference by simple tree
matching, and the slots whose text is the same on nearly all pages are the layout's template. What varies is content, except in slots that navigation, adverts,
forms, comments and the like occupy.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import read_table, staged
from tidemark.llm.html_tree import BLOCKS, RAW, Node, Slot, match, parse, slots

LEAST_PAGES = 5
SAME_SHARE = 0.9
# Slots of a reference, if the layout has a page of no more; matching takes time in proportion.
REFERENCE_SLOTS = 500
HELD_CHARS = 20_000_000
# Elements that make up a layout; which others a page has depends on its text.
LAYOUT_TAGS = frozenset("article aside div footer form header main nav section table".split())

# Elements that never hold the article.
ASIDE_TAGS = RAW | frozenset("aside button canvas dialog footer form head iframe menu nav noscript object select svg template".split())
# Words in an element's class, id or role that say the same.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer "
    "login menu modal nav navbar navigation newsletter notice pagination popup promo promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements whose names never make them an aside: they are what a page is about.
CONTENT_TAGS = frozenset(("body", "main", "article", *HEADINGS))
_WORD = re.compile(r"[a-z]+")
_NUMBER = re.compile(r"[0-9]+")
# "has-sidebar" tells what is beside an element, not what it is.
_BESIDE = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_][a-z_-]+")


@lru_cache(maxsize=10_000)
def _aside(tag: str, names: str, inside: bool) -> bool:
    """Whether an element is an aside by its tag or names; ``inside`` an article only a whole name counts, not a part of one."""
    if tag in ASIDE_TAGS:
        return True
    if not names or tag in CONTENT_TAGS:
        return False
    if not inside:
        return not ASIDE_NAMES.isdisjoint(_WORD.findall(_BESIDE.sub("", names)))
    whole = names.split()
    if "section" in (tag, *whole) and all(n == "section" or n.startswith("#") for n in whole):
        return False  # the id is a link target for a section of the article
    return not ASIDE_NAMES.isdisjoint(n.removeprefix("#") for n in whole)


def _wrappers(root: Node) -> set[int]:
    """The elements around the page's articles and main part, or else around its highest headings; their names don't make them asides.

    Articles inside an aside, such as comments, count only if there are no others.
    """
    found: dict[str, tuple[set[int], set[int]]] = defaultdict(lambda: (set(), set()))

    def walk(node: Node, path: tuple[int, ...], named: bool) -> None:
        for item in node.items:
            if isinstance(item, str) or item.hidden or item.tag in ASIDE_TAGS:
                continue
            around = (*path, id(item))
            if item.tag in CONTENT_TAGS:
                found[item.tag][named].update(around)
            walk(item, around, named or _aside(item.tag, item.names, True))

    walk(root, (), False)
    around = {tag: free or named for tag, (free, named) in found.items()}
    if "article" in around or "main" in around:
        return around.get("article", set()) | around.get("main", set())
    return next((around[h] for h in HEADINGS if h in around), set())


def _shape(slot: Slot) -> tuple:
    return slot.label, slot.number, tuple(_shape(c) for c in slot.children)


def _frozen(shape: list) -> tuple:
    return shape[0], shape[1], tuple(_frozen(c) for c in shape[2])


@lru_cache(maxsize=20_000)
def _aligned(shape: tuple, reference: tuple) -> dict[int, int]:
    return dict(match(shape, reference)[1])


@lru_cache(maxsize=2_000)
def _read_reference(text: str) -> tuple[tuple, dict[int, str]]:
    shape, texts = json.loads(text)
    return _frozen(shape), {int(k): v for k, v in texts.items()}


def _slot_texts(slot: Slot, out: dict[int, Slot]) -> dict[int, Slot]:
    out[slot.number] = slot
    for child in slot.children:
        _slot_texts(child, out)
    return out


def layout_of(top: Slot) -> str:
    """Digest of the kinds of containers in the two levels below the body, numbers in their names aside."""

    def kinds(slot: Slot, levels: int) -> list:
        inner = [c for c in slot.children if c.label.split(" ", 1)[0] in LAYOUT_TAGS]
        return sorted({json.dumps([_NUMBER.sub("", c.label), kinds(c, levels - 1) if levels > 1 and c.label not in ("article ", "main ") else []]) for c in inner})

    bodies = [c for c in top.children if c.label == "body "] or [top]
    return hashlib.blake2b(json.dumps([kinds(b, 2) for b in bodies]).encode(), digest_size=8).hexdigest()


def reference_page(page: str) -> str:
    """A page's shape and the hash of each slot's own text, as JSON."""
    top = slots(parse(page))
    return json.dumps([_shape(top), {n: _digest(s) for n, s in _slot_texts(top, {}).items() if s.text}])


def _digest(slot: Slot) -> str:
    return hashlib.blake2b(" ".join(" ".join(slot.text).split()).encode(), digest_size=8).hexdigest()


def main_text(page: str, template: frozenset[int] = frozenset(), reference: tuple | None = None) -> str:
    """Text of a page without its template slots and asides, one line for each block.

    If the page marks an article or main part, only that counts.
    """
    root = parse(page)
    dropped: set[int] = set()
    if template and reference is not None:
        top = slots(root)
        pairs = _aligned(_shape(top), reference)
        for number, slot in _slot_texts(top, {}).items():
            if pairs.get(number) in template:
                dropped.update(map(id, slot.members))
    wrappers = _wrappers(root)
    tops = _articles(root, wrappers) or [root]
    lines: list[str] = []
    for top in tops:
        part: list[str] = []
        _collect(top, dropped, wrappers, part, lines, top is not root)
        _flush(part, lines)
    return "\n".join(lines)


def _highest_heading(node: Node) -> str:
    """The tag of the highest heading in an element, ``h7`` if it has none."""
    inner = (i for i in node.items if not isinstance(i, str))
    return min((i.tag if i.tag in HEADINGS else _highest_heading(i) for i in inner), default="h7")


def _articles(node: Node, wrappers: set[int]) -> list[Node]:
    """The outermost article or main elements that are not in asides, and a heading just above one that has none as high."""
    found = []
    above = None
    for item in node.items:
        if isinstance(item, str):
            above = above if item.isspace() else None
            continue
        if id(item) in wrappers and item.tag not in HEADINGS:
            if item.tag not in ("article", "main"):
                found += _articles(item, wrappers)
            else:
                found += [above, item] if above and above.tag < _highest_heading(item) else [item]
        above = item if item.tag in HEADINGS and not item.hidden else None
    return found


def _flush(part: list[str], lines: list[str]) -> None:
    if line := " ".join("".join(part).split()):
        lines.append(line)
    part.clear()


def _collect(node: Node, dropped: set[int], wrappers: set[int], part: list[str], lines: list[str], inside: bool) -> None:
    own = id(node) not in dropped
    for item in node.items:
        if isinstance(item, str):
            if own:
                part.append(item)
        elif item.tag == "br":
            part.append(" ")
        elif not (item.hidden or (id(item) not in wrappers and _aside(item.tag, item.names, inside)) or (item.tag == "header" and not inside)):
            block = item.tag in BLOCKS
            if block:
                _flush(part, lines)
            _collect(item, dropped, wrappers, part, lines, inside)
            if block:
                _flush(part, lines)


def host_of(url: str) -> Column:
    """Host name in lower case, null where the address has none."""
    return F.nullif(F.lower(F.regexp_extract(F.col(f"`{url}`"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def with_layout(pages: DataFrame) -> DataFrame:
    """``pages`` with the column ``layout``, null where ``html`` is."""
    at = pages.columns.index("html")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts = [layout_of(slots(parse(x.as_py()))) if x.is_valid else None for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(layouts, pa.string())], [*batch.schema.names, "layout"])

    return pages.mapInArrow(step, T.StructType([*pages.schema.fields, T.StructField("layout", T.StringType())]))


def references(pages: DataFrame) -> DataFrame:
    """``host, layout, model, reference`` for every layout of ``pages (host, html)``: the shape of its page with the most slots.

    Layouts of too few pages to have a template of their own take the host's most common one as
    their ``model``. Pages without text are no reference, and hosts of too few pages are left out.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[str, str], list] = {}
        held = 0

        def chosen() -> pa.RecordBatch:
            rows = [{"host": host, "layout": layout, "n": n, "slots": rank[0], "digest": rank[1], "reference": reference_page(page)} for (host, layout), (n, rank, page) in best.items()]
            best.clear()
            return pa.RecordBatch.from_pylist(rows, kind)

        for batch in batches:
            for host, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                top = slots(parse(page))
                if not any(s.text for s in _slot_texts(top, {}).values()):
                    continue
                rank = (top.size if top.size <= REFERENCE_SLOTS else -top.size, hashlib.blake2b(page.encode(errors="replace"), digest_size=8).hexdigest())
                entry = best.setdefault((host, layout_of(top)), [0, (-(1 << 31), ""), ""])
                entry[0] += 1
                if rank > entry[1]:
                    entry[1:] = rank, page
                    held += len(page)
            if held > HELD_CHARS:
                yield chosen()
                held = 0
        yield chosen()

    kind = pa.schema([("host", pa.string()), ("layout", pa.string()), ("n", pa.int64()), ("slots", pa.int32()), ("digest", pa.string()), ("reference", pa.string())])
    parts = pages.where("host is not null and html is not null").select("host", "html").mapInArrow(step, "host string, layout string, n bigint, slots int, digest string, reference string")
    layouts = staged(parts.groupBy("host", "layout").agg(F.sum("n").alias("n"), F.max(F.struct("slots", "digest", "reference")).alias("best")), "layouts")
    common = layouts.groupBy("host").agg(F.sum("n").alias("total"), F.max(F.struct("n", "layout", "best.reference")).alias("common")).where(F.col("total") > LEAST_PAGES)
    rare = F.col("n") <= LEAST_PAGES
    model, reference = F.when(rare, F.col("common.layout")).otherwise(F.col("layout")), F.when(rare, F.col("common.reference")).otherwise(F.col("best.reference"))
    return staged(layouts.join(common.select("host", "total", "common"), "host").select("host", "layout", model.alias("model"), reference.alias("reference")), "reference-pages")


def _judged(slot: Slot, out: dict[int, Slot]) -> dict[int, Slot]:
    """The slots that are in no aside; what asides hold is left out anyway."""
    out[slot.number] = slot
    for child in slot.children:
        if not _aside(*child.label.split(" ", 1), True):
            _judged(child, out)
    return out


def _compare(page: str, reference: str) -> list[dict]:
    """The slots of the reference that the page has too, with the length of the page's text and whether it is the same."""
    shape, texts = _read_reference(reference)
    top = slots(parse(page))
    own = _judged(top, {})
    pairs = ((own[mine], other) for mine, other in _aligned(_shape(top), shape).items() if mine in own and other in texts)
    return [{"slot": other, "size": sum(map(len, slot.text)), "same": _digest(slot) == texts[other]} for slot, other in pairs if slot.text]


def _votes(compared: DataFrame) -> DataFrame:
    """For each slot, how many pages have it and on how many its text is the reference's."""
    return compared.select("host", "model", F.inline("slots")).groupBy("host", "model", "slot").agg(F.count("*").alias("pages"), F.sum(F.col("same").cast("int")).alias("same"))


def templates(pages: DataFrame, known: DataFrame) -> DataFrame:
    """``host, layout, reference, template``: the slots that have the reference's text on nearly all other pages that share it.

    Copies of the reference say nothing about the template. They are the pages that repeat most
    of its text in the slots that vary across these pages, however long the constant text is. A
    reference with under ``LEAST_PAGES`` other pages has no template slots.
    """
    kind = pa.list_(pa.struct([("slot", pa.int32()), ("size", pa.int32()), ("same", pa.bool_())]))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_compare(page.as_py(), reference.as_py()) for page, reference in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, kind)], ["host", "model", "slots"])

    rows = with_layout(pages.where("host is not null and html is not null").select("host", "html")).join(known, ["host", "layout"])
    compared = rows.select("host", "model", "html", "reference").mapInArrow(step, "host string, model string, slots array<struct<slot int, size int, same boolean>>")
    compared = staged(compared, "compared-pages")
    # The power keeps a long notice that changed on a few pages from outweighing a short article.
    weight = F.pow(1 - F.col("same") / F.col("pages"), F.lit(1.5))
    varied = _votes(compared).where("same < pages").groupBy("host", "model").agg(F.map_from_entries(F.collect_list(F.struct("slot", weight))).alias("varied"))
    repeated = F.aggregate("slots", F.lit(0.0), lambda total, s: total + F.coalesce(F.try_element_at("varied", s["slot"]), F.lit(0.0)) * s["size"] * F.when(s["same"], 1).otherwise(-1))
    votes = _votes(compared.join(varied, ["host", "model"]).where(repeated <= 0))
    constant = votes.where((F.col("pages") >= LEAST_PAGES) & (F.col("same") >= SAME_SHARE * F.col("pages")))
    return staged(known.join(constant.groupBy("host", "model").agg(F.collect_list("slot").alias("template")), ["host", "model"]).drop("model"), "templates")


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    Blocks of the main text come in page order, one a line, with character references decoded
    and white space reduced to single spaces. Null and empty pages give an empty text; pages
    without a host are read without a template.
    """
    rows = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"), F.col(f"`{page}`").alias("html"), host_of(url).alias("host"))
    kind = rows.schema["page_id"].dataType.simpleString()
    wrappers = templates(rows, references(rows))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, reference, template in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
                shape = _read_reference(reference)[0] if reference else None
                texts.append(main_text(html or "", frozenset(template or ()), shape))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return with_layout(rows).join(wrappers, ["host", "layout"], "left").select("page_id", "url", "html", "reference", "template").mapInArrow(step, f"page_id {kind}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
