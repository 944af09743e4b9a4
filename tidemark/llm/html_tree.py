"""A small tolerant HTML reader, and trees of a page's shape for comparing pages of one site."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# A quote opens a value only right after an equals sign; anywhere else it is a character like others.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)>|<[!?][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_NOT_SHOWN = re.compile(r"""display\s*:\s*none""", re.I)

# Elements nested deeper than this are taken as parts of the one at this depth, as browsers do.
DEEPEST = 150

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# An element of the key's kind ends where one of these starts.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table select body".split())


@dataclass(slots=True)
class Node:
    """An element: its tag, the words of its class, id and role (an id after ``#``), and its texts and elements in order."""

    tag: str
    names: str = ""
    hidden: bool = False
    items: list = field(default_factory=list)


class _Open:
    """The elements that are open at a point of the page. Those nested too deep share the node of the deepest one."""

    def __init__(self, root: Node):
        self.stack = [("html", root)]
        self.counts: Counter[str] = Counter()

    @property
    def node(self) -> Node:
        return self.stack[-1][1]

    def start(self, node: Node) -> None:
        """Open an element. A hidden one gets a node of its own at any depth, unless what holds it is hidden."""
        parent = self.node
        shared = len(self.stack) >= DEEPEST and (parent.hidden or not node.hidden)
        if not shared or node.tag in BLOCKS:
            parent.items.append(node)  # where it is shared, an empty block keeps the line break
        self.stack.append((node.tag, parent if shared else node))
        self.counts[node.tag] += 1

    def end(self, tag: str, scope: frozenset | set = frozenset()) -> None:
        """End the innermost open ``tag``, unless an element of ``scope`` lies between."""
        if not self.counts[tag]:
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            name = self.stack[depth][0]
            if name == tag:
                ended = self.stack[depth:]
                del self.stack[depth:]
                self.counts.subtract(name for name, _ in ended)
                if ended[0][1] is self.node and tag in BLOCKS:
                    self.node.items.append(Node(tag))
                return
            if name in scope:
                return


def parse(page: str) -> Node:
    """The element tree of a page; missing end tags are supplied, stray ones ignored, and comments, scripts and styles left out."""
    root = Node("html")
    opened = _Open(root)
    at, size, last = 0, len(page), page.rfind(">")
    while at < size:
        found = _TAG.search(page, at) if at <= last else re.compile("<!--.*", re.S).search(page, at)
        if found is None:
            opened.node.items.append(html.unescape(page[at:]))
            break
        if found.start() > at:
            opened.node.items.append(html.unescape(page[at : found.start()]))
        at = found.end()
        tag = found[2] if found.re is _TAG else None
        if tag is None:
            continue
        tag = tag.lower()
        if found[1]:
            opened.end(tag)
            continue
        if tag == "html":
            continue
        if tag in BLOCKS:
            opened.end("p", BLOCKS - {"p"})
        for open_tag, enders in ENDED_BY.items():
            if tag in enders:
                opened.end(open_tag, _SCOPES)
        node = _element(tag, found[3])
        if tag in RAW:
            opened.node.items.append(node)
            end = re.compile(rf"</{tag}[^>]*>", re.I).search(page, at)
            at = end.end() if end else size
        elif tag in VOID or found[3].endswith("/"):
            opened.node.items.append(node)
        else:
            opened.start(node)
    return root


def _element(tag: str, attributes: str) -> Node:
    node = Node(tag)
    if attributes and not attributes.isspace():
        values: dict[str, str] = {}
        for name, *value in _ATTRIBUTE.findall(attributes):
            values.setdefault(name.lower(), "".join(value).strip())
        node.names = " ".join(("#" if kind == "id" else "") + value.lower() for kind, value in values.items() if kind in ("class", "id", "role"))
        node.hidden = "hidden" in values or bool(_NOT_SHOWN.search(values.get("style", "")))
    return node


@dataclass(slots=True)
class Slot:
    """Neighbouring elements of one kind, taken together: a list of any length is one slot."""

    label: str
    number: int
    text: list[str]
    children: list[Slot]
    members: list[Node]
    size: int = 1


def slots(root: Node) -> Slot:
    """The page's shape: elements as slots, numbered from the top down."""
    count = 0

    def gather(label: str, members: list[Node]) -> Slot:
        nonlocal count
        slot = Slot(label, count, [], [], members)
        count += 1
        runs: list[tuple[str, list[Node]]] = []
        for member in members:
            for item in member.items:
                if isinstance(item, str):
                    if item and not item.isspace():
                        slot.text.append(item)
                    continue
                # Sites often name these three after the single page.
                name = f"{item.tag} " if item.tag in ("body", "main", "article") else f"{item.tag} {item.names}"
                if runs and runs[-1][0] == name:
                    runs[-1][1].append(item)
                elif item.tag not in VOID and item.tag not in RAW:
                    runs.append((name, [item]))
        slot.children = [gather(*run) for run in runs]
        slot.size += sum(c.size for c in slot.children)
        return slot

    return gather("html ", [root])


def match(a: tuple, b: tuple) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two shapes ``(label, number, children)``.

    Gives the size of the largest match that keeps parents and the order of siblings, and
    the pairs of slot numbers in it.
    """
    if a[0] != b[0]:
        return 0, []
    left, right = a[2], b[2]
    above: list[tuple[int, list]] = [(0, [])] * (len(right) + 1)
    for x in left:
        row = [(0, [])]
        for j, y in enumerate(right):
            best = max(above[j + 1], row[j], key=lambda m: m[0])
            if x[0] == y[0]:
                size, pairs = match(x, y)
                if above[j][0] + size > best[0]:
                    best = (above[j][0] + size, above[j][1] + pairs)
            row.append(best)
        above = row
    return above[-1][0] + 1, [(a[1], b[1]), *above[-1][1]]
