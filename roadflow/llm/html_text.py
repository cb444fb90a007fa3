"""Main text of web pages by tag-path ratios.

All text nodes of a page with the same path of tags from the root count together.  Paths of
running text have long nodes with much punctuation, paths of menus and labels short ones without.
The paths' ratios are smoothed along the page and fused into one score, the paths above a threshold
mark the content, and the smallest container that holds all of it gives the text, short
paragraphs and headings included.

Class names and ids such as "sidebar" or "comments" tell what an element is for, but they are also
given to articles and to wrappers of whole pages.  So they never speak against the element that
holds most of the page's text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.storage import with_python_workers

THRESHOLD = 0.5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("head script style noscript template title svg math iframe object audio video canvas textarea select option button".split())
ASIDE = frozenset("nav footer aside form dialog menu".split())
CONTAINERS = frozenset("html body main article section div td table tbody tr blockquote center".split())
BLOCKS = CONTAINERS | frozenset(
    "header footer nav aside form p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre figure figcaption address fieldset hr th thead tfoot caption details summary".split()
)
# Elements that end an open element of the kinds given when they start.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|cookies?|consent|notice|newsletter|subscribe|sidebar|comments?|respond|disqus"
    r"|share|sharing|social|menu|nav\w*|breadcrumbs?|footer|masthead|related|promo\w*|popup|modal|pagination|navigation|contentinfo|complementary|search)(?:$|[\s_-])",
    re.I,
)


@dataclass
class _Node:
    """An element: its parent, a number for its path of tags, and what is known of its text.

    ``named`` elements have a name that speaks against them; ``out`` ones don't count.
    """

    parent: _Node | None
    tag: str
    path: int
    silent: bool = False
    named: bool = False
    out: bool = False
    article: bool = False
    chars: int = 0
    headed: bool = False
    chosen: int = 0
    inside: bool = False


@dataclass
class _Block:
    node: _Node
    parts: list[tuple[_Node, str]] = field(default_factory=list)

    def text(self) -> str:
        return " ".join("".join(data for node, data in self.parts if not node.out).split())


class _Page(HTMLParser):
    """Splits a page into blocks of text, each with the element that holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.node = _Node(None, "", 0)
        self.nodes = [self.node]  # parents stand before their children
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[_Block] = [_Block(self.node)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in BLOCKS:
            self._close({"p"}, within=CONTAINERS | {"li"})
        if tag in ENDS:
            self._close(ENDS[tag], within={"ul", "ol", "dl", "table"})
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        up = self.node
        path = self.paths.setdefault((up.path, tag), len(self.paths) + 1) if tag in BLOCKS else up.path
        self.node = _Node(
            up,
            tag,
            path,
            silent=up.silent or tag in SILENT or tag in ASIDE or (tag == "header" and not up.article),
            named=tag not in ("html", "body") and bool(ASIDE_NAMES.search(names)),
            article=up.article or tag in ("article", "main"),
        )
        self.nodes.append(self.node)
        if tag in BLOCKS:
            self.blocks.append(_Block(self.node))

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, within=frozenset() if tag in BLOCKS else BLOCKS)

    def _close(self, tags: set[str], within: frozenset[str] | set[str]) -> None:
        """Ends the innermost open element of ``tags``, unless one of ``within`` lies between."""
        node = self.node
        while node.parent is not None and node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        if node.parent is not None:
            self.node = node.parent
            if node.tag in BLOCKS:
                self.blocks.append(_Block(self._holder()))

    def _holder(self) -> _Node:
        node = self.node
        while node.parent is not None and node.tag not in BLOCKS:
            node = node.parent
        return node

    def handle_data(self, data: str) -> None:
        if not self.node.silent:
            self.blocks[-1].parts.append((self.node, data))
            self.node.chars += len("".join(data.split()))

    def judge_names(self) -> None:
        """Marks the elements that their names rule out, and all within them.

        A name doesn't count if its element holds over half of the page's text and is an article or has the
        main heading, so that comments longer than their article still go.
        """
        for node in reversed(self.nodes):
            node.headed |= node.tag == "h1" and node.chars > 0
            if node.parent is not None:
                node.parent.chars += node.chars
                node.parent.headed |= node.headed
        page = self.nodes[0]
        for node in self.nodes[1:]:
            most = 2 * node.chars > page.chars and (node.tag in ("article", "main") or node.headed or not page.headed)
            node.out = node.parent.out or (node.named and not most)


def main_text(html: str) -> str:
    """The blocks of a page's article, one on each line, with single spaces inside a block."""
    page = _Page()
    page.feed(html)
    page.close()
    page.judge_names()
    blocks = [(b.node, text) for b in page.blocks if (text := b.text())]
    if not blocks:
        return ""
    length, marks, nodes = defaultdict(int), defaultdict(int), defaultdict(int)
    for node, text in blocks:
        length[node.path] += len(text)
        marks[node.path] += sum(map(text.count, ",.;:!?"))
        nodes[node.path] += 1
    ratio = np.array([length[n.path] / nodes[n.path] for n, _ in blocks])
    punctuation = np.array([1 + marks[n.path] / nodes[n.path] for n, _ in blocks])
    fused = np.log1p(ratio) * np.log1p(punctuation)
    near = np.convolve(np.pad(fused, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")
    content = [block for block, score in zip(blocks, near) if score >= THRESHOLD * near.max()]

    root = max(content, key=lambda block: len(block[1]))[0]
    if root.article:
        content = [(node, text) for node, text in content if node.article]
    for node, _ in content:
        node.chosen += 1
    for node in reversed(page.nodes[1:]):
        node.parent.chosen += node.chosen
    while root.parent is not None and (root.tag not in CONTAINERS or root.chosen < len(content)):
        root = root.parent
    while root.article and root.parent.article:
        root = root.parent
    root.inside = True
    for node in page.nodes[1:]:
        node.inside |= node.parent.inside
    return "\n".join(text for node, text in blocks if node.inside)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` without ``html``, with its main text as ``text``.

    A page without content, or a null or empty one, gives an empty text.  Repeated rows are each
    kept, all other columns stay, and an empty table stays empty.  Pages of any length are read whole.
    """
    with_python_workers(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(h) if h else "" for h in html.to_pylist()], pa.string())

    columns = [F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text")]
    return pages.select(*columns, extract(F.col("html").cast("string")).alias("text"))
