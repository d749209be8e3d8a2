"""Main text of web pages by composite text density.

A page's elements form a tree. An element's density is its letters per tag, weighed down by the
share of letters and tags that belong to links; the subtree whose children's densities have the
largest sum is the article. Elements elsewhere on the page that are at least as dense as the
sparsest element between that subtree and the body belong to the text too.

Elements that are never article text are left out before measuring: scripts, styles, forms,
navigation, asides, page headers and footers, hidden elements, and those whose class, id or role
says menu, advert, notice, sidebar, comments and the like. Only whole names count: ``no-sidebar`` and
``elementor-widget`` say nothing. An element that holds the page's article is never left out for its name.
Where the densest subtree lies in an ``article`` or ``main`` element, the whole of that element is
taken. Paragraphs, headings and lists right beside the subtree belong to the text however short they are.

Null and empty pages, and pages without text, give an empty text. Unclosed and stray tags are
tolerated the way browsers do. Repeated pages are extracted each time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rt "
    "rp s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that a new block of their own kind, or any new block for paragraphs, closes.
CLOSES_ITSELF = frozenset("li dt dd tr td th option".split())
LISTS = frozenset("ul ol dl table tbody thead tfoot select".split())
NEVER_TEXT = frozenset(
    "script style noscript template iframe object svg math canvas audio video map head title nav aside "
    "form button select textarea datalist dialog menu".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search alert alertdialog dialog menu menubar toolbar".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads adbox advert adverts advertisement advertisements adsense banner breadcrumb breadcrumbs byline-links "
    "comment comments commentlist consent cookie cookies copyright disqus footer footnav gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promoted promotion recommended related replies respond share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription toolbar topbar widget widgets".split()
)
#: Words that say no more than where an element stands, beside one that says what it is.
NEUTRAL_NAMES = frozenset(
    "area bar block bottom box col column container global group inner item items left links list main outer page "
    "post posts primary right row secondary section site slot top unit wrapper".split()
)
#: What a page's head may hold; anything else begins its body.
HEAD_ELEMENTS = frozenset("base link meta noscript script style template title".split())
TEXT_BLOCKS = frozenset("blockquote dl h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: An element with more of the page's text than this holds the article, if nothing else says where it is.
MOST_TEXT = 0.9
WORD_BREAK = re.compile(r"[^a-z0-9]+")
CAMEL_CASE = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Node:
    """An element: its texts and child elements in page order, and the figures of its subtree."""

    __slots__ = ("tag", "parent", "items", "named", "letters", "tags", "link_letters", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, named: bool = False):
        self.tag, self.parent, self.items, self.named = tag, parent, [], named
        self.letters = self.tags = self.link_letters = self.link_tags = 0
        self.density = 0.0

    def children(self) -> list[Node]:
        return [x for x in self.items if isinstance(x, Node)]


def never_text(tag: str, attrs: dict[str, str | None], open_tags: list[str]) -> bool:
    """Whether an element is left out by its kind, role or visibility."""
    if tag in NEVER_TEXT:
        return True
    if tag in ("header", "footer"):
        return tag == "footer" or not {"article", "main"} & {*open_tags}
    if tag in ("html", "body", "main") or not attrs:
        return False
    if "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    if "display:none" in (attrs.get("style") or "").replace(" ", "").lower():
        return True
    return (attrs.get("role") or "").lower() in BOILERPLATE_ROLES


def boilerplate_names(attrs: dict[str, str | None]) -> set[str]:
    """The listed names that an element's classes and id consist of."""
    found = set()
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        words = {w for w in WORD_BREAK.split(CAMEL_CASE.sub("-", name).lower()) if w and not w[0].isdigit()}
        if words <= BOILERPLATE_NAMES | NEUTRAL_NAMES:
            found |= words & BOILERPLATE_NAMES
    return found


class TreeBuilder(HTMLParser):
    """Builds the tree of a page's elements, without the text of those that are never article text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.open = ["html"]
        self.skipped_from = 0  # how deep the outermost element left out is; 0 for none

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if "head" in self.open and tag not in HEAD_ELEMENTS:
            self.close_to(self.open.index("head"))
        if tag in VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag not in INLINE:
            self.close_implied(tag)
        known = dict(attrs)
        names = boilerplate_names(known) if known and tag not in ("html", "body", "main") else set()
        comments = bool(names & {"comment", "comments", "commentlist"})
        node = Node(tag, self.at, named=bool(names) and tag != "article")
        if self.skipped_from or comments or never_text(tag, known, self.open):
            self.handle_data(" ")
            self.skipped_from = self.skipped_from or len(self.open)
        else:
            self.at.items.append(node)
        self.at = node
        self.open.append(tag)

    def close_implied(self, tag: str) -> None:
        """Close a paragraph before a new block, and a list item or cell before the next one."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i] == "p" or tag in CLOSES_ITSELF and self.open[i] == tag:
                self.close_to(i)
                return
            if self.open[i] not in INLINE and (tag not in CLOSES_ITSELF or self.open[i] in LISTS):
                return

    def close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            self.open.pop()
            self.at = self.at.parent or self.root
        if depth <= self.skipped_from:
            self.skipped_from = 0

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag in self.open[1:]:
            self.close_to(len(self.open) - 1 - self.open[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        if not self.skipped_from:
            self.at.items.append(data)


def without_boilerplate(root: Node) -> None:
    """Take out the elements whose names say that they are no article text, unless they hold the article."""
    order = [root]
    for node in order:
        order.extend(node.children())
    if not any(node.named for node in order):
        return
    letters, holds_article = {}, {}
    for node in reversed(order):
        inner = node.children()
        letters[id(node)] = sum(len(x) for x in node.items if isinstance(x, str)) + sum(letters[id(n)] for n in inner)
        holds_article[id(node)] = node.tag in ("article", "main", "h1") or any(holds_article[id(n)] for n in inner)
    marked = holds_article[id(root)]
    for node in order:
        held = holds_article[id(node)] if marked else letters[id(node)] > MOST_TEXT * letters[id(root)]
        if node.named and not held:
            node.parent.items[node.parent.items.index(node)] = " "


def measure(root: Node) -> list[Node]:
    """Fill in every node's figures and density; gives the nodes, parents first."""
    order = [root]
    for node in order:
        order.extend(node.children())
    for node in reversed(order):
        node.letters += sum(len("".join(x.split())) for x in node.items if isinstance(x, str))
        if node.tag == "a":
            node.link_letters, node.link_tags = node.letters, node.tags + 1
        if node.parent:
            node.parent.letters += node.letters
            node.parent.tags += node.tags + 1
            node.parent.link_letters += node.link_letters
            node.parent.link_tags += node.link_tags
    page_links = root.link_letters / max(root.letters, 1)
    for node in order:
        node.density = composite_density(node, page_links)
    return order


def composite_density(node: Node, page_links: float) -> float:
    """Letters per tag, weighed by a logarithm that falls as links make up more of the node."""
    letters, tags = node.letters, max(node.tags, 1)
    if not letters:
        return 0.0
    links, link_tags = max(node.link_letters, 1), max(node.link_tags, 1)
    plain = max(letters - node.link_letters, 1)
    base = math.log(letters / plain * node.link_letters + page_links * letters + math.e)
    return letters / tags * math.log(letters / links * tags / link_tags + 1) / math.log(base + 1)


def article_parts(root: Node) -> list[Node | str]:
    """The subtrees and loose texts that hold the article, in page order."""
    without_boilerplate(root)
    order = measure(root)
    if not root.letters:
        return []
    sums = {id(n): sum(c.density for c in n.children()) for n in order}
    best = max(order, key=lambda n: (sums[id(n)], n.letters))
    path, node = [], best
    while node:
        path.append(node)
        node = node.parent
    whole = next((n for n in reversed(path) if n.tag in ("article", "main")), None)
    threshold = min(n.density for n in path)
    beside = (whole or best).parent
    found: list[Node | str] = []
    waiting: list[Node | str] = [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            if len("".join(node.split())) >= threshold:
                found.append(node)
        elif node is (whole or best):
            found.append(node)
        elif node in path:
            waiting.extend(reversed(node.items))
        elif node.letters > node.link_letters and node.density >= threshold:
            found.append(node)
        elif node.parent is beside and node.tag in TEXT_BLOCKS and node.letters > 2 * node.link_letters:
            found.append(node)
    return found


def pieces(part: Node | str) -> Iterator[str]:
    """A subtree's texts in page order, blocks set apart by spaces."""
    waiting: list[Node | str] = [part]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            yield item
            continue
        around = [] if item.tag in INLINE else [" "]
        waiting.extend([*around, *reversed(item.items), *around])


def main_text(html: str) -> str:
    """The article's text, each run of white space made one space."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    parts = [" ".join("".join(pieces(p)).split()) for p in article_parts(builder.root)]
    return " ".join(filter(None, parts))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"],
            )

    source = pages.select("page_id", "url", "html")
    kind = source.schema["page_id"].dataType.simpleString()
    return source.mapInArrow(run, f"page_id {kind}, url string, text string")
