"""The main text of web pages, by wrappers induced from pages of the same host.

Pages of one host are mostly one template filled in differently. Their trees of block elements are
aligned by simple tree matching and merged into a wrapper. What stands at the same node of nearly
all pages is template; the slots whose text varies are told apart by what they hold over all pages:
menus hold links, and the article most of the text. Whatever the wrapper calls content is then read
from each page. Copies of one page count once, or an article would look like template.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import bound_batches
from tidemark.llm.neardup import shingles, signature
from tidemark.llm.stored import stored
from tidemark.sources.tables import read_table

# Pages that one wrapper is induced from, on average at most; a larger host has several wrappers.
PAGES = 64
# A text is template if at least this many different pages have it, and this share of those with its node.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.9
# The article is looked for inside an element that holds this share of the text.
MOST = 0.7
# Values of the signatures that tell copies, and the share of them that copies agree in.
SIGNED, ALIKE = 32, 0.5
# Deeper elements, and further ones of the same kind under one parent, count as part of the last.
DEPTH, SAME_KIND = 60, 8

# Elements that begin a new block of text; of the first kind, one node stands for all under a parent.
TEXT_BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table caption thead tbody tfoot tr td th figure figcaption address hr".split()
)
CONTAINERS = frozenset("div section article main aside nav header footer form fieldset center details summary menu dialog".split())
# Elements that are never main text: inline ones, whose text is skipped, and blocks.
SKIPPED = frozenset("script style title noscript template textarea select button iframe object svg canvas video audio".split())
NOT_CONTENT = frozenset("nav header footer aside form menu dialog".split())
# Words in an element's class, id or role that say the same.
NOT_CONTENT_WORDS = frozenset(
    "ad ads advert advertisement banner sponsor sponsored promo cookie cookies consent notice popup modal newsletter subscribe "
    "comment comments sidebar nav navbar navigation menu breadcrumb breadcrumbs pagination footer header share sharing social "
    "related recommended complementary contentinfo search".split()
)
# An open element that the start of another one ends, unless one of the last kind lies between.
_ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
    "td": ("td th", "table"), "th": ("td th", "table"), "tbody": ("tbody thead tfoot tr td th", "table"),
    "tfoot": ("tbody thead tfoot tr td th", "table"), "thead": ("caption", "table"),
}
_ENDS = {tag: (frozenset(ended.split()), frozenset(until.split())) for tag, (ended, until) in _ENDS.items()}

# A tag that the end of the page cuts off.
_CUT_TAG = re.compile(r"<[/!A-Za-z][^<>]*\Z")


@dataclass(eq=False)
class Node:
    """A block element of a page or wrapper, or several that count as one: ``kind`` is its tag and class."""

    kind: str
    tag: str = ""
    words: frozenset[str] = frozenset()
    children: list[Node] = field(default_factory=list)
    holds: set[str] = field(default_factory=set)  # which of article and h1 lie inside


class Page(HTMLParser):
    """A page as a tree of nodes and its ``blocks`` in order: node, text, and characters of it in links."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("")
        self.blocks: list[tuple[Node, str, int]] = []
        self._open: list[tuple[str, Node]] = [("", self.root)]
        self._text: list[str] = []
        self._links, self._in_link, self._skipping = 0, False, None
        self.feed(_CUT_TAG.sub("", html))
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1][1], text, self._links))
        self._text.clear()
        self._links = 0

    def _end(self, tags: frozenset[str], until: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of ``tags`` and all inside it; none beyond one of ``until``."""
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in tags:
                del self._open[i:]
                return
            if self._open[i][0] in until:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipping:
            return
        if tag in SKIPPED:
            self._skipping = tag
        elif tag in ("br", "wbr", "img"):
            self._text.append(" " if tag == "br" else "")
        elif tag == "a":
            self._in_link = True
        elif tag in TEXT_BLOCKS or tag in CONTAINERS:
            self._end_block()
            self._in_link = False
            self._end(frozenset({"p"}), CONTAINERS | {"td", "th", "li"})
            if tag in _ENDS:
                self._end(*_ENDS[tag])
            self._open.append((tag, self._node(tag, dict(attrs))))
            if tag == "hr":
                self._open.pop()

    def _node(self, tag: str, attrs: dict[str, str | None]) -> Node:
        parent = self._open[-1][1]
        if tag in ("article", "main", "h1"):
            for _, node in self._open:
                node.holds.add("h1" if tag == "h1" else "article")
        if len(self._open) > DEPTH:
            return parent
        named = " ".join(attrs.get(a) or "" for a in ("class", "id", "role")).lower()
        kind = f"{tag} {re.sub(r'[0-9]+', '', attrs.get('class') or '')}"
        same = [n for n in parent.children if n.kind == kind]
        if same and (tag in TEXT_BLOCKS or len(same) >= SAME_KIND):
            return same[-1]
        parent.children.append(Node(kind, tag, frozenset(re.split("[^a-z]+", named)) & NOT_CONTENT_WORDS))
        return parent.children[-1]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash at the end means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if self._skipping:
            if tag != self._skipping and all(tag != name for name, _ in self._open):
                return
            ended, self._skipping = self._skipping, None
            if tag == ended:
                return
        if tag == "a":
            self._in_link = False
        elif tag in TEXT_BLOCKS or tag in CONTAINERS:
            self._end_block()
            self._end(frozenset({tag}))

    def handle_data(self, data: str) -> None:
        if not self._skipping:
            self._text.append(data)
            self._links += self._in_link and len(data.strip())


def match(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: how many nodes two trees share in the same order, and which."""
    if a.kind != b.kind:
        return 0, []
    best: list[tuple[int, tuple]] = [(0, ())] * (len(b.children) + 1)  # pairs as a chain: (last pairs, those before)
    for x in a.children:
        row = [(0, ())]
        for j, y in enumerate(b.children):
            size, pairs = match(x, y)
            through = (best[j][0] + size, (pairs, best[j][1])) if size else best[j]
            row.append(max(through, best[j + 1], row[j], key=lambda way: way[0]))
        best = row
    size, chain = best[-1]
    matched = [(a, b)]
    while chain:
        matched += chain[0]
        chain = chain[1]
    return size + 1, matched


def merge(wrapper: Node, page: Node) -> dict[Node, Node]:
    """Add to ``wrapper`` what only ``page`` has, and return the wrapper's node for each of the page's."""
    place = {theirs: ours for ours, theirs in match(wrapper, page)[1]}
    todo = [page]
    while todo:
        node = todo.pop()
        ours = place[node]
        ours.words |= node.words
        ours.holds |= node.holds
        at = 0
        for child in node.children:
            if child in place:
                at = ours.children.index(place[child]) + 1
            else:
                place[child] = Node(child.kind, child.tag)
                ours.children.insert(at, place[child])
                at += 1
            todo.append(child)
    return place


def _shape(node: Node) -> tuple:
    return node.kind, tuple(sorted(node.holds)), node.words, tuple(map(_shape, node.children))


def _nodes(root: Node) -> list[Node]:
    found = [root]
    for node in found:
        found += node.children
    return found


def _originals(texts: list[str]) -> list[int]:
    """The places of texts that are no copies, near ones included, of an earlier one."""
    signed, kept = [], []
    for i, text in enumerate(texts):
        s = signature(shingles(text), SIGNED)
        if not signed or ((np.stack(signed) == s).mean(1) < ALIKE).all():
            signed.append(s)
            kept.append(i)
    return kept


def _content(wrapper: Node, text: Counter[Node], links: Counter[Node]) -> set[Node]:
    """The nodes of a wrapper that hold main text, given each node's characters in all pages."""
    content: set[Node] = set()
    inside: dict[Node, bool] = {wrapper: False}  # whether a node lies in an article
    for node in (todo := [wrapper]):
        named = node.words and not node.holds
        if named or (node.tag in NOT_CONTENT and "article" not in node.holds and not (node.tag == "header" and inside[node])):
            continue
        content.add(node)
        for child in node.children:
            inside[child] = inside[node] or child.tag in ("article", "main")
            todo.append(child)
    if articles := {n for n in content if n.tag == "article"} or {n for n in content if n.tag == "main"}:
        # A wrapper with articles: main text is what lies in one.
        found = {n for a in articles for n in _nodes(a)} & content
        if sum(text[n] for n in found):
            return found
    content = {n for n in content if links[n] * 2 <= text[n]}
    total: Counter[Node] = Counter()
    for node in reversed(todo):
        total[node] = text[node] * (node in content) + sum(total[c] for c in node.children)
    top = wrapper
    while inner := [
        c for c in top.children if c.tag in CONTAINERS and total[c] > MOST * total[top] and ("h1" in c.holds) >= ("h1" in top.holds)
    ]:
        top = inner[0]
    return content & set(_nodes(top))


def main_texts(htmls: list[str]) -> list[str]:
    """The main text of each of some pages of one host, one line for each block of text."""
    pages = [Page(html) for html in htmls]
    texts = [""] * len(pages)
    # Pages that mark their article and pages that do not are filled into different templates.
    for marked in (True, False):
        alike = [i for i, page in enumerate(pages) if ("article" in page.root.holds) == marked]
        for i, text in zip(alike, _induced([pages[i] for i in alike])):
            texts[i] = text
    return texts


def _induced(pages: list[Page]) -> list[str]:
    """What the wrapper of some pages calls content, in each of them."""
    wrapper = Node("")
    places: list[dict[Node, Node]] = []
    known: dict[tuple, list[Node]] = {}  # pages of one shape are aligned once
    for page in pages:
        nodes, shape = _nodes(page.root), _shape(page.root)
        if shape not in known:
            place = merge(wrapper, page.root)
            known[shape] = [place[n] for n in nodes]
        places.append(dict(zip(nodes, known[shape])))
    blocks = [[(place[node], text, links) for node, text, links in page.blocks] for page, place in zip(pages, places)]
    having: Counter[Node] = Counter()
    saying: Counter[tuple[Node, str]] = Counter()
    for i in _originals(["\n".join(text for _, text, _ in found) for found in blocks]):
        having.update({node for node, _, _ in blocks[i]})
        saying.update({(node, text) for node, text, _ in blocks[i]})
    template = {said for said, n in saying.items() if n >= max(TEMPLATE_PAGES, TEMPLATE_SHARE * having[said[0]])}
    size: Counter[Node] = Counter()
    linked: Counter[Node] = Counter()
    for node, text, links in (b for found in blocks for b in found if b[:2] not in template):
        size[node] += len(text)
        linked[node] += links
    content = _content(wrapper, size, linked)
    return ["\n".join(text for node, text, _ in found if node in content and (node, text) not in template) for found in blocks]


def _extract(table: pa.Table) -> pa.Table:
    table = table.sort_by([("page_id", "ascending"), ("url", "ascending"), ("html", "ascending")])
    texts = main_texts([html or "" for html in table["html"].to_pylist()])
    return pa.table({"page_id": table["page_id"], "url": table["url"], "text": pa.array(texts, pa.string())})


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id bigint, url, html``).

    Wrappers are induced from about :data:`PAGES` pages of one host at a time, dealt out by page, so a
    host of any size is spread over many tasks. Pages without a host in their url count as one host.
    A null or empty page has an empty text; repeated rows stay repeated; other columns are ignored.
    """
    bound_batches(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    own = pages.select("page_id", "url", "html", host.alias("host"))
    parts = F.ceil(F.count("*") / PAGES).cast("int").alias("parts")
    # Only hosts of several parts are listed, and written out first, so that Spark knows their size.
    large = stored(own.groupBy("host").agg(parts).where("parts > 1"), "large-hosts")
    part = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1)))
    dealt = own.join(large, "host", "left").select("page_id", "url", "html", "host", part.alias("part"))
    return dealt.groupBy("host", "part").applyInArrow(_extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page and its length."""
    found = extract_text(read_table(spark, base, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
