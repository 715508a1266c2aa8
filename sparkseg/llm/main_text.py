"""Main text of web pages by wrapper induction per host.

Pages of one host come from one template. Each page's tree is aligned with a
typical page of its host by simple tree matching. Text that stays the same at
one place of the template on most pages belongs to the template. All other
text outside menus, adverts and the like is the article, in whichever
container it stands.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkseg.sources.writers import stored

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNREAD = frozenset(
    "head title script style noscript template nav header footer aside form button select textarea iframe object svg canvas dialog menu".split()
)
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre figcaption caption summary address blockquote".split())
BLOCKS = TEXT_BLOCKS | frozenset("html body main article section div ul ol dl table tbody thead tfoot tr figure details fieldset hr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HEAD_PARTS = frozenset("base link meta title style script noscript template".split())
ENDS_PARAGRAPH = BLOCKS | frozenset("nav header footer aside form dialog menu".split())
CONTAINERS = BLOCKS | UNREAD
TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())
TABLE_SCOPES = frozenset("table caption td th template object".split())  # end tags of other elements do not reach out of these
_ITEM_ENDS = CONTAINERS - {"p", "div", "address"}
_ROW = frozenset("caption tr td th".split())
#: What a start tag of each kind closes when it is still open, and the elements that it does not reach out of, as in browsers.
CLOSES: dict[str, tuple[frozenset[str], frozenset[str]]] = {
    "body": (frozenset({"head"}), frozenset()),
    "li": (frozenset({"li"}), _ITEM_ENDS),
    **dict.fromkeys(("dt", "dd"), (frozenset({"dt", "dd"}), _ITEM_ENDS)),
    **dict.fromkeys(("td", "th"), (frozenset({"caption", "td", "th"}), frozenset({"table"}))),
    "tr": (_ROW, frozenset({"table"})),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_ROW | {"thead", "tbody", "tfoot"}, frozenset({"table"}))),
}
#: Words in class, id or role that name parts other than the article.
OTHER_PARTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|sidebar|side|widget|menu|nav\w*|breadcrumbs?"
    r"|comments?|replies|respond|disqus|share|sharing|social|related|recommend\w*|newsletter|subscribe|signup|login|popup|modal|footer|header"
    r"|masthead|complementary|contentinfo|search|pagination|pager|toolbar)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Words that turn a name into a state of the page, as in "has-sidebar" or "comments-open".
STATES = re.compile(r"(?:^|[_-])(?:has|have|with|without|no|not|is|enabled|disabled|open|closed|on|off)(?:$|[_-])", re.IGNORECASE)
SAME_SHARE = 0.8  # of a host's pages, for text that belongs to the template
LEAST_PAGES = 8  # of a host, before repeated text says anything


class Node(NamedTuple):
    depth: int
    label: str


class Opened(NamedTuple):
    tag: str
    node: int  # the innermost one around its text, or -1
    number: int  # among the page's start tags


class Page(HTMLParser):
    """The tree of a page, with like parts of one parent as one node, and its text blocks.

    Parts that are never article text, by tag or by name, are left out. Names
    say nothing about an element that holds the page's ``main`` element.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.around_main: set[int] = set()
        self._read(html)
        if self.around_main:
            self._read(html)
        self._merge_like_parts()

    def _read(self, html: str) -> None:
        self.reset()
        self.nodes: list[Node] = []
        self.blocks: list[tuple[int, str]] = []
        self.open: list[Opened] = []
        self.tags = 0
        self.left_out: int | None = None  # place in ``open`` of the outermost part that is left out
        self.words: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _merge_like_parts(self) -> None:
        """Make elements of one parent with equal labels and equal contents one node, such as a table's rows."""
        children: list[list[int]] = [[] for _ in range(len(self.nodes) + 1)]
        path = [0]
        for n, node in enumerate(self.nodes, 1):
            del path[node.depth + 1 :]
            children[path[-1]].append(n)
            path.append(n)
        kinds: dict[tuple, int] = {}
        kind = [0] * len(children)
        for n in range(len(self.nodes), 0, -1):
            inner = tuple(dict.fromkeys(kind[c] for c in children[n]))
            kind[n] = kinds.setdefault((self.nodes[n - 1].label, inner), len(kinds))
        merged: list[Node] = []
        known: dict[tuple[int, int], int] = {}
        place = [-1] * len(children)
        waiting = [(c, -1) for c in reversed(children[0])]
        while waiting:
            n, parent = waiting.pop()
            if (parent, kind[n]) not in known:
                known[parent, kind[n]] = len(merged)
                merged.append(self.nodes[n - 1])
            place[n] = known[parent, kind[n]]
            waiting.extend((c, place[n]) for c in reversed(children[n]))
        self.nodes = merged
        self.blocks = [(place[n + 1], text) for n, text in self.blocks]

    def _node(self) -> int:
        return self.open[-1].node if self.open else -1

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            self.blocks.append((self._node(), text))

    def _close_to(self, place: int) -> None:
        if any(o.tag in BLOCKS for o in self.open[place : self.left_out]):
            self._end_block()
        del self.open[place:]
        if self.left_out is not None and place <= self.left_out:
            self.left_out = None

    def _close_before(self, tag: str) -> None:
        """Close the elements whose end tags may be missing before a start tag."""
        if self.open and self.open[-1].tag == "head" and tag not in HEAD_PARTS:
            self._close_to(len(self.open) - 1)
        if tag in ENDS_PARAGRAPH:
            for place in range(len(self.open) - 1, -1, -1):
                other = self.open[place].tag
                if other == "p" or (other in HEADINGS and tag in HEADINGS):
                    self._close_to(place)
                    break
                if other in CONTAINERS:
                    break
        if tag in CLOSES:
            closed, limits = CLOSES[tag]
            outermost = None
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place].tag in closed:
                    outermost = place
                elif self.open[place].tag in limits:
                    break
            if outermost is not None:
                self._close_to(outermost)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        self._close_before(tag)
        if tag in VOID:
            if self.left_out is None:
                if tag == "hr":
                    self._end_block()
                elif tag == "br":
                    self.words.append(" ")
            return
        if self.left_out is not None:
            self.open.append(Opened(tag, -1, self.tags))
            if tag == "main" and self.open[self.left_out].tag not in UNREAD:
                self.around_main.update(o.number for o in self.open)
            return
        names = [w for k, v in attrs if v and k in ("class", "id", "role") for w in v.split()]
        other = tag not in ("html", "body", "main") and any(OTHER_PARTS.search(w) and not STATES.search(w) for w in names)
        if tag in UNREAD or (other and self.tags not in self.around_main):
            if tag in CONTAINERS:
                self._end_block()
            self.left_out = len(self.open)
            self.open.append(Opened(tag, -1, self.tags))
            return
        if tag not in BLOCKS:
            self.open.append(Opened(tag, self._node(), self.tags))
            return
        self._end_block()
        around = self._node()
        depth = self.nodes[around].depth + 1 if around >= 0 else 0
        label = tag + "." + ".".join(sorted(next((v for k, v in attrs if k == "class" and v), "").split()))
        last = self.nodes[-1] if self.nodes else None
        # a list of paragraphs or items is one slot, however long
        if not (last == Node(depth, label) and tag in TEXT_BLOCKS):
            self.nodes.append(Node(depth, label))
        self.open.append(Opened(tag, len(self.nodes) - 1, self.tags))

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            other = self.open[place].tag
            if other == tag:
                self._close_to(place)
                return
            if tag not in CONTAINERS and other in CONTAINERS:
                return
            if other in TABLE_SCOPES and (other == "table" or tag not in TABLE_PARTS):
                return

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].tag == "head" and data.strip():
            self._close_to(len(self.open) - 1)
        if self.left_out is None:
            self.words.append(data)

    @property
    def skeleton(self) -> str:
        return " ".join(f"{n.depth}:{n.label}" for n in self.nodes)


def _children(skeleton: str) -> tuple[list[str], list[list[int]]]:
    """Labels of the nodes, with a root before them, and the children of each."""
    labels, children, path = ["root"], [[]], [0]
    for word in skeleton.split():
        depth, _, label = word.partition(":")
        del path[int(depth) + 1 :]
        children[path[-1]].append(len(labels))
        path.append(len(labels))
        labels.append(label)
        children.append([])
    return labels, children


@lru_cache(maxsize=4096)
def align(page: str, template: str) -> tuple[int, ...]:
    """For each node of ``page``, the node of ``template`` that it matches, or -1.

    Simple tree matching: nodes match if their labels and their parents do,
    children keep their order, and as many nodes as possible match.
    """
    labels, children = _children(page)
    other_labels, other_children = _children(template)
    pairs = [(0, 0)]
    inner: list[list[int]] = []  # for each pair, the pairs of its children
    for a, b in pairs:  # grows while it is read, and holds parents before their children
        alike: dict[str, list[int]] = {}
        for y in reversed(other_children[b]):
            alike.setdefault(other_labels[y], []).append(y)
        first = len(pairs)
        pairs.extend((x, y) for x in children[a] for y in alike.get(labels[x], ()))
        inner.append(list(range(first, len(pairs))))
    size = [1] * len(pairs)
    chosen: list[list[int]] = [[]] * len(pairs)
    for k in range(len(pairs) - 1, -1, -1):
        if inner[k]:
            chosen[k] = _heaviest_in_order([(pairs[c][1], size[c]) for c in inner[k]], inner[k])
            size[k] += sum(size[c] for c in chosen[k])
    found, waiting = [-1] * len(labels), [0]
    while waiting:
        k = waiting.pop()
        found[pairs[k][0]] = pairs[k][1] - 1
        waiting.extend(chosen[k])
    return tuple(found[1:])


def _heaviest_in_order(pairs: list[tuple[int, int]], names: list[int]) -> list[int]:
    """Of ``(place, weight)`` entries, the names of those with rising places that weigh most together.

    Entries of one element follow each other with falling places, so at most
    one of them is taken. A tree of running maxima finds the best beginning
    before each entry.
    """
    places = {p: i for i, p in enumerate(sorted({p for p, _ in pairs}), 1)}
    best = [(0, -1)] * (len(places) + 1)
    before = []
    for k, (place, weight) in enumerate(pairs):
        i, top = places[place] - 1, (0, -1)
        while i:
            top = max(top, best[i])
            i &= i - 1
        before.append(top[1])
        i, total = places[place], (top[0] + weight, k)
        while i < len(best):
            best[i] = max(best[i], total)
            i += i & -i
    i, top = len(places), (0, -1)
    while i:
        top = max(top, best[i])
        i &= i - 1
    k, taken = top[1], []
    while k >= 0:
        taken.append(names[k])
        k = before[k]
    return taken


def _mark(node: int, text: str) -> str:
    """Names a text at a place of the template."""
    return f"{node}:" + hashlib.blake2b(text.encode(), digest_size=8).hexdigest()


def article(html: str | None, template: str | None, repeated: list[str] | None) -> str:
    """The article of one page, given what its host's pages have in common."""
    page = Page(html or "")
    if not page.blocks:
        return ""
    matched = align(page.skeleton, template or "")
    constant = set(repeated or ())
    return "\n".join(t for n, t in page.blocks if not (constant and _mark(matched[n] if n >= 0 else -1, t) in constant))


def host(url: str) -> Column:
    """The host of a URL column, in lower case; URLs without one share an empty host."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def wrappers(pages: DataFrame) -> DataFrame:
    """What the pages of each host have in common, from ``(host, html)``.

    Returns ``(host, template, repeated)``: the commonest page tree, and marks
    of texts that most pages share. All pages count, exact copies once, so that
    many copies of one page do not turn its article into a template.
    """

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Page(h or "") for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("host"),
                    pa.array([p.skeleton for p in found], pa.string()),
                    pa.array([[n for n, _ in p.blocks] for p in found], pa.list_(pa.int32())),
                    pa.array([[_mark(0, t)[2:] for _, t in p.blocks] for p in found], pa.list_(pa.string())),
                ],
                ["host", "skeleton", "nodes", "texts"],
            )

    outline = "host string, skeleton string, nodes array<int>, texts array<string>"
    outlines = stored(pages.mapInArrow(outlined, outline).dropDuplicates(["host", "skeleton", "texts"]), "page_outlines")
    common = outlines.groupBy("host", "skeleton").agg(F.count(F.lit(1)).alias("n"))
    templates = common.groupBy("host").agg(
        F.max_by("skeleton", F.struct("n", "skeleton")).alias("template"), F.sum("n").alias("pages")
    )

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, places, texts = [], [], []
            for row in batch.to_pylist():
                matched = align(row["skeleton"], row["template"])
                # a text counts once per page and place
                for place, text in sorted({(matched[n] if n >= 0 else -1, t) for n, t in zip(row["nodes"], row["texts"])}):
                    hosts.append(row["host"])
                    places.append(place)
                    texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(places, pa.int32()), pa.array(texts, pa.string())], ["host", "node", "text"]
            )

    blocks = outlines.join(templates, "host").mapInArrow(placed, "host string, node int, text string")
    texts = blocks.groupBy("host", "node", "text").agg(F.count(F.lit(1)).alias("n"))
    same = texts.join(templates.where(F.col("pages") >= LEAST_PAGES).select("host", "pages"), "host").where(
        F.col("n") >= SAME_SHARE * F.col("pages")
    )
    # few texts can stand on most pages, so the lists are short
    repeated = same.groupBy("host").agg(F.collect_list(F.concat_ws(":", "node", "text")).alias("repeated"))
    return templates.select("host", "template").join(repeated, "host", "left")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text, n_chars)``: the article of every page, one row per row of ``pages``.

    Blocks such as headings, paragraphs and list items are joined by a line
    break in page order; white space inside a block becomes one space. Menus,
    headers, footers, sidebars, notices, adverts, forms and readers' comments
    are left out; so is a headline inside a header element. Depth and length of a
    page do not matter. Null or empty html, and pages without an article, give an
    empty text. A host with few pages is read by tags and names alone.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host(url_col).alias("host"))
    common = stored(wrappers(rows.select("host", "html")), "wrappers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("html", "template", "repeated")]
            texts = [article(*row) for row in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.join(common, "host", "left").mapInArrow(run, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("bigint").alias("n_chars"))
