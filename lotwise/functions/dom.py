"""A small HTML tree builder and the per-page facts the extraction jobs need.

Runs inside Spark tasks (Arrow batches) on one page at a time.  It tolerates
what real pages contain: void and unclosed tags, ``</p>`` inside scripts,
entities, comments.  The visible text is kept once for the whole page, and an
element only knows where its own part begins and ends, so unclosed tags around
long texts cost no more than closed ones.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
# Opening one of these closes an open element of the listed kinds first.
AUTO_CLOSE = {
    "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
    **{f"h{i}": {"p", "h1", "h2", "h3", "h4", "h5", "h6"} for i in range(1, 7)},
}
BLOCK_CLOSES_P = {"div", "table", "ul", "ol", "dl", "h1", "h2", "h3", "h4", "h5", "h6", "section",
                  "header", "footer", "main", "article", "form", "pre", "blockquote", "p"}
HIDDEN_TEXT = {"script", "style"}
_WS = re.compile(r"[\s\x1c-\x1f]+")

LISTLY_LABEL_WORDS = {
    "brand", "model", "trim / edition", "trim/edition", "edition", "year of manufacture",
    "model year", "year", "condition", "transmission", "body type", "fuel type",
    "engine capacity", "mileage",
}
SIBLING_TAGS = {"div", "span", "dt", "td", "li", "p"}
ADJACENT_TAGS = {"dt", "dd", "li", "span", "p", "div"}
CONTAINER_TAGS = {"dl", "ul", "div"}
#: Longer texts are no label.
LONGEST_LABEL = 2 * max(map(len, LISTLY_LABEL_WORDS))
#: An element with more elements inside is a section of the page, not the value of a label.
SECTION = 100


def norm(text: str) -> str:
    """White-space runs to one space, ends trimmed."""
    return _WS.sub(" ", text).strip()


def label_form(text: str) -> str:
    t = norm(text).lower()
    if t.endswith(":"):
        t = t[:-1]
    return t.strip()


class Node:
    """An element: where its text lies in the page's text, and which elements of the page are inside it."""

    __slots__ = ("tag", "attrs", "parent", "index", "last", "start", "end", "following", "latest", "row", "container", "holds_blocks")

    def __init__(self, tag, attrs, parent, index, start):
        self.tag, self.attrs, self.parent, self.index, self.start = tag, attrs, parent, index, start
        self.last, self.end = index, start
        self.following = self.latest = None  # next sibling, last child
        self.holds_blocks = False
        self.row = self if tag == "tr" else parent and parent.row
        self.container = parent and (parent.container or (parent if parent.tag in CONTAINER_TAGS else None))

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())


class Page(HTMLParser):
    """The elements of a page in document order, over one text that holds every visible word once."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.words, self.length = [], 0
        self.root = Node("#root", {}, None, -1, 0)
        self.stack, self.open = [self.root], Counter()
        self.order: list[Node] = []
        self.with_class: dict[str, list[int]] = {}
        try:
            self.feed(html)
            self.close()
        except (AssertionError, ValueError):
            pass
        self._close_from(0)
        self.all_text = " ".join(self.words)

    def text(self, node: Node | None) -> str | None:
        """Normalised text of all text nodes in ``node``, joined by spaces (scripts and styles skipped)."""
        return None if node is None else self.all_text[node.start:max(node.start, node.end - 1)]

    def inside(self, node: Node, name: str) -> list[Node]:
        """Descendants of ``node`` with class ``name``."""
        places = self.with_class.get(name, [])
        return [self.order[i] for i in places[bisect_right(places, node.index):bisect_right(places, node.last)]]

    def _close_from(self, depth: int):
        for node in self.stack[depth:]:
            node.last, node.end = len(self.order) - 1, self.length
            self.open[node.tag] -= 1
        del self.stack[depth:]

    def _close_to(self, names: set[str], stop_at_block=False):
        if not any(self.open[name] > 0 for name in names):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in names:
                return self._close_from(i)
            if stop_at_block and tag in ("table", "ul", "ol", "dl", "div"):
                return

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        if tag in AUTO_CLOSE:
            self._close_to(AUTO_CLOSE[tag], stop_at_block=True)
        elif tag in BLOCK_CLOSES_P:
            self._close_to({"p"}, stop_at_block=True)
        parent = self.stack[-1]
        node = Node(tag, {k.lower(): (v or "") for k, v in attrs}, parent, len(self.order), self.length)
        if parent.latest is not None:
            parent.latest.following = node
        parent.latest = node
        parent.holds_blocks |= tag in ("p", "div", "li", "tr")
        for name in node.classes():
            self.with_class.setdefault(name, []).append(node.index)
        self.order.append(node)
        if tag not in VOID:
            self.stack.append(node)
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.stack[-1].tag == tag.lower() and tag.lower() not in VOID:
            self._close_from(len(self.stack) - 1)

    def handle_endtag(self, tag):
        self._close_to({tag.lower()})

    def handle_data(self, data):
        words = norm(data)
        if words and self.stack[-1].tag not in HIDDEN_TEXT:
            self.words.append(words)
            self.length += len(words) + 1


def _pairs(items):
    return [{"position": i + 1, "label": label, "value": value} for i, (label, value) in enumerate(items)]


def page_facts(html: str | None, site: str | None = None) -> dict:
    """Everything the extractors read from one page, as plain values.

    Candidate pairs are only built for the layout that uses them: class,
    table and adjacency pairs for motorbay, sibling and parent pairs for
    listly (all of them when ``site`` is None).
    """
    layout_b = site in (None, "motorbay")
    layout_a = site in (None, "listly")
    if html is None:
        return {"text": None, "lines": None, "meta": [], "h1": None, "class_pairs": [],
                "table_pairs": [], "adjacent_pairs": [], "sibling_pairs": [], "parent_pairs": [],
                "price_amount": None, "cards": [], "seller_info": None, "premium": False,
                "views_count": None, "member": False}
    page = Page(html)
    nodes, said = page.order, page.text
    text = page.all_text
    blocks = [said(n) for n in nodes if n.tag in ("p", "div", "li", "tr", "h1", "h2", "dd", "dt") and not n.holds_blocks]
    meta = [{"property": n.attrs.get("property"), "name": n.attrs.get("name"),
             "content": n.attrs.get("content")} for n in nodes if n.tag == "meta"]
    h1 = said(next((n for n in nodes if n.tag == "h1"), None))

    def first(name, node=page.root):
        return said(next(iter(page.inside(node, name)), None))

    class_pairs = []
    for n in (page.inside(page.root, "detail-row") if layout_b else []):
        label, value = first("detail-label", n), first("detail-value", n)
        if label is not None and value is not None:
            class_pairs.append((label, value))

    rows: dict[int, list[Node]] = {n.index: [] for n in nodes if n.tag == "tr"} if layout_b else {}
    for n in nodes:
        if rows and n.tag in ("td", "th") and n.row is not None:
            rows[n.row.index].append(n)
    table_pairs = [(said(a), said(b)) for cells in rows.values() for a, b in zip(cells, cells[1:])]

    adjacent_pairs = [(said(a), said(b)) for a, b in neighbours(nodes)] if layout_b else []

    sibling_pairs, parent_pairs = [], []
    for n in (nodes if layout_a else []):
        if n.tag in SIBLING_TAGS and n.end - n.start <= LONGEST_LABEL and label_form(said(n)) in LISTLY_LABEL_WORDS:
            label, parent = label_form(said(n)), n.parent
            if n.following is not None:
                sibling_pairs.append((label, said(n.following)))
            if parent is not page.root and text.startswith(said(n), parent.start):
                rest = text[parent.start + len(said(n)):max(parent.start, parent.end - 1)].strip(" :")
                if rest:
                    parent_pairs.append((label, rest))

    price = first("price-amount")
    cards = [{"title": first("more-card-title", n), "chips": [said(d) for d in page.inside(n, "option-chip")],
              "body": first("more-card-body", n)} for n in page.inside(page.root, "more-card")]
    seller, views = first("seller-info"), first("views-count")
    return {
        "text": text, "lines": "\n".join(b for b in blocks if b), "meta": meta, "h1": h1,
        "class_pairs": _pairs(class_pairs), "table_pairs": _pairs(table_pairs),
        "adjacent_pairs": _pairs(adjacent_pairs), "sibling_pairs": _pairs(sibling_pairs),
        "parent_pairs": _pairs(parent_pairs), "price_amount": price, "cards": cards,
        "seller_info": seller, "premium": "premium-badge" in page.with_class,
        "views_count": views, "member": "MEMBER" in text,
    }


def neighbours(nodes: list[Node]):
    """Consecutive list items and blocks that share a container, each pair once.

    Neither does an element pair with one inside it, nor with a whole section of the page.
    """
    before = None
    for node in nodes:
        if node.tag in ADJACENT_TAGS:
            if (before is not None and before.container is not None and before.container is node.container
                    and before.last < node.index and node.last - node.index <= SECTION):
                yield before, node
            before = node
