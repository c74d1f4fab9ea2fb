"""Lenient HTML parser that stores the DOM as flat lists, so deep nesting cannot overflow the stack."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements; all others are treated as inline.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
# Paragraph-level blocks, which are never the container of the whole text.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote br dd dl dt figcaption hr li ol p pre ul".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not part of the visible page text.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node:
    """A DOM element. Its subtree is ``nodes[number:end]``, and its ``parent`` precedes it."""

    __slots__ = ("attributes", "end", "in_link", "number", "parent", "tag", "unseen")

    def __init__(
        self, number: int, tag: str, attributes: dict, parent: Node | None
    ) -> None:
        self.number, self.end = number, number + 1
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.in_link = bool(parent) and (
            parent.in_link or (tag == "a" and "href" in attributes)
        )
        self.unseen = bool(parent) and (
            parent.unseen or tag in IGNORED_TAGS or _is_hidden(attributes)
        )


class Page(HTMLParser):
    """A parsed page with ``nodes`` and ``texts`` in document order. The first node is the body.

    Each entry in ``texts`` is a ``(node, decoded_text)`` pair, and ``(None, " ")`` marks a block
    boundary. Missing end tags are implied, and unmatched ones are ignored.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.nodes = [Node(0, "body", {}, None)]
        self.texts: list[tuple[Node | None, str]] = []
        self._current = self.nodes[0]
        self._open: dict[str, list[Node]] = defaultdict(list)
        # Browsers treat "<![" as the start of a comment, but HTMLParser would fail on it.
        self.feed(html.replace("<![", "<!_["))
        if not self.rawdata.startswith("<"):
            self.close()
        while self._current.parent:
            self._close(self._current)
        self.nodes[0].end = len(self.nodes)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            if tag != "br":
                self._imply_end(("p",), ("button", "noscript", "object", "template"))
                if tag in HEADING_TAGS and self._current.tag in HEADING_TAGS:
                    self._close(self._current)
            self._end_block()
        if tag in IMPLIED_END_TAGS:
            self._imply_end(*IMPLIED_END_TAGS[tag])
        node = Node(len(self.nodes), tag, dict(attrs), self._current)
        self.nodes.append(node)
        if tag not in VOID_TAGS:
            self._current = node
            self._open[tag].append(node)

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._close(self._open[tag][-1])
        elif tag in ("p", "br"):
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self.texts.append((self._current, data))

    def _imply_end(
        self, tags_to_close: tuple[str, ...], scope_tags: tuple[str, ...]
    ) -> None:
        for tag in tags_to_close:
            if self._open[tag]:
                node = self._open[tag][-1]
                open_scopes = (self._open[scope_tag] for scope_tag in scope_tags)
                if not any(
                    nodes and nodes[-1].number > node.number for nodes in open_scopes
                ):
                    self._close(node)

    def _close(self, node: Node) -> None:
        while self._current is not node.parent:
            closed, self._current = self._current, self._current.parent
            closed.end = len(self.nodes)
            self._open[closed.tag].pop()
            if closed.tag in BLOCK_TAGS:
                self._end_block()

    def _end_block(self) -> None:
        if not self._current.unseen:
            self.texts.append((None, " "))


def _is_hidden(attributes: dict) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )
