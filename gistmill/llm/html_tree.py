"""Parse a web page into a tree of block elements in a single pass, tolerating malformed HTML."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Tags grouped by HTML parsing behaviour. All others are inline: they neither split text nor create a node.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section select summary svg table tbody td"
    " template tfoot th thead tr ul".split()
)
BREAK_TAGS = frozenset(("br", "hr"))
INLINE_CONTAINER_TAGS = frozenset(("button", "select", "svg", "template"))
# The open elements that each start tag implicitly closes, innermost first.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</(?P=raw)\s*>|\Z)
           | (?P<slash>/?) (?P<tag>[a-z][^\s/>]*) (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
           | [!?][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Numeric references too long for any code point, which could exceed Python's int conversion limit.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Node:
    """An element, or a block of ``text`` if ``tag`` is empty. The counts exclude the node's own tag."""

    tag: str
    parent: Node | None
    attributes: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    children: list[Node] = field(default_factory=list)


def parse(page: str) -> list[Node]:
    """Return the page's nodes in document order, starting with the body. Counts are set only on text nodes."""
    builder, pos = _TreeBuilder(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > pos:
            builder.add_text(page[pos : match.start()])
        pos = match.end()
        if match["tag"] and match["slash"]:
            builder.end(match["tag"].lower())
        elif match["tag"]:
            builder.start(match["tag"].lower(), match["attributes"])
    builder.add_text(page[pos:])
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", None)]
        self._current = self.nodes[0]
        self._open = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._link_tags = 0
        self._link_holder: Node | None = None

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        if self._link_holder:
            self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._link_holder, self._link_tags = self._current, self._link_tags + 1
        elif tag in BREAK_TAGS:
            self.end_block()
        elif tag in BLOCK_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self.end_block()
            for tag_to_close in (
                ()
                if tag in INLINE_CONTAINER_TAGS
                else ("p", *IMPLIED_END_TAGS.get(tag, ()))
            ):
                if self._current.tag == tag_to_close:
                    self._leave()
            self._current = self._add(Node(tag, self._current, attributes))
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_holder = None
        elif tag in BLOCK_TAGS:
            self.end_block()
            while self._open[tag] and self._leave() != tag:
                pass

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_chars = min(self._link_chars, len(text))
            self._add(
                Node(
                    "",
                    self._current,
                    "",
                    text,
                    len(text),
                    link_chars,
                    self._link_tags,
                    self._link_tags,
                )
            )
        self._pieces, self._link_chars, self._link_tags = [], 0, 0

    def _add(self, node: Node) -> Node:
        self._current.children.append(node)
        self.nodes.append(node)
        return node

    def _leave(self) -> str:
        closed_node, self._current = self._current, self._current.parent
        self._open[closed_node.tag] -= 1
        if self._link_holder is closed_node:
            self._link_holder = None
        return closed_node.tag
