"""Parse an HTML page into a tree of block elements with text blocks in document order."""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

# Text content elements. Siblings of the same kind can repeat freely, so they share one tree node.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption tr".split()
)
# Layout elements.
CONTAINER_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset menu dialog details summary "
    "address center hgroup table thead tbody tfoot td th".split()
)
# Elements whose text is not part of the visible page content.
IGNORED_TAGS = frozenset(
    "title script style noscript template svg iframe object select textarea button".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Deeper elements are merged into their ancestor's node to bound recursion during tree traversal.
MAX_DEPTH = 100


class Node:
    """A block element. ``hints`` holds the words in its class, id and role, with digits removed.

    If ``repeats`` is true, the node represents all siblings with the same tag and hints.
    """

    def __init__(self, tag: str, hints: frozenset[str] = frozenset()):
        self.tag, self.hints = tag, hints
        self.repeats = False
        self.children: list[Node] = []
        self.blocks: list[Block] = []
        self.shared: dict[tuple, Node] = {}

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()


class Block(NamedTuple):
    """Text between two block boundaries, with its page position and non-link character count."""

    place: int
    text: str
    n_unlinked: int


def _extract_attribute_hints(
    attributes: list[tuple[str, str | None]],
) -> frozenset[str]:
    raw_hints = [
        value or "" for name, value in attributes if name in ("class", "id", "role")
    ]
    raw_hints += [name for name, _ in attributes if name == "hidden"]
    return frozenset(
        map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", " ".join(raw_hints)))
    )


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Node("body")
        self._open = [("body", self.root)]
        self._n_open: Counter[str] = Counter()
        self._unseen: str | None = None
        self._pieces: list[str] = []
        self._in_link = False
        self._n_linked = self._n_blocks = 0

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = Block(self._n_blocks, text, max(0, len(text) - self._n_linked))
                self._open[-1][1].blocks.append(block)
                self._n_blocks += 1
            self._pieces, self._n_linked = [], 0

    def _close_innermost(self) -> str:
        tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        return tag

    def _open_element(self, tag: str, hints: frozenset[str]) -> None:
        while self._open[-1][0] == "p" or self._open[-1][0] in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_innermost()
        parent = self._open[-1][1]
        node = (
            parent if len(self._open) > MAX_DEPTH else parent.shared.get((tag, hints))
        )
        if node is None:
            node = Node(tag, hints)
            parent.children.append(node)
            if tag in PROSE_TAGS:
                parent.shared[tag, hints], node.repeats = node, True
        self._open.append((tag, node))
        self._n_open[tag] += 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen:
            return
        if tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self.end_block()
            self._open_element(
                tag, _extract_attribute_hints(attrs) if attrs else frozenset()
            )
        elif tag == "a":
            self._in_link = True
        elif tag in BREAK_TAGS:
            self.end_block()
        elif tag in IGNORED_TAGS:
            self._unseen = tag

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            self._unseen = None if tag == self._unseen else self._unseen
        elif tag == "a":
            self._in_link = False
        elif self._n_open.get(tag):
            self.end_block()
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._n_linked += len(data) * self._in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)


def outline(html: str) -> Node:
    """Parse possibly malformed HTML, decoding character references and collapsing whitespace."""
    parser = _OutlineParser()
    # Truncate numeric character references: Python rejects integers with thousands of digits,
    # and any value over seven digits is an invalid code point anyway.
    parser.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    ends_inside_markup = re.match("<[a-zA-Z/!?]", parser.rawdata)
    if not ends_inside_markup:
        parser.close()
    parser.end_block()
    return parser.root
