"""Parse HTML into a tree of block elements and the text blocks they contain.

Like a browser, the parser is lenient: it closes unclosed elements and ignores unmatched end tags.
Sibling paragraphs, list items and similar elements with the same tag and hints share a node, so
pages with the same layout produce equal trees regardless of article length.
"""

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Block-level tags. Repeating siblings with the same tag and hints share a node; containers do not.
REPEATING_TAGS = frozenset(
    """p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd tr pre blockquote figure figcaption caption address
    summary option button""".split()
)
CONTAINER_TAGS = frozenset(
    """div section article main header footer nav aside form fieldset table thead tbody tfoot td th
    details dialog menu center hgroup select object video audio canvas""".split()
)

# For each start tag: the open elements it implicitly closes, and the ancestors that stop the search.
_TABLE_CELL_END_RULE = ({"td", "th"}, {"tr", "table"})
_DEFINITION_END_RULE = ({"dt", "dd"}, {"dl"})
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": _DEFINITION_END_RULE,
    "dd": _DEFINITION_END_RULE,
    "td": _TABLE_CELL_END_RULE,
    "th": _TABLE_CELL_END_RULE,
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}

# Text in elements nested deeper than this is assigned to the ancestor at this depth.
MAX_DEPTH = 100

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|template|svg|iframe)(?![\w-])
            (?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LONG_CHAR_REF_PATTERN = re.compile("&#0*+[0-9]{8,}+;?")


class Node(NamedTuple):
    """An element's parent index, tag, and keywords from its class, id and role."""

    parent: int
    tag: str
    hints: str


class Block(NamedTuple):
    """Whitespace-normalized text with its node index and approximate link character count."""

    node: int
    text: str
    link_chars: int


class Page:
    """A parsed page: ``nodes`` (parents first, root at index 0) and ``blocks`` in document order."""

    def __init__(self, html: str):
        self.nodes = [Node(-1, "body", "")]
        self.blocks: list[Block] = []
        self._open = [0]
        self._shared: dict[Node, int] = {}
        self._pending: list[str] = []
        self._link_chars = 0

        parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0], in_link := False)
        for closing, tag, attributes, text in zip(
            *[parts[group::5] for group in (2, 3, 4, 5)]
        ):
            tag = tag and tag.lower()
            if tag in REPEATING_TAGS or tag in CONTAINER_TAGS:
                self._end_block()
                if closing:
                    self._close({tag}, set())
                    in_link = False
                else:
                    self._start(tag, _extract_hints(attributes))
            elif tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag == "br":
                self._pending.append(" ")
            elif tag == "hr":
                self._end_block()
            if text:
                self._add_text(text, in_link)
        self._end_block()

    def _add_text(self, text: str, in_link: bool) -> None:
        if "&" in text:
            text = unescape(
                re.sub(
                    "&#0+(?=[0-9])", "&#", _LONG_CHAR_REF_PATTERN.sub("\ufffd", text)
                )
            )
        self._pending.append(text)
        self._link_chars += in_link * len(text)

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(
                    Block(self._open[-1], text, min(self._link_chars, len(text)))
                )
            self._pending, self._link_chars = [], 0

    def _start(self, tag: str, hints: str) -> None:
        if self.nodes[self._open[-1]].tag == "p" and tag not in ("button", "select"):
            self._open.pop()
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if len(self._open) < MAX_DEPTH:
            node = Node(self._open[-1], tag, hints)
            index = len(self.nodes)
            if tag in REPEATING_TAGS:
                index = self._shared.setdefault(node, index)
            if index == len(self.nodes):
                self.nodes.append(node)
            self._open.append(index)

    def _close(self, tags: set[str], boundary_tags: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.nodes[self._open[depth]].tag
            if tag in tags:
                del self._open[depth:]
            if tag in tags or tag in boundary_tags:
                return


@lru_cache(maxsize=4_096)
def _extract_hints(attributes: str) -> str:
    """Extract attribute keywords, dropping digits as they usually identify the page, not a role."""
    keywords = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if name in ("class", "id", "role", "itemprop"):
            keywords.update(re.findall("[a-z]+(?:[_-]+[a-z]+)*", value))
        elif (
            name == "hidden"
            or name == "style"
            and re.search(r"display\s*:\s*none", value)
        ):
            keywords.add("hidden")
    return " ".join(sorted(keywords))
