"""Parse possibly malformed HTML into a tree of block elements with visible text as leaves."""

import re
from collections import Counter
from enum import IntEnum, auto
from html import unescape
from typing import NamedTuple

from riskloom.llm.tree_crf import UNKNOWN


class NodeKind(IntEnum):
    """Node types distinguished by the content model."""

    TEXT = 0
    PAGE = auto()
    DIVISION = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    CHROME = auto()
    PARAGRAPH = auto()
    HEADLINE = auto()
    HEADING = auto()
    GROUP = auto()
    ITEM = auto()


# In a labelled page, this attribute marks an element's text as content (1) or boilerplate (0).
LABEL_ATTRIBUTE = "data-main-text"

# Bit flags derived from class, id, role and itemprop. "content with-sidebar" sets both.
CONTENT_HINT, CLUTTER_HINT = 1, 2

# Block-level tags by node kind. Other tags are inline, except custom elements, which are blocks.
_BLOCK_TAGS = {
    NodeKind.DIVISION: "div section center details hgroup",
    NodeKind.ARTICLE: "article",
    NodeKind.MAIN: "main",
    NodeKind.HEADER: "header",
    NodeKind.CHROME: "nav menu aside footer form fieldset dialog address",
    NodeKind.PARAGRAPH: "p pre summary legend caption figcaption",
    NodeKind.HEADLINE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6",
    NodeKind.GROUP: "ul ol dl table thead tbody tfoot tr blockquote figure",
    NodeKind.ITEM: "li dt dd td th",
}
_KIND_BY_TAG = {
    tag: int(kind) for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()
}
_IGNORED_TAGS = frozenset(
    "html head body b i u s em strong font code small sub sup "
    "area base col embed img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = (
    "script style title textarea noscript template iframe svg select object video audio"
)
_INVISIBLE_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.I) for tag in _INVISIBLE_TAGS.split()
}
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": {"tr", *_CELL_TAGS},
}

# Words that sites commonly use in classes, ids and roles.
_CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr
    legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo rail recommended related replies reply respond responses search share sharing side sidebar
    signup social sponsor sponsored subscribe tags toolbar topbar trending widget""".split()
)

_MARKUP = re.compile(
    r"""<(?:
        (/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    )""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    f"class|id|role|itemprop|hidden|style|{LABEL_ATTRIBUTE}", re.I
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.I)
# No valid code point has eight digits, and int() rejects strings with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MAX_DEPTH = 512


class Node(NamedTuple):
    """A node of a parsed page. Only text nodes have non-zero character counts."""

    parent: int
    depth: int
    kind: int
    hints: int = 0
    label: int = UNKNOWN
    n_chars: int = 0
    n_linked: int = 0


class _OpenElement(NamedTuple):
    """An unclosed element, its enclosing block, and the state that its text inherits."""

    tag: str
    block_tag: str
    node: int
    label: int
    is_link: bool
    is_hidden: bool


def _parse_attributes(source: str) -> tuple[int, int, bool, bool]:
    """Parse an element's attribute string into ``(hints, label, is_link, is_hidden)``."""
    if not _RELEVANT_ATTRIBUTE.search(source):
        return 0, UNKNOWN, "href" in source.lower(), False
    attrs = {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    hints = CONTENT_HINT * bool(words & _CONTENT_WORDS)
    hints |= CLUTTER_HINT * bool(words & _BOILERPLATE_WORDS)
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    label = {"0": 0, "1": 1}.get(attrs.get(LABEL_ATTRIBUTE), UNKNOWN)
    return hints, label, "href" in attrs, is_hidden


class Page:
    """A parsed page: its ``nodes`` in document order and the ``texts`` of its text nodes."""

    def __init__(self, html: str):
        self.nodes = [Node(0, 0, NodeKind.PAGE)]
        self.texts = []
        self._open = [_OpenElement("", "", 0, UNKNOWN, False, False)]
        self._n_open = Counter()
        self._pieces, self._n_linked = [], 0
        html, pos = html.removeprefix("\ufeff"), 0
        while match := _MARKUP.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            (slash, tag, attributes), pos = match.groups(), match.end()
            if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if tag == "br":
                self._add_text(" ")
            elif slash:
                self._end(tag)
            elif tag not in _INVISIBLE_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                end_match = _INVISIBLE_END_PATTERNS[tag].search(html, pos)
                pos = end_match.end() if end_match else len(html)
        self._add_text(html[pos:])
        self._end_text()

    def _add_text(self, text: str) -> None:
        current = self._open[-1]
        if not current.is_hidden:
            if "&" in text:
                text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
            self._pieces.append(text)
            if current.is_link:
                self._n_linked += len(text.strip())

    def _end_text(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            current, n_chars = self._open[-1], len(text)
            depth = self.nodes[current.node].depth + 1
            n_linked = min(self._n_linked, n_chars)
            self.nodes.append(
                Node(
                    current.node,
                    depth,
                    NodeKind.TEXT,
                    0,
                    current.label,
                    n_chars,
                    n_linked,
                )
            )
            self.texts.append(text)
        self._pieces, self._n_linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _KIND_BY_TAG or tag == "hr" or "-" in tag
        if is_block:
            self._end_text()
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in implied_end_tags:
                self._end(open_tag)
        if tag == "hr":
            return
        _, block_tag, node, parent_label, in_link, in_hidden = self._open[-1]
        hints, label, is_link, is_hidden = _parse_attributes(attributes)
        if is_block:
            parent = (
                node if self.nodes[node].depth < _MAX_DEPTH else self.nodes[node].parent
            )
            block_tag, node = tag, len(self.nodes)
            kind = _KIND_BY_TAG.get(tag, NodeKind.DIVISION)
            self.nodes.append(Node(parent, self.nodes[parent].depth + 1, kind, hints))
        else:
            is_link = is_link or hints >= CLUTTER_HINT or tag == "label"
        label = parent_label if label == UNKNOWN else label
        is_hidden = is_hidden or in_hidden or tag == "button"
        self._open.append(
            _OpenElement(tag, block_tag, node, label, is_link or in_link, is_hidden)
        )
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants, dropping empty blocks."""
        if tag == "p":
            self._end_text()
        while self._n_open[tag]:
            current = self._open[-1]
            if current.tag == current.block_tag:
                self._end_text()
                if current.node == len(self.nodes) - 1:
                    self.nodes.pop()
            self._n_open[self._open.pop().tag] -= 1
            if current.tag == tag:
                return
