"""Parse possibly malformed HTML into an element tree and its text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Block-level tags: those that hold paragraph text, those that group it, and other containers.
PARAGRAPH_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
TEXT_GROUP_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "summary td th".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | TEXT_GROUP_TAGS | CONTAINER_TAGS | {"hr"}
# Void elements, document structure elements, and elements whose content is not parsed as HTML.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Start tag -> (open tags it implicitly closes, scope tags that prevent this if opened later).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)


@dataclass(eq=False)
class Element:
    tag: str
    attributes: str
    parent: "Element | None" = field(repr=False)


@dataclass
class Block:
    """An unbroken run of text: its enclosing block element and its (element, text) fragments."""

    owner: Element
    pieces: list[tuple[Element, str]]


class Page:
    """A parsed page, with ``elements`` ordered parents first and ``blocks`` in document order.

    Accepts any string. Missing end tags are tolerated and unmatched ones are ignored. Parsing is
    iterative and runs in linear time, regardless of nesting depth.
    """

    def __init__(self, html: str):
        root = Element("body", "", None)
        self.elements, self.blocks = [root], []
        self._open = [(root, root)]
        self._depths = defaultdict(list)
        self._block = None
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : match.start()])
            pos, tag = match.end(), (match[2] or "").lower()
            if tag in _BLOCK_TAGS or tag == "br":
                self._block = None
            if match[1]:
                self._close((tag,))
            elif tag in _RAW_TEXT_TAGS and not match[3].endswith("/"):
                end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                    html, pos
                )
                pos = end_match.start() if end_match else len(html)
            elif tag and tag not in _DOCUMENT_TAGS:
                self._start(tag, match[3])
        self._add_text(html[pos:])

    def _add_text(self, text: str) -> None:
        if not text or (self._block is None and text.isspace()):
            return
        element, owner = self._open[-1]
        if self._block is None or self._block.owner is not owner:
            self._block = Block(owner, [])
            self.blocks.append(self._block)
        self._block.pieces.append((element, _decode_references(text)))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close(("p",))
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parent, owner = self._open[-1]
        element = Element(tag, attributes, parent)
        self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append((element, element if tag in _BLOCK_TAGS else owner))

    def _close(self, tags: tuple[str, ...], scope_tags: tuple[str, ...] = ()) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop()[0].tag].pop()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [0] + [depths[-1] for tag in tags if (depths := self._depths.get(tag))]
        )


def _decode_references(text: str) -> str:
    """Decode character references, including numeric ones that exceed the ``int`` digit limit."""
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text)
