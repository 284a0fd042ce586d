"""Parse HTML into leaf blocks: the runs of visible text between block-level tags.

The parser runs in linear time and, like a browser, tolerates malformed markup. Unclosed elements
are closed with their parent, unmatched end tags are ignored, and a tag truncated at the end of the
page is dropped.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Raw text elements (code or controls), whose content is skipped up to the end tag.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
# Elements whose content is excluded from the page text.
_IGNORED_TAGS = frozenset(
    "template svg select button object canvas audio video".split()
)
# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that do not interrupt a line of text.
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<!--(?:-?>|.*?(?:-->|\Z))"
    rf"|<(?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element with its raw attribute string."""

    tag: str
    attributes: str = ""
    parent: "Element | None" = field(default=None, repr=False)
    depth: int = 0


@dataclass(eq=False, slots=True)
class Block:
    """A run of whitespace-normalised text and its position in the element tree.

    Attributes:
        link_chars: Number of characters inside links.
        climb: Number of elements closed between the previous block and this one.
    """

    text: str
    element: Element
    link_chars: int
    climb: int


class Page:
    """A parsed page: block-level ``elements`` (parents first) and ``blocks`` in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("page")]
        self.blocks: list[Block] = []
        self._open = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._unseen = self._link_chars = self._shallowest = 0
        self._in_link = False
        self._parts: list[str] = []
        position = 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            if match["tag"]:
                self._add_tag(
                    match["tag"].lower(), match["attributes"], bool(match["end"])
                )
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._unseen:
            self._parts.append(_decode_entities(text))
            self._link_chars += self._in_link * len(self._parts[-1].strip())

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            self._parts.append(" ")
        elif tag not in _INLINE_TAGS:
            if not (self._unseen or tag in _IGNORED_TAGS):
                self._end_block()
            if is_end_tag:
                self._close(tag)
            elif tag not in _VOID_TAGS and not (
                tag in _IGNORED_TAGS and attributes.endswith("/")
            ):
                self._start(tag, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        if self._open.tag == "p" and tag not in _IGNORED_TAGS:
            self._close("p")
        while self._open.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open.tag)
        self._open = Element(tag, attributes, self._open, self._open.depth + 1)
        self.elements.append(self._open)
        self._open_tags[tag] += 1
        self._unseen += tag in _IGNORED_TAGS

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, self._open = self._open.tag, self._open.parent
            self._open_tags[closed_tag] -= 1
            self._unseen -= closed_tag in _IGNORED_TAGS
        self._shallowest = min(self._shallowest, self._open.depth)

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            n_closed = (
                self.blocks[-1].element.depth - self._shallowest if self.blocks else 0
            )
            self.blocks.append(
                Block(text, self._open, min(self._link_chars, len(text)), n_closed)
            )
            self._shallowest, self._in_link = self._open.depth, False
        self._parts, self._link_chars = [], 0


def _decode_entities(text: str) -> str:
    """Decode HTML character references, guarding against Python's integer parsing digit limit."""
    if "&#" in text:
        text = re.sub(r"&#[1-9]\d{7,};?", "�", re.sub(r"&#0+(?=\d)", "&#", text))
    return unescape(text)
