"""A lenient HTML parser that produces flat lists of elements and text runs."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags that are often left unclosed, and whose unmatched end tags must not close a block.
_FORMATTING_TAGS = frozenset("b big code em font i s small span strong u".split())
# The open blocks that each start tag implicitly closes. Every block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]) .*? (?:</(?P=raw)\s*>|\Z)
           | (?P<end>/?) (?P<tag>[a-z][^\s/>]*) (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
           | [!?][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Python cannot parse integers with thousands of digits. Like any out-of-range code point, these decode to U+FFFD.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,}")


@dataclass
class Element:
    """An HTML element. `parent` and `block` (the nearest block ancestor, or itself) index into the element list."""

    tag: str
    attributes: dict[str, str]
    parent: int
    block: int


class TextRun(NamedTuple):
    """Decoded text between two tags. Runs with the same `paragraph` number render as one block."""

    paragraph: int
    element: int
    text: str


class HtmlTree:
    """A parsed page: its `elements` (parents first, body at index 0) and visible text `runs` in document order.

    Unclosed elements are closed with their parent, and unmatched end tags are ignored. A single `<br>` becomes
    a space, and two consecutive ones end the paragraph.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", {}, 0, 0)]
        self.runs: list[TextRun] = []
        self._current = 0
        self._paragraph = 0
        self._after_break = False
        self._open_tags: Counter[str] = Counter()
        position = int(html.startswith("\N{BYTE ORDER MARK}"))
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if markup["end"]:
                self._end(tag)
            else:
                self._start(tag, markup["attributes"])
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if text:
            decoded = (
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("&#65533", text))
                if "&" in text
                else text
            )
            self.runs.append(TextRun(self._paragraph, self._current, decoded))
            self._after_break &= text.isspace()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
            self._paragraph += self._after_break
            self._after_break = True
        elif tag in BLOCK_TAGS:
            self._paragraph += 1
            while (
                block := self.elements[self.elements[self._current].block].tag
            ) in _IMPLIED_END_TAGS.get(tag, {"p"}):
                self._end(block)
        if tag in _VOID_TAGS or (
            tag not in BLOCK_TAGS and raw_attributes.endswith("/")
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        index = len(self.elements)
        block = index if tag in BLOCK_TAGS else self.elements[self._current].block
        self.elements.append(Element(tag, attributes, self._current, block))
        self._current = index
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._paragraph += tag in BLOCK_TAGS
        target_open_count = max(0, self._open_tags[tag] - 1)
        while self._open_tags[tag] > target_open_count:
            element = self.elements[self._current]
            if element.tag in BLOCK_TAGS and tag in _FORMATTING_TAGS:
                return
            self._open_tags[element.tag] -= 1
            self._current = element.parent
