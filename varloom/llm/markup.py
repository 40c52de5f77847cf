"""A lenient HTML parser that produces flat lists of elements and text runs."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Block elements end a text block, void elements have no content, and raw text is not markup.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = ("iframe", "noscript", "script", "style", "textarea", "title")

# Omitted end tags: start tag -> (tags it closes, scope boundaries that keep an outer one open).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:-->|\Z))
        | ({"|".join(RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
        | [!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    """An HTML element and the index of its parent. Elements are indexed in document order."""

    tag: str
    attributes: str
    parent: int


class TextRun(NamedTuple):
    """Decoded text with the indices of its enclosing element and text block."""

    text: str
    element: int
    block: int


class Page:
    """A page parsed into `elements` and `runs`. Element 0 is the body, even without a body tag."""

    def __init__(self, html: str):
        self.elements = [Element("body", "", -1)]
        self.runs: list[TextRun] = []
        self._block = 0
        self._open = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if tag and (tag := tag.lower()) not in ("html", "head", "body"):
                self._block += tag in BLOCK_TAGS
                if closing_slash:
                    self._close((tag,))
                else:
                    self._start(tag, attributes)
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERSIZED_CHARREF_PATTERN.sub("�", text))
        if text:
            self.runs.append(TextRun(text, self._open[-1], self._block))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close(("p",))
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        self.elements.append(Element(tag, attributes, self._open[-1]))
        if tag == "br":
            self._add_text(" ")
        if tag not in VOID_TAGS and attributes[-2:] not in ("/", " /", '"/', "'/"):
            self._depths[tag].append(len(self._open))
            self._open.append(len(self.elements) - 1)

    def _close(self, tags: tuple[str, ...], scope_tags: tuple[str, ...] = ()) -> None:
        """Close the innermost open element matching `tags`, along with its descendants.

        Do nothing if an element matching `scope_tags` is still open inside it.
        """
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                self._depths[self.elements[self._open.pop()].tag].pop()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )
