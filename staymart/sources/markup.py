"""Lenient HTML parser for selecting elements in a page and extracting their visible text.

Unclosed elements end with their parent or the page, unmatched end tags are ignored, and the
contents of comments, scripts and styles are skipped.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from html import unescape
from typing import Literal

# Elements whose start and end tags introduce a line break.
LINE_BREAK_TAGS = frozenset("br div p li h1 h2 h3 h4 h5 h6".split())
# Elements without children: HTML void elements, plus script and style, whose content is skipped.
LEAF_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr script style".split()
)

# A tag ends at the first ">" outside a quoted value.
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+>?"""
# Matches a comment, a whole script or style, a tag or a declaration, even if truncated at EOF.
_MARKUP = re.compile(
    r"(<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|script(?=[\s/>]){_REST_OF_TAG}.*?(?:</script(?=[\s/>])[^>]*>?|\Z)"
    rf"|style(?=[\s/>]){_REST_OF_TAG}.*?(?:</style(?=[\s/>])[^>]*>?|\Z)"
    rf"|/?[a-z]{_REST_OF_TAG}"
    r"|[!?/][^>]*>?))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_WHITESPACE = re.compile(r"[ \t\n\f\r]+")
# A decimal character reference with more digits than any valid code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{8,})")


def tokenize_html(html: str) -> list[str]:
    """Split HTML into alternating text and markup tokens, starting and ending with text."""
    return _MARKUP.split(html)


def decode_references(text: str) -> str:
    """Decode HTML character references. Out-of-range code points become U+FFFD."""
    if "&" not in text:
        return text
    # Truncate to avoid Python's int parsing limit; eight digits already exceed the Unicode range.
    return unescape(
        _LONG_CHAR_REFERENCE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


@dataclass(frozen=True)
class Selector:
    """Matches elements by tag and, optionally, exact attribute value, parent and child position.

    Tag and attribute names must be lowercase and are matched case-insensitively.
    """

    tag: str
    attribute: tuple[str, str] | None = None
    parent: "Selector | None" = None
    position: Literal["first", "last"] | None = None


class TagCache(dict):
    """Caches parsed markup as (tag name, is end tag, attributes), since pages repeat most tags."""

    def __missing__(self, markup: str) -> tuple[str, bool, dict[str, str]]:
        tag_match = _TAG_NAME.match(markup)
        if not tag_match or not markup.endswith(">"):
            return "", False, {}
        name, attributes = tag_match[2].lower(), {}
        if name not in ("script", "style"):
            for key, *value in _ATTRIBUTE.findall(markup, tag_match.end()):
                attributes.setdefault(key.lower(), decode_references("".join(value)))
        return self.setdefault(markup, (name, bool(tag_match[1]), attributes))


class TokenizedPage:
    """An HTML page split into alternating text and markup tokens.

    Elements are identified by the token index of their start tag; 0 is the document root.
    """

    def __init__(self, html: str, tag_cache: TagCache):
        self.tags = tag_cache
        self.pieces = tokenize_html(html)
        self.by_start_tag: dict[str, list[int]] = defaultdict(list)
        self.parent = [0] * len(self.pieces)
        self.end = [len(self.pieces)] * len(self.pieces)
        self.children: dict[str, dict[int, int]] = {"first": {}, "last": {}}
        self.breaks: set[int] = set()
        self._nest()

    def _nest(self) -> None:
        """Match start and end tags to build the element tree and record line breaks."""
        first_child = self.children["first"]
        last_child = self.children["last"]
        open_elements = [0]
        open_names = []
        open_counts = defaultdict(int)
        for idx in range(1, len(self.pieces), 2):
            name, is_end_tag, _ = self.tags[self.pieces[idx]]
            if is_end_tag:
                while open_counts[name]:
                    closed_name = open_names.pop()
                    open_counts[closed_name] -= 1
                    self.end[open_elements.pop()] = idx
                    if closed_name in LINE_BREAK_TAGS:
                        self.breaks.add(idx)
                    if closed_name == name:
                        break
            elif name:
                self.by_start_tag[self.pieces[idx]].append(idx)
                self.parent[idx] = parent = open_elements[-1]
                first_child.setdefault(parent, idx)
                last_child[parent] = idx
                if name in LINE_BREAK_TAGS:
                    self.breaks.add(idx)
                if name in LEAF_TAGS:
                    self.end[idx] = idx
                else:
                    open_elements.append(idx)
                    open_names.append(name)
                    open_counts[name] += 1

    def select(self, selector: Selector) -> list[int]:
        """Return the matching elements in document order."""
        matches, required_attr = [], selector.attribute
        for start_tag, elements in self.by_start_tag.items():
            name, _, attributes = self.tags[start_tag]
            if name == selector.tag and (
                not required_attr or required_attr in attributes.items()
            ):
                matches += elements
        if selector.parent:
            parents = set(self.select(selector.parent))
            matches = [idx for idx in matches if self.parent[idx] in parents]
        if selector.position:
            matches = [
                idx
                for idx in matches
                if self.children[selector.position][self.parent[idx]] == idx
            ]
        return sorted(matches)

    def text(self, element: int) -> str:
        """Return the element's non-empty lines, entities decoded and ASCII whitespace collapsed."""
        lines = [[]]
        for idx in range(element + 1, self.end[element], 2):
            if lines[-1] and idx - 1 in self.breaks:
                lines.append([])
            if self.pieces[idx]:
                lines[-1].append(decode_references(self.pieces[idx]))
        normalized_lines = [
            _WHITESPACE.sub(" ", "".join(line)).strip(" ") for line in lines
        ]
        return "\n".join(filter(None, normalized_lines))

    def cards(
        self, card: Selector, fields: Sequence[Selector]
    ) -> list[tuple[str | None, ...]]:
        """Return one tuple per card with the text of each field's first match in it, or None."""

        def get_field_text(element: int, matches: list[int]) -> str | None:
            n = bisect_right(matches, element)
            return (
                self.text(matches[n])
                if n < len(matches) and matches[n] < self.end[element]
                else None
            )

        field_matches = [self.select(field) for field in fields]
        return [
            tuple(get_field_text(idx, matches) for matches in field_matches)
            for idx in self.select(card)
        ]
