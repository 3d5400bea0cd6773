"""HTML parsing into a tree of block elements whose leaves are the visible text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from staymart.sources.markup import (
    LEAF_TAGS,
    TagCache,
    decode_references,
    tokenize_html,
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that make up body text, and their containers.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption table caption thead tbody tfoot tr th hr "
    "address details summary hgroup".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article main section div td center nav menu header footer aside form fieldset dialog".split()
)
# Elements whose text is not part of the page's prose.
IGNORED_TAGS = frozenset(
    "title noscript template svg iframe object canvas audio video button select textarea".split()
)
# Start tags that implicitly close an open element. Any block closes a paragraph or heading.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"td", "th", "tr"},
}
IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """An element, or a text block if ``tag`` is empty. The counts include all descendants."""

    tag: str
    parent: int
    attributes: dict[str, str] = field(default_factory=dict)
    text: str = ""
    # Index of the first node after this node's subtree.
    end: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    # Number of form controls directly inside the element or in one of its child paragraphs.
    own_controls: int = 0

    @property
    def look(self) -> tuple:
        """The (parent, tag, class) key shared by siblings with the same role."""
        return self.parent, self.tag, self.attributes.get("class")


class _OpenElement(NamedTuple):
    tag: str
    block: int
    in_link: bool
    mute: bool


def parse_page(html: str, tag_cache: TagCache) -> list[Node]:
    """Parse HTML into nodes in document order, body first, tolerating unclosed and stray tags."""
    builder = _TreeBuilder()
    tokens = tokenize_html(html)
    builder.add_text(tokens[0])
    for markup, text in zip(tokens[1::2], tokens[2::2]):
        name, is_end_tag, attributes = tag_cache[markup]
        if is_end_tag:
            builder.close(name)
        elif name == "body":
            builder.close("title")
        elif name not in ("", "html", "head", "script", "style"):
            builder.open(name, attributes)
            if name in LEAF_TAGS or (name in IGNORED_TAGS and markup.endswith("/>")):
                builder.close(name)
        builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", 0)]
        self.stack = [_OpenElement("", 0, False, False)]
        self.times_open: Counter[str] = Counter()
        self.run, self.parts = Node("", 0), []
        self.after_break = False

    def add_text(self, text: str) -> None:
        if text and not self.stack[-1].mute:
            self.parts.append(text := decode_references(text))
            self.after_break &= text.isspace()
            if self.stack[-1].in_link:
                self.run.link_chars += len(" ".join(text.split()))

    def open(self, name: str, attributes: dict[str, str]) -> None:
        if name == "br" and not self.stack[-1].mute:
            # A single line break counts as whitespace; two in a row end the block.
            if self.after_break:
                self._end_run()
            self.parts.append(" ")
            self.after_break = True
        if name in BLOCK_TAGS and not self.stack[-1].mute:
            self._end_run()
            self._close_implied(name)
        _, block_index, in_link, is_ignored = self.stack[-1]
        if name in ("button", "input", "select", "textarea") and not is_ignored:
            block = self.nodes[block_index]
            (self.nodes[block.parent] if block.tag == "p" else block).own_controls += 1
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        is_ignored = is_ignored or name in IGNORED_TAGS or bool(hidden)
        is_link = name == "a" and "href" in attributes
        if name in BLOCK_TAGS and not is_ignored:
            self.nodes.append(Node(name, block_index, attributes))
            block_index = len(self.nodes) - 1
        elif not is_ignored:
            self.run.tags += 1
            self.run.links += is_link
        self.stack.append(
            _OpenElement(name, block_index, in_link or is_link, is_ignored)
        )
        self.times_open[name] += 1

    def close(self, name: str) -> None:
        while self.times_open[name]:
            if self.stack[-1].block != self.stack[-2].block:
                self._end_run()
            closed_tag = self.stack.pop().tag
            self.times_open[closed_tag] -= 1
            if closed_tag == name:
                break

    def finish(self) -> list[Node]:
        self._end_run()
        for index in reversed(range(1, len(self.nodes))):
            node = self.nodes[index]
            parent = self.nodes[node.parent]
            node.end = node.end or index + 1
            parent.end = parent.end or node.end
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + bool(node.tag)
            parent.links += node.links
        self.nodes[0].end = len(self.nodes)
        return self.nodes

    def _close_implied(self, name: str) -> None:
        while True:
            open_tag = self.nodes[self.stack[-1].block].tag
            if (
                open_tag != "p"
                and open_tag not in HEADING_TAGS
                and open_tag not in IMPLIED_END_TAGS.get(name, ())
            ):
                return
            self.close(open_tag)

    def _end_run(self) -> None:
        run = self.run
        text = " ".join("".join(self.parts).split())
        if text:
            run.parent, run.text, run.chars = self.stack[-1].block, text, len(text)
            self.nodes.append(run)
        if text or run.tags:
            self.run = Node("", 0)
        self.parts, self.after_break = [], False
