"""Detection of page boilerplate whose text density can match that of the main content.

Notices, sidebars and user comments are identified by their tag or attribute names, by the form
controls they contain, or as repeated sibling elements that each have a byline.
"""

import re
from collections import defaultdict
from itertools import accumulate

from staymart.llm.page_tree import HEADING_TAGS, PROSE_TAGS, Node

# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner byline "
    "footer contentinfo sidebar complementary widget related share social cookie cookies consent "
    "notice popup modal dialog newsletter subscribe ad ads advert adverts advertisement promo "
    "sponsor sponsored comment comments replies".split()
)
# Classes such as "has-sidebar" or "tag-cookies" describe an element without identifying its role.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|without|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Maximum length of a byline, and of a notice or site header.
MAX_BYLINE_CHARS = 60
MAX_NOTICE_CHARS = 400


def find_boilerplate(nodes: list[Node], in_article: list[int]) -> list[bool]:
    """Flag each node that is boilerplate or has a boilerplate ancestor."""
    landmarks_before = [0, *accumulate(node.tag in ("h1", "main") for node in nodes)]
    content_threshold = min(
        (nodes[0].chars - nodes[0].link_chars) / 2, MAX_NOTICE_CHARS
    )
    byline_entries = _find_byline_entries(nodes)
    is_boilerplate = [False] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        has_landmark = landmarks_before[node.end] > landmarks_before[index]
        if is_boilerplate[node.parent]:
            is_boilerplate[index] = True
        elif _has_boilerplate_name(node):
            # An element with the headline and some article text is a wrapper, whatever its class.
            has_content = (
                in_article[index] or node.chars - node.link_chars > content_threshold
            )
            is_boilerplate[index] = node.tag in ("nav", "aside", "footer") or not (
                has_landmark and has_content
            )
        elif not has_landmark:
            is_boilerplate[index] = index in byline_entries or (
                _is_call_to_action(node) and not in_article[index]
            )
    return is_boilerplate


def _has_boilerplate_name(node: Node) -> bool:
    if node.tag in BOILERPLATE_TAGS:
        return True
    if not node.attributes or node.tag in HEADING_TAGS:
        return False
    names = " ".join(
        node.attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    identifying_names = " ".join(
        name for name in names if not _DESCRIPTIVE_CLASS.search(name)
    )
    return not BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, _NAME_WORD.findall(identifying_names))
    )


def _is_call_to_action(node: Node) -> bool:
    """Return whether a node is a short non-prose element containing a form control."""
    return (
        node.own_controls > 0
        and node.tag not in PROSE_TAGS
        and node.chars <= MAX_NOTICE_CHARS
    )


def _find_byline_entries(nodes: list[Node]) -> set[int]:
    """Return the indices of repeated sibling elements that all start or all end with a byline."""
    blocks = [node for node in nodes if node.text]
    blocks_before = [0, *accumulate(bool(node.text) for node in nodes)]
    sibling_groups = defaultdict(list)
    for index, node in enumerate(nodes):
        if node.tag in ("div", "li", "section", "article"):
            sibling_groups[node.look].append(index)

    def has_byline(index: int, direction: int) -> bool:
        start = blocks_before[index]
        end = blocks_before[nodes[index].end]
        if end - start < 2:
            return False
        byline, body = (blocks[start], blocks[end - 1])[::direction]
        parent = nodes[byline.parent]
        is_prose = parent.tag in HEADING_TAGS or (
            parent.tag in PROSE_TAGS and not parent.attributes
        )
        has_distinct_markup = (
            not is_prose and parent.look[1:] != nodes[body.parent].look[1:]
        )
        return byline.chars <= MAX_BYLINE_CHARS and (
            byline.links > 0 or has_distinct_markup
        )

    byline_groups = (
        group
        for group in sibling_groups.values()
        if len(group) > 1
        and any(
            all(has_byline(index, direction) for index in group)
            for direction in (1, -1)
        )
    )
    return {index for group in byline_groups for index in group}
