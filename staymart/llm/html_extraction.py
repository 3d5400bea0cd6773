"""Main text extraction from web pages using composite text density.

Implements Sun, Song and Liao, "DOM based content extraction via text density" (2011). A node's
density is its characters per tag, weighted up when it has few links. The node with the largest sum
of child densities is the best content candidate. The minimum density on its path to the body is
the threshold that other parts of the page must reach to also count as content.

Density alone cannot distinguish a long notice or a user comment from an article, so nodes that
:mod:`staymart.llm.page_furniture` classifies as boilerplate are treated as having no text.
"""

import math
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, struct

from staymart.llm.frames import map_texts, sanitize_text, with_struct_fields
from staymart.llm.page_furniture import find_boilerplate
from staymart.llm.page_tree import HEADING_TAGS, PROSE_TAGS, Node, parse_page
from staymart.operators.sizes import ensure_parallelism
from staymart.sources import markup

cloudpickle.register_pickle_by_value(markup)

# Floor for a page's ratio of link text to all text. Below it, density would not grow with length.
MIN_LINK_RATIO = 0.1
# A region can qualify as content if its density sum is at least this fraction of the maximum.
MIN_REGION_RATIO = 0.25
# An element is a menu if it has multiple links that make up more than this fraction of its text.
MENU_LINK_RATIO = 0.7


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Replace ``html`` with the extracted ``text`` and its length in code points, ``n_chars``.

    The text is the article's blocks in document order, separated by two newlines, with character
    references decoded and whitespace collapsed. Null, empty and boilerplate-only pages yield an
    empty string. Ties in density sum go to the outer or earlier node. Pages are parsed in full
    regardless of length or depth. Duplicate rows and other columns are preserved; existing columns
    with the same name as an output column are overwritten.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        tag_cache = markup.TagCache()
        return pa.array(
            [extract_page_text(html, tag_cache) for html in htmls.to_pylist()],
            pa.string(),
        )

    text = map_texts(extract_batch, "string", sanitize_text("html"))
    result = struct(text.alias("text"), length(text).cast("long").alias("n_chars"))
    return with_struct_fields(ensure_parallelism(pages_df), result).drop("html")


def extract_page_text(html: str, tag_cache: markup.TagCache) -> str:
    """Extract the main text of a single page."""
    tree = DensityTree(parse_page(html, tag_cache))
    return "\n\n".join(tree.blocks(tree.content()))


def composite_density(node: Node, link_ratio: float) -> float:
    """Return characters per tag, weighted by link scarcity against the page's ``link_ratio``."""
    if node.chars <= 0:
        return 0.0
    chars, tags = node.chars, max(node.tags, 1)
    link_scarcity = chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    link_penalty = (
        chars * node.link_chars / max(chars - node.link_chars, 1) + link_ratio * chars
    )
    return chars / tags * math.log(link_scarcity, math.log(link_penalty + math.e))


class DensityTree:
    """A page's DOM nodes, each with its density and the sum of its children's densities."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        link_ratio = max(nodes[0].link_chars / max(nodes[0].chars, 1), MIN_LINK_RATIO)
        # Index of each node's outermost enclosing <article> element, or 0 if there is none.
        self.article = [0] * len(nodes)
        for idx, node in enumerate(nodes):
            self.article[idx] = self.article[node.parent] or idx * (
                node.tag == "article"
            )
        self._set_furniture_aside()
        self.density = [composite_density(node, link_ratio) for node in nodes]
        self.density_sum = [0.0] * len(nodes)
        # Best content candidate per node: the node with the largest density sum in its subtree.
        self.heart = list(range(len(nodes)))
        for idx in range(1, len(nodes)):
            self.density_sum[nodes[idx].parent] += self.density[idx]
        for idx in reversed(range(1, len(nodes))):
            parent = nodes[idx].parent
            self.heart[parent] = max(
                self.heart[parent], self.heart[idx], key=self._rank
            )
        headlines = (
            i for i, node in enumerate(nodes) if node.tag == "h1" and node.chars
        )
        self.headline = max(headlines, key=self._weight_under, default=0)

    def content(self) -> list[int]:
        """Return the root indices of the subtrees that make up the article."""
        candidates = [
            self.heart[idx] for idx in {*self.article, *self._above_threshold()}
        ]
        main_region = self._container(self._headed_heart())
        if article := self._declared_article(candidates, main_region):
            return [article]
        min_sum = MIN_REGION_RATIO * self.density_sum[self.heart[0]]
        regions = {
            self._container(idx)
            for idx in candidates
            if self.density_sum[idx] >= min_sum
        }
        similar = {region for region in regions if self._continues(region, main_region)}
        return [
            *self._with_siblings({main_region, *similar}),
            *self._headline_beside(main_region),
        ]

    def blocks(self, roots: list[int]) -> Iterator[str]:
        """Yield the text blocks under ``roots`` in document order, skipping menus."""
        idx = 0
        for root in sorted(roots):
            idx = max(idx, root)
            while idx < self.nodes[root].end:
                node = self.nodes[idx]
                if node.text:
                    yield node.text
                idx = node.end if _is_menu(node) else idx + 1

    def _rank(self, idx: int) -> tuple[float, int]:
        return self.density_sum[idx], -idx

    def _weight_under(self, heading: int) -> tuple[float, int]:
        container = self.article[heading] or self.nodes[heading].parent
        return self.density_sum[self.heart[container]], heading

    def _declared_article(self, candidates: list[int], main_region: int) -> int:
        """Return the <article> element enclosing the best candidate, or 0 if there is none.

        The article containing the headline is preferred. One whose density sum is negligible
        compared with the content under a headline elsewhere is treated as a teaser and ignored.
        """
        in_article = [
            idx for idx in candidates if self.article[idx] and self.density_sum[idx]
        ]
        headlined = [
            idx
            for idx in in_article
            if self.article[idx] == self.article[self.headline]
        ]
        min_sum = MIN_REGION_RATIO * self.density_sum[main_region] * bool(self.headline)
        significant = [idx for idx in in_article if self.density_sum[idx] >= min_sum]
        return self.article[max(headlined or significant, key=self._rank, default=0)]

    def _headed_heart(self) -> int:
        """Return the significant candidate nearest the headline, or else the page's best one."""
        idx = self.nodes[self.headline].parent
        min_sum = MIN_REGION_RATIO * self.density_sum[self.heart[0]]
        prose_nodes = (
            node
            for node in self.nodes
            if node.text or (node.tag in PROSE_TAGS and node.chars)
        )
        if self.heart[0] == 0 and all(node.parent for node in prose_nodes):
            # The body ranks first only by summing small parts; accept any text under the headline.
            min_sum = math.ulp(0)
        while (
            idx
            and self.density_sum[self.heart[idx]] - self.density[self.headline]
            < min_sum
        ):
            idx = self.nodes[idx].parent
        return self.heart[idx]

    def _continues(self, region: int, main_region: int) -> bool:
        """Check whether a region has the main region's markup and at least two text blocks."""
        node = self.nodes[region]
        blocks = (i for i in range(region, node.end) if self.nodes[i].text)
        return (
            node.look[1:] == self.nodes[main_region].look[1:]
            and len([*islice(blocks, 2)]) == 2
        )

    def _headline_beside(self, region: int) -> list[int]:
        """Return the headline if the region's parent contains it and is not the body."""
        parent = self.nodes[region].parent
        return (
            [self.headline]
            if 0 < parent < self.headline < self.nodes[parent].end
            else []
        )

    def _above_threshold(self) -> set[int]:
        """Return the elements reachable from the body via nodes that meet the density threshold."""
        idx = self.heart[0]
        threshold = self.density[idx]
        while idx:
            idx = self.nodes[idx].parent
            threshold = min(threshold, self.density[idx])
        reachable = {0}
        for idx, node in enumerate(self.nodes):
            if node.tag and node.parent in reachable and self.density[idx] >= threshold:
                reachable.add(idx)
        return reachable

    def _container(self, idx: int) -> int:
        """Return the nearest container, as a paragraph, list or table is never a whole article."""
        while self.nodes[idx].tag in PROSE_TAGS or not self.nodes[idx].tag:
            idx = self.nodes[idx].parent
        return idx

    def _with_siblings(self, regions: set[int]) -> list[int]:
        """Add sibling headings and, except at body level, sibling prose and similar sections."""
        signatures = {self.nodes[region].look for region in regions}
        parents = {parent for parent, *_ in signatures}

        def is_content(node: Node) -> bool:
            is_similar = node.look in signatures and (
                node.tag == "section" or "class" in node.attributes
            )
            return node.tag in HEADING_TAGS or (
                node.parent > 0 and (node.tag in PROSE_TAGS or is_similar)
            )

        siblings = (
            i
            for i, node in enumerate(self.nodes)
            if node.parent in parents and is_content(node)
        )
        return [*regions, *siblings]

    def _set_furniture_aside(self) -> None:
        """Clear boilerplate nodes and exclude their text from their ancestors' character counts."""
        nodes = self.nodes
        is_boilerplate = find_boilerplate(self.nodes, self.article)
        for idx, node in enumerate(nodes):
            if node.tag or is_boilerplate[idx]:
                node.text, node.chars, node.link_chars = "", 0, 0
        for node in reversed(nodes[1:]):
            nodes[node.parent].chars += node.chars
            nodes[node.parent].link_chars += node.link_chars


def _is_menu(node: Node) -> bool:
    is_link_list = node.tag not in ("", "p", *HEADING_TAGS) and node.links > 1
    return is_link_list and node.link_chars > MENU_LINK_RATIO * node.chars
