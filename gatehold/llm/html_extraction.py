"""Main text extraction from HTML using composite text density (Sun, Song and Liao, SIGIR 2011).

1. Score each node by characters per tag, penalized by its share of link text and link tags.
2. Compute each node's density sum, the total density of its children. The node with the largest sum
   is the core content node.
3. Use the minimum density on the path from the core node to the body as the threshold. From every
   subtree that meets it, select the node with the largest sum.

Density cannot distinguish reader comments or a long notice from an article, so semantic markup is
used as well: elements marked as boilerplate are never content, and the search is limited to the
``article`` or ``main`` element enclosing the core node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length, lit

from gatehold.llm.arrays import iter_strings
from gatehold.llm.html_furniture import find_boilerplate, is_article
from gatehold.llm.html_tree import BLOCK_TAGS, PARAGRAPH_TAGS, Node, Page


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text``, ``n_chars``.

    Character references are decoded, and whitespace and block boundaries collapse to single spaces.
    Null, empty and boilerplate-only pages produce an empty string. Null ids, null URLs and
    duplicate rows are preserved. No shuffle is required.
    """

    @arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page).encode() for page in iter_strings(html)),
            pa.string(),
        )

    text = extract_text_udf(coalesce(pages["html"].cast("string"), lit("")))
    extracted_df = pages.select("page_id", "url", text.alias("text"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str) -> str:
    """Extract the main text of one page. Ties in density sum go to the first, outermost node."""
    page = Page(html)
    stats = DensityStats(page)
    content_nodes = set(_iter_content_nodes(page, stats))
    is_content = [False] * len(page.nodes)
    for node in page.nodes:
        inherited = (
            node.parent
            and is_content[node.parent.number]
            and not stats.is_clutter(node)
        )
        is_content[node.number] = inherited or node in content_nodes
    parts = (
        text if node and is_content[node.number] else " " for node, text in page.texts
    )
    return " ".join("".join(parts).split())


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, body_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that grows with the non-link text share."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = (
        chars / max(chars - link_chars, 1) * link_chars + body_link_ratio * chars
    )
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    return (
        chars
        / tags
        * math.log(inverse_link_ratio)
        / math.log(math.log(link_penalty + math.e))
    )


class DensityStats:
    """Text density statistics for each node's subtree, stored in lists indexed by node number.

    ``best`` is the subtree's block with the largest ``density_sum``, if any has text. Boilerplate
    counts towards the densities, which keeps the body's density low, but not towards the sums.
    """

    def __init__(self, page: Page) -> None:
        nodes = page.nodes
        direct_chars = [0] * len(page.nodes)
        for node, text in page.texts:
            if node:
                direct_chars[node.number] += len(text.strip())
        self._count(nodes, direct_chars)
        self.furniture = find_boilerplate(page, self.chars, self.holds_heading)

        link_ratio = max(self.link_chars[0], 1) / max(self.chars[0], 1)
        self.density = [
            composite_density(
                chars, node.end - node.number - 1, link_chars, link_tags, link_ratio
            )
            for node, chars, link_chars, link_tags in zip(
                nodes, self.chars, self.link_chars, self.link_tags, strict=True
            )
        ]
        # Treat a node's direct text as an additional child.
        self.density_sum = [
            composite_density(chars, 1, chars * node.in_link, 0, link_ratio)
            for node, chars in zip(nodes, direct_chars, strict=True)
        ]
        self._add_children(nodes, direct_chars)

    def sum_of(self, node: Node) -> float:
        return self.density_sum[node.number]

    def is_clutter(self, node: Node) -> bool:
        """Return whether a node is boilerplate, or a block with multiple links and little else."""
        idx = node.number
        return self.furniture[idx] or (
            self.link_tags[idx] > 1
            and self.link_chars[idx] > 0.8 * self.chars[idx]
            and node.tag in BLOCK_TAGS
            and node.tag != "p"
        )

    def _count(self, nodes: list[Node], direct_chars: list[int]) -> None:
        self.chars, self.link_tags = direct_chars.copy(), [0] * len(nodes)
        self.link_chars = [direct_chars[node.number] * node.in_link for node in nodes]
        self.holds_heading = [node.tag in ("h1", "main") for node in nodes]
        for node in reversed(nodes[1:]):
            idx, parent_idx = node.number, node.parent.number
            self.chars[parent_idx] += self.chars[idx]
            self.link_chars[parent_idx] += self.link_chars[idx]
            self.link_tags[parent_idx] += self.link_tags[idx] + (node.tag == "a")
            self.holds_heading[parent_idx] |= self.holds_heading[idx]

    def _add_children(self, nodes: list[Node], direct_chars: list[int]) -> None:
        self.best: list[Node | None] = [None] * len(nodes)
        content_chars = direct_chars.copy()
        for node in reversed(nodes):
            idx = node.number
            if not content_chars[idx] or self.furniture[idx]:
                continue
            if not node.parent or (
                node.tag in BLOCK_TAGS and node.tag not in PARAGRAPH_TAGS
            ):
                self._offer(idx, node)
            if node.parent:
                parent_idx = node.parent.number
                content_chars[parent_idx] += content_chars[idx]
                self.density_sum[parent_idx] += (
                    self.density[idx] * content_chars[idx] / self.chars[idx]
                )
                self._offer(parent_idx, self.best[idx])

    def _offer(self, idx: int, node: Node | None) -> None:
        if node and (
            not self.best[idx] or self.sum_of(node) >= self.sum_of(self.best[idx])
        ):
            self.best[idx] = node


def _iter_content_nodes(page: Page, stats: DensityStats) -> Iterator[Node]:
    best, body = stats.best, page.nodes[0]
    if not best[0]:
        return
    headline_articles = [
        node
        for node in page.nodes
        if stats.holds_heading[node.number] and best[node.number] and is_article(node)
    ]
    search_roots = (
        [node for node in headline_articles if node.tag == "article"]
        or headline_articles
        or [body]
    )
    core = max((best[node.number] for node in search_roots), key=stats.sum_of)
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(stats.density[node.number] for node in path)

    scope = next(filter(is_article, path), body)
    idx = scope.number
    while idx < scope.end:
        if best[idx] and stats.density[idx] >= threshold:
            yield best[idx]
            idx += 1
        else:
            idx = page.nodes[idx].end

    # Include the headline, and the short sections of an <article> element, regardless of density.
    if scope.tag == "article":
        yield scope
    elif not stats.holds_heading[core.number]:
        preceding = page.nodes[scope.number : core.number]
        yield from [
            n for n in preceding if n.tag == "h1" and not stats.furniture[n.number]
        ][-1:]
