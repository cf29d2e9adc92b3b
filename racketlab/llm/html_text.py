"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Article content has many characters per tag and few links. Each node is scored by this density, and the element with
the largest sum of child densities is the top candidate. The lowest density on the path from the top candidate to the
body is the threshold that other parts of the page must reach to count as content.

A class name such as "sidebar" marks an unlikely candidate, which at first only down-weights its subtree. If it still
contains the top candidate, the name is taken to describe the page layout. All other unlikely candidates are dropped.
"""

import math
from collections.abc import Container, Iterator, Sequence

from pyspark.sql import DataFrame

from racketlab.llm.batches import map_rows
from racketlab.llm.corpus import text_or_empty
from racketlab.llm.html_tree import HEADING_TAGS, INLINE_TAGS, TEXT, Node, parse_html

PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}
PARAGRAPH_CONTENT_TAGS = INLINE_TAGS | PARAGRAPH_TAGS
PROSE_BLOCK_TAGS = PARAGRAPH_TAGS | {"blockquote", "ul", "ol", "dl", "table"}
ARTICLE_TAGS = ("article", "main")
MENU_TAGS = ("ul", "ol", "div", "section", "table")
MAX_LINK_DENSITY = 0.7
UNLIKELY_CANDIDATE_WEIGHT = 0.1
# An unlikely candidate with less text is treated as a notice or label, even if the page has no other content.
MIN_UNLIKELY_ARTICLE_CHARS = 200


def extract_main_text(pages_df: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with the main content extracted from each full page, without a shuffle.

    Character references are decoded, and whitespace within and between blocks collapses to a single space. Null HTML
    or a page without content produces an empty string. Ties favour the earlier, outer element, and duplicate rows get
    identical results. An existing ``text`` column is replaced, and empty input produces empty output.
    """
    return pages_df.withColumn(
        "text", map_rows(main_text, "string", text_or_empty(html_column))
    )


def main_text(html: str) -> str:
    tree = DensityTree(parse_html(html))
    return " ".join(
        "".join(
            fragment
            for node_range in tree.content()
            for fragment in tree.text_of(node_range)
        ).split()
    )


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_density: float
) -> float:
    """Return characters per tag, scaled by a log factor that approaches zero as links dominate the text and tags."""
    if not chars:
        return 0.0
    non_link_chars = max(chars - link_chars, 1)
    tags = max(tags, 1)
    link_chars = max(link_chars, 1)
    link_tags = max(link_tags, 1)
    base = math.log(
        chars / non_link_chars * link_chars + page_link_density * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


class DensityTree:
    """Text density metrics for the nodes of a page, stored in lists by node index."""

    def __init__(self, nodes: list[Node]) -> None:
        self.nodes = nodes
        own_chars = [len(" ".join(node.text.split())) for node in nodes]
        self.chars = self._subtree_sums(own_chars)
        self.link_chars = self._subtree_sums(
            [n * node.in_link for n, node in zip(own_chars, nodes, strict=True)]
        )
        self.link_tags = self._subtree_sums([node.tag == "a" for node in nodes])
        self.landmarks = self._subtree_sums(
            [node.tag in ("h1", "main") for node in nodes]
        )
        tag_counts = self._subtree_sums(
            [node.tag != TEXT and not node.is_unseen for node in nodes]
        )
        link_density = self.link_chars[0] / max(self.chars[0], 1)
        node_metrics = zip(
            self.chars, tag_counts, self.link_chars, self.link_tags, strict=True
        )
        self.density = [
            composite_density(*metrics, link_density) for metrics in node_metrics
        ]
        blocks = (
            idx
            for idx, node in enumerate(nodes)
            if node.tag not in INLINE_TAGS and not node.is_unseen
        )
        self.block_borders = {
            boundary for idx in blocks for boundary in (idx, nodes[idx].end)
        }

        self.is_dropped = self._boilerplate()
        if any(node.is_suspect for node in nodes):
            self._drop_suspects()
        self.density_sum = self._density_sums(
            [not is_dropped for is_dropped in self.is_dropped]
        )
        self.best = self._largest_sums(self.density_sum)

    def content(self) -> Iterator[range]:
        """Yield the node index ranges that make up the article, in document order."""
        path = self._path_up(self.best[0])
        threshold = min(self.density[idx] for idx in path)
        scope = next((idx for idx in path if self.nodes[idx].tag in ARTICLE_TAGS), 0)
        # Within an <article> element, keep prose blocks regardless of density, plus the short lines between blocks.
        is_article = self.nodes[scope].tag == "article"
        candidates = set(self._dense_parts(scope, threshold))
        if is_article:
            candidates.update(
                i
                for i in range(scope, self.nodes[scope].end)
                if self._is_prose(i, PROSE_BLOCK_TAGS)
            )
        else:
            candidates = self._without_labels(candidates, path[0])
        if scope:
            candidates.update(
                i
                for i in range(scope, self.nodes[scope].end)
                if self._is_prose(i, PARAGRAPH_TAGS)
            )
        roots = sorted({self._headline(scope, path[0]), *candidates} - {None})
        if is_article:
            yield range(roots[0], max(self.nodes[root].end for root in roots))
            return
        last_end = 0
        for root in roots:
            if root >= last_end:
                last_end = self.nodes[root].end
                yield range(root, last_end)

    def text_of(self, node_range: range) -> Iterator[str]:
        """Yield the non-boilerplate text in a range of nodes, with a space at each block boundary."""
        for idx in node_range:
            if idx == node_range.start or idx in self.block_borders:
                yield " "
            if not self.is_dropped[idx]:
                yield self.nodes[idx].text

    def _dense_parts(self, scope: int, threshold: float) -> Iterator[int]:
        """Yield the maximum-sum subtree of each node reachable from ``scope`` without falling below the threshold."""
        idx = scope
        while idx < self.nodes[scope].end:
            if self.density[idx] < threshold or self.is_dropped[idx]:
                idx = self.nodes[idx].end
                continue
            yield idx if self.best[idx] is None else self.best[idx]
            idx += 1

    def _without_labels(self, candidates: set[int], top_candidate: int) -> set[int]:
        """Keep candidates that contain a paragraph or whose density sum reaches the top candidate's mean per child.

        On a menu-heavy page, the threshold alone would let any label through.
        """
        paragraph_counts = self._subtree_sums(
            [self._is_prose(idx, ("p", "pre")) for idx in range(len(self.nodes))]
        )
        descendants = range(top_candidate + 1, self.nodes[top_candidate].end)
        n_children = sum(
            self.nodes[i].parent == top_candidate
            and self.chars[i] > 0
            and not self.is_dropped[i]
            for i in descendants
        )
        mean_density = self.density_sum[top_candidate] / max(n_children, 1)
        return {
            idx
            for idx in candidates
            if paragraph_counts[idx] or self.density_sum[idx] >= mean_density
        }

    def _drop_suspects(self) -> None:
        """Down-weight unlikely candidates, then drop those that do not contain the resulting top candidate."""
        weights, unlikely_chars = [1.0] * len(self.nodes), [math.inf] * len(self.nodes)
        in_article = [False] * len(self.nodes)
        for idx, node in enumerate(self.nodes[1:], 1):
            weights[idx], unlikely_chars[idx] = (
                weights[node.parent],
                unlikely_chars[node.parent],
            )
            if self.is_dropped[idx] or (
                node.is_suspect and not self._could_be_article(idx)
            ):
                weights[idx] = 0.0
            elif (
                node.is_suspect and self.chars[idx] < unlikely_chars[idx]
            ):  # Penalize wrappers of the same text once.
                weights[idx], unlikely_chars[idx] = (
                    weights[idx] * UNLIKELY_CANDIDATE_WEIGHT,
                    self.chars[idx],
                )
            is_trusted_article = (
                node.tag == "article" and weights[idx] == 1 and self._is_plain_text(idx)
            )
            in_article[idx] = in_article[node.parent] or is_trusted_article
        is_eligible = in_article if any(in_article) else [True] * len(self.nodes)
        weights = [
            weights[i] * (is_eligible[i] and not node.is_suspect)
            for i, node in enumerate(self.nodes)
        ]
        top_candidate_path = set(
            self._path_up(self._largest_sums(self._density_sums(weights))[0])
        )
        for idx, node in enumerate(self.nodes[1:], 1):
            self.is_dropped[idx] |= self.is_dropped[node.parent] or (
                node.is_suspect and idx not in top_candidate_path
            )

    def _could_be_article(self, idx: int) -> bool:
        return self.chars[idx] - self.link_chars[
            idx
        ] >= MIN_UNLIKELY_ARTICLE_CHARS or self._wraps_page(idx)

    def _wraps_page(self, idx: int) -> bool:
        has_most_text = 2 * self.chars[idx] > self.chars[0]
        return (
            self.nodes[idx].tag != "header"
            and self.landmarks[idx] > 0
            and has_most_text
        )

    def _density_sums(self, weights: Sequence[float]) -> list[float]:
        sums = [0.0] * len(self.nodes)
        for idx in range(1, len(sums)):
            sums[self.nodes[idx].parent] += weights[idx] * self.density[idx]
        return sums

    def _path_up(self, idx: int) -> list[int]:
        path = [idx]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path

    def _subtree_sums(self, values: list[int]) -> list[int]:
        sums = list(values)
        for idx in range(len(sums) - 1, 0, -1):
            sums[self.nodes[idx].parent] += sums[idx]
        return sums

    def _boilerplate(self) -> list[bool]:
        """Flag explicit boilerplate, link lists, and headers other than an article's headline."""
        heading_counts = self._subtree_sums(
            [node.tag in HEADING_TAGS for node in self.nodes]
        )
        paragraph_counts = self._subtree_sums(
            [node.tag == "p" and not node.in_link for node in self.nodes]
        )
        dropped, in_article, in_header = ([False] * len(self.nodes) for _ in range(3))
        for idx, node in enumerate(self.nodes[1:], 1):
            wraps_page = self._wraps_page(idx)
            is_link_heavy = self.link_chars[idx] > MAX_LINK_DENSITY * self.chars[idx]
            is_menu = (
                node.tag in MENU_TAGS
                and is_link_heavy
                and self.link_tags[idx] > 1
                and not paragraph_counts[idx]
            )
            in_article[idx] = in_article[node.parent] or node.tag in ARTICLE_TAGS
            starts_header = node.is_header and not wraps_page
            in_header[idx] = (
                in_header[node.parent] or starts_header
            ) and node.tag not in HEADING_TAGS
            dropped[idx] = bool(
                dropped[node.parent]
                or ((node.is_boilerplate or is_menu) and not wraps_page)
                or (in_header[idx] and not (in_article[idx] and heading_counts[idx]))
            )
        return dropped

    def _largest_sums(self, density_sums: list[float]) -> list[int | None]:
        """Return the element with the largest density sum in each node's subtree. Paragraphs are never split."""
        best = [
            None if node.tag in PARAGRAPH_CONTENT_TAGS else idx
            for idx, node in enumerate(self.nodes)
        ]
        for idx in range(len(best) - 1, 0, -1):
            parent = self.nodes[idx].parent
            if best[idx] is not None:
                candidates = sorted({best[idx], best[parent]} - {None})
                best[parent] = max(candidates, key=density_sums.__getitem__)
        return best

    def _headline(self, scope: int, top_candidate: int) -> int | None:
        """Find the last ``h1`` before the end of the top candidate. Headlines are too short to pass the threshold."""
        indices = reversed(range(scope, self.nodes[top_candidate].end))
        return next(
            (
                i
                for i in indices
                if self.nodes[i].tag == "h1" and self._is_plain_text(i)
            ),
            None,
        )

    def _is_prose(self, idx: int, tags: Container[str]) -> bool:
        is_eligible = self.nodes[idx].tag in tags and not self.is_dropped[idx]
        return is_eligible and 2 * self.link_chars[idx] < self.chars[idx]

    def _is_plain_text(self, idx: int) -> bool:
        return not self.is_dropped[idx] and self.link_chars[idx] < self.chars[idx]
