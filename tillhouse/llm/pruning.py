"""Remove boilerplate from a page by scoring its DOM subtrees using the site tree and markup hints.

A subtree's information is its non-link text length, weighted by the site tree's content importance.
Markup hints only provide priors. The hinted subtree with the highest prior-weighted information is
compared with the unhinted content, and its hints are overridden if its posterior reaches the threshold.
An article in a misleadingly named wrapper is therefore kept, especially when the site tree identifies
the rest as template. Rotating ads, which vary as much as articles do, are removed based on their prior.

User comments and hidden subtrees are never kept based on size. They are kept only if they wrap the
title or the marked article of a page that has no other text.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from itertools import takewhile
from typing import NamedTuple

from tillhouse.llm.html_tree import FLOW_BLOCKS, HEADINGS, TEXT_BLOCKS, Block, Page
from tillhouse.llm.markup_hints import Hint

# Prior odds that a subtree with each hint contains the main text, relative to an unhinted subtree.
PRIORS = {
    Hint.MENTIONED: 0.3,
    Hint.NAMED: 0.1,
    Hint.HEADER: 0.03,
    Hint.LANDMARK: 0.01,
    Hint.COMMENTS: 0.0,
    Hint.HIDDEN: 0.0,
}
# Odds for unhinted and hinted text outside the article, on pages with article markup.
PLAIN_OUTSIDE, HINTED_OUTSIDE = 0.5, 0.1
# Minimum number of page-specific characters expected on a page.
MIN_INFORMATION = 40
# The more layouts a node has, the more its own entropy is weighted relative to its children's.
ATTENUATION = 0.9
MAX_LINK_DENSITY = 0.8


class Importance(NamedTuple):
    layouts: int
    presentation: float
    content: float


_DEFAULT_IMPORTANCE = Importance(1, 1.0, 1.0)


def main_text(
    page: Page, site_tree: Mapping[int, Importance], min_importance: float
) -> str:
    """Extract the main text of a page by pruning low-importance subtrees."""
    scored = _ScoredNode(
        page,
        [site_tree.get(node.key, _DEFAULT_IMPORTANCE) for node in page.nodes],
        min_importance,
    )
    if site_tree and scored.information(scored.own_blocks) < MIN_INFORMATION:
        # A page with almost no page-specific text is a duplicate, so its shared text may be the article.
        has_article = any(page.nodes[block.node].in_article for block in scored.blocks)
        scores = [
            (
                site_tree.get(node.key, _DEFAULT_IMPORTANCE)
                if has_article and not node.in_article
                else _DEFAULT_IMPORTANCE
            )
            for node in page.nodes
        ]
        scored = _ScoredNode(page, scores, min_importance)
    return " ".join(block.text for block in scored.important_blocks())


class _ScoredNode:
    """A scored page. ``blocks`` pass the markup priors; ``own_blocks`` is their page-specific (non-template) subset."""

    def __init__(self, page: Page, scores: list[Importance], threshold: float):
        self._nodes = page.nodes
        self._scores = scores
        self._threshold = threshold
        blocks = self._within_hint_odds(page.blocks)
        if self._is_bare(blocks) and (
            wrappers := self._ruled_out_wrappers(page.blocks)
        ):
            blocks = self._within_hint_odds(page.blocks, ignored=wrappers)
        self.blocks = self._within_article_odds(blocks)
        self.own_blocks = [block for block in self.blocks if self._is_own(block)]

    def information(self, blocks: Iterable[Block]) -> float:
        return sum(
            (len(block.text) - block.link_chars) * self._scores[block.node].content
            for block in blocks
        )

    def important_blocks(self) -> list[Block]:
        """Filter out subtrees with low composite importance. Body text is pruned only with its whole container."""
        nodes = self._nodes
        composite = self._composite_importance()
        is_body_text = self._running_text()
        protected = self._with_ancestors(block.node for block in self._backbone())
        is_noise = [False] * len(nodes)
        for idx, node in enumerate(nodes[1:], 1):
            should_prune = (
                composite[idx] < self._threshold
                and idx not in protected
                and not is_body_text[idx]
            )
            is_noise[idx] = is_noise[node.parent] or should_prune

        def is_menu(block: Block) -> bool:
            node = nodes[block.node]
            is_prose = is_body_text[block.node] and (
                node.tag == "p" or node.tag in HEADINGS
            )
            return _is_link_heavy(block) and not node.in_article and not is_prose

        return [
            block
            for block in self.blocks
            if not is_noise[block.node] and not is_menu(block)
        ]

    def _is_own(self, block: Block) -> bool:
        return self._scores[
            block.node
        ].content >= self._threshold and not _is_link_heavy(block)

    def _is_known_own(self, block: Block) -> bool:
        return self._scores[block.node] is not _DEFAULT_IMPORTANCE and self._is_own(
            block
        )

    def _is_likely(self, weight: float, other_weight: float) -> bool:
        return weight / (weight + other_weight) >= self._threshold

    def _is_bare(self, blocks: list[Block]) -> bool:
        """Return whether the blocks contain no title, no marked article and almost no text."""
        nodes = (self._nodes[block.node] for block in blocks)
        has_article = any(node.tag == "h1" or node.in_article for node in nodes)
        return not has_article and self.information(blocks) < MIN_INFORMATION

    def _ruled_out_wrappers(self, blocks: list[Block]) -> set[int]:
        """Find wrongly excluded wrappers: content hidden until a script runs, or opinion pieces labelled "comment"."""
        nodes = self._nodes
        title_path = self._with_ancestors(
            [block.node for block in blocks if nodes[block.node].tag == "h1"][:1]
        )
        article_path = self._with_ancestors(
            [block.node for block in blocks if nodes[block.node].in_article][:1]
        )
        comment_wrappers = {
            idx for idx in title_path if nodes[idx].hint is Hint.COMMENTS
        }
        return comment_wrappers | {
            idx for idx in title_path | article_path if nodes[idx].hint is Hint.HIDDEN
        }

    def _within_hint_odds(
        self, blocks: list[Block], ignored: Collection[int] = ()
    ) -> list[Block]:
        nodes = self._nodes
        # Each hinted node is the root of a region, whose prior is the product of its own and its ancestors' priors.
        roots = [0] * len(nodes)
        priors = [1.0] * len(nodes)
        for idx, node in enumerate(nodes[1:], 1):
            prior = 1.0 if idx in ignored else PRIORS.get(node.hint, 1.0)
            priors[idx] = priors[node.parent] * prior
            roots[idx] = idx if prior < 1 else roots[node.parent]
        articles = [idx for idx, node in enumerate(nodes) if node.hint is Hint.CONTENT]
        article_regions = {
            roots[idx] for idx in articles if priors[idx] >= PRIORS[Hint.MENTIONED]
        }

        weights = Counter(
            {root: priors[root] * MIN_INFORMATION for root in article_regions or [0]}
        )
        for block in blocks:
            root, odds = roots[block.node], priors[block.node]
            if article_regions and not nodes[block.node].in_article:
                odds *= HINTED_OUTSIDE if root else PLAIN_OUTSIDE
            weights[root] += odds * self.information([block])
        unhinted_weight = weights.pop(0, 0.0)
        likeliest = [
            root
            for root, weight in weights.most_common(1)
            if self._is_likely(weight, unhinted_weight)
        ]
        # A header is not the site header if the site tree shows that its title varies across pages.
        title_regions = [
            roots[block.node]
            for block in blocks
            if nodes[block.node].tag == "h1" and self._is_known_own(block)
        ]
        overridden = self._with_ancestors(likeliest) | {
            root for root in title_regions if nodes[root].hint is Hint.HEADER
        }
        # Overrides also apply to siblings with the same style, such as the posts in a thread.
        override_keys = {(nodes[idx].parent, nodes[idx].look) for idx in overridden}

        is_pruned = [False] * len(nodes)
        for idx, node in enumerate(nodes[1:], 1):
            is_pruned[idx] = (
                is_pruned[node.parent]
                or roots[idx] == idx
                and (node.parent, node.look) not in override_keys
            )
        return [block for block in blocks if not is_pruned[block.node]]

    def _within_article_odds(self, blocks: list[Block]) -> list[Block]:
        """Keep all marked articles and their title, plus outside text if it is comparable to the largest article."""
        nodes = self._nodes
        article_roots = [0] * len(self._nodes)
        information = Counter()
        for idx, node in enumerate(nodes[1:], 1):
            article_roots[idx] = article_roots[node.parent] or idx * node.in_article
        for block in blocks:
            information[article_roots[block.node]] += self.information([block])
        outside_weight = PLAIN_OUTSIDE * information.pop(0, 0.0)
        if not information or self._is_likely(
            outside_weight, max(information.values()) + MIN_INFORMATION
        ):
            return blocks
        article_blocks = [block for block in blocks if article_roots[block.node]]
        if (
            any(nodes[block.node].tag == "h1" for block in article_blocks)
            or nodes[article_blocks[0].node].tag in HEADINGS
        ):
            return article_blocks
        return (
            self._title_and_lead(
                list(takewhile(lambda block: not article_roots[block.node], blocks))
            )
            + article_blocks
        )

    def _title_and_lead(self, blocks: list[Block]) -> list[Block]:
        """Return the last page-specific title and the body text that follows it in the same container."""
        nodes, selected = self._nodes, []
        for block in filter(self._is_own, blocks):
            node = nodes[block.node]
            if node.tag == "h1":
                selected = [block]
            elif (
                selected
                and node.tag in TEXT_BLOCKS
                and node.parent == nodes[selected[0].node].parent
            ):
                selected.append(block)
        return selected

    def _composite_importance(self) -> list[float]:
        """Compute each subtree's character-weighted mean importance, which layout diversity can only increase."""
        num_nodes = len(self._nodes)
        char_counts = [0] * num_nodes
        weighted_sums = [0.0] * num_nodes
        composite = [0.0] * num_nodes
        for block in self.blocks:
            char_counts[block.node] += len(block.text)
            weighted_sums[block.node] += (
                len(block.text) * self._scores[block.node].content
            )
        for idx in range(num_nodes - 1, 0, -1):
            node, score = self._nodes[idx], self._scores[idx]
            if char_counts[idx]:
                child_weight = ATTENUATION**score.layouts if node.child_looks else 1.0
                mean_score = weighted_sums[idx] / char_counts[idx]
                composite[idx] = max(
                    mean_score,
                    (1 - child_weight) * score.presentation + child_weight * mean_score,
                )
                char_counts[node.parent] += char_counts[idx]
                weighted_sums[node.parent] += char_counts[idx] * composite[idx]
        return composite

    def _backbone(self) -> list[Block]:
        """Return the blocks that are protected from pruning, regardless of their surroundings.

        These are the highest-scoring block, page-specific headings and marked article text, and headings
        within the content that also appear on other pages, such as "Method".
        """
        nodes, content = self._nodes, self.own_blocks
        if not content:
            return []
        remaining = self.blocks[self.blocks.index(content[0]) :]
        predecessors = [
            block
            for block, next_block in zip(remaining, remaining[1:])
            if self._is_own(next_block)
        ]
        headings = [
            block
            for block in content + predecessors
            if nodes[block.node].tag in HEADINGS
        ]
        article_blocks = [block for block in content if nodes[block.node].in_article]
        return [
            max(content, key=lambda block: self.information([block])),
            *headings,
            *article_blocks,
        ]

    def _running_text(self) -> list[bool]:
        """Flag the nodes that are body text: paragraphs, lists or tables within the page-specific content."""
        nodes = self._nodes
        content_indices = [block.node for block in self.own_blocks]
        containers = {
            nodes[idx].parent if nodes[idx].tag in TEXT_BLOCKS else idx
            for idx in content_indices
        }
        containers |= {
            nodes[idx].parent
            for idx in containers
            if nodes[idx].tag in ("ul", "ol", "dl")
        }
        # The root also contains boilerplate, so limit it to the range from the first to the last page-specific block.
        content_range = range(
            min(content_indices, default=0), max(content_indices, default=0) + 1
        )
        is_body_text = [False] * len(nodes)
        for idx, node in enumerate(nodes[1:], 1):
            in_content = node.parent in containers and (
                node.parent > 0 or idx in content_range
            )
            is_body_text[idx] = node.tag in FLOW_BLOCKS and (
                node.in_article or in_content or is_body_text[node.parent]
            )
        return is_body_text

    def _with_ancestors(self, node_indices: Iterable[int]) -> set[int]:
        visited = set()
        for idx in node_indices:
            while idx > 0 and idx not in visited:
                visited.add(idx)
                idx = self._nodes[idx].parent
        return visited


def _is_link_heavy(block: Block) -> bool:
    return block.link_chars > MAX_LINK_DENSITY * len(block.text)
