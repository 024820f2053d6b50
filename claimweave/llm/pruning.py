"""Select the DOM nodes that make up a page's article, using scores from the site's style tree.

The *main text* is the node that, across the site, has the most important text in the least uniform layout. The
article is the subtree that encloses it. Body text within that subtree is kept, since even a heading that appears
on every page is part of the article. Other subtrees are pruned entirely if they have low importance, or if they
precede or follow the article and use a different style, as ads and comments do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from claimweave.llm.dom import (
    ARTICLE,
    BOX,
    FURNITURE,
    HEADING,
    HEADLINE,
    LIST,
    MAIN,
    PARAGRAPH,
    SECTION,
)

# Weights for ranking main text candidates. A container with the same layout on every page gets the base weight; one
# whose layout differs on every page gets 1 more. Text sharing a container with a headline also gets the multiplier.
_UNIFORM_WEIGHT = 0.5
_HEADLINE_WEIGHT = 3


class ScoredNode(NamedTuple):
    """A DOM node (see :class:`claimweave.llm.dom.Node`) with its style tree scores.

    ``style`` is a hash of the node's label, ``ends`` is the number of blocks up to the node's own last block,
    ``chars`` is the length of its own text, and ``linked`` is how many of those characters are link text.
    """

    parent: int
    kind: int
    role: int
    styled: int
    style: int
    begins: int
    ends: int
    chars: int
    linked: int
    content: float
    presentation: float
    damping: float
    usual_chars: float


def compute_keep_mask(nodes: Sequence[ScoredNode], threshold: float) -> list[bool]:
    """Return whether to keep each node's own text. Parents must precede their children.

    The importance threshold is relative to the page's main text, so a page keeps its article even if
    every page on the site has the same one.
    """
    tree = _Tree(nodes)
    main = tree.main_text()
    if main is None:
        return [False] * len(nodes)
    article = _Article(tree, main, threshold * tree.own[main])
    in_article = [False] * len(nodes)
    for i in range(article.branch, len(nodes)):
        in_article[i] = (
            i == article.branch or in_article[nodes[i].parent] and article.has_branch(i)
        )
    return [
        i == article.headline or in_article[i] and article.has_text(i)
        for i in range(len(nodes))
    ]


class _Tree:
    def __init__(self, nodes: Sequence[ScoredNode]):
        self.nodes = nodes
        self.chars = self._summed_up([node.chars for node in nodes])
        self.linked = self._summed_up([node.linked for node in nodes])
        headline_counts = self._summed_up([node.role == HEADLINE for node in nodes])
        titled = [
            node.role == ARTICLE and count > 0
            for node, count in zip(nodes, headline_counts)
        ]
        # A form or "sidebar layout" that wraps the whole article is not boilerplate, regardless of its markup.
        contains_article = [
            n_articles > 0 or n_headlines > 0 and 2 * chars > self.chars[0]
            for n_articles, n_headlines, chars in zip(
                self._summed_up(titled), headline_counts, self.chars
            )
        ]
        is_boilerplate = [
            node.role == FURNITURE and not wraps
            for node, wraps in zip(nodes, contains_article)
        ]
        self.furniture = self._handed_down(is_boilerplate)
        self._declares_no_story = any(titled) and not any(
            chars for chars, flag in zip(self.chars, titled) if flag
        )
        # Importance of each node's own text: content importance discounted by link density.
        self.own = [
            (
                node.content * (1 - node.linked / node.chars)
                if node.chars and not boilerplate
                else 0.0
            )
            for node, boilerplate in zip(nodes, self.furniture)
        ]

    def composite(self) -> list[float]:
        """Return each subtree's importance: a weighted mean of its presentation and text importance."""
        weighted_sums = [
            score * node.chars for score, node in zip(self.own, self.nodes)
        ]
        importance = [0.0] * len(weighted_sums)
        for i in range(len(weighted_sums) - 1, 0, -1):
            node = self.nodes[i]
            if self.chars[i] and not self.furniture[i]:
                importance[i] = (
                    node.damping * weighted_sums[i] / self.chars[i]
                    + (1 - node.damping) * node.presentation
                )
                weighted_sums[node.parent] += importance[i] * self.chars[i]
        return importance

    def main_text(self) -> int | None:
        """Return the index of the top-ranked node (the first on ties), or None if the page has no article.

        Ranking uses each node's typical text length across the site, so a short article is not outranked
        by a long comment or teaser next to it.
        """
        headline_parents = {
            node.parent
            for node, score in zip(self.nodes, self.own)
            if node.role == HEADLINE and score
        }

        def rank_key(i: int) -> tuple[bool, float]:
            node = self.nodes[i]
            container = node.parent if node.kind in (PARAGRAPH, HEADING) else i
            diversity = max(
                self.nodes[container].presentation,
                self.nodes[max(node.parent, 0)].presentation,
            )
            weight = (_UNIFORM_WEIGHT + diversity) * (
                _HEADLINE_WEIGHT if container in headline_parents else 1
            )
            return node.role != HEADLINE, weight * self.own[i] * node.usual_chars

        candidates = [
            i
            for i, score in enumerate(self.own)
            if score > 0 and not self._declares_no_story
        ]
        return max(candidates, key=rank_key, default=None)

    def path(self, index: int) -> Iterator[int]:
        """Yield the index of a node, then those of its ancestors."""
        while index >= 0:
            yield index
            index = self.nodes[index].parent

    def _summed_up(self, values: Sequence[int]) -> list[int]:
        sums = list(values)
        for i in range(len(sums) - 1, 0, -1):
            sums[self.nodes[i].parent] += sums[i]
        return sums

    def _handed_down(self, flags: Sequence[bool]) -> list[bool]:
        inherited = list(flags)
        for i in range(1, len(inherited)):
            inherited[i] |= inherited[self.nodes[i].parent]
        return inherited


class _Article:
    """The article enclosing the main text. ``branch`` indexes its root and ``headline`` its headline (-1 if none)."""

    def __init__(self, tree: _Tree, main: int, min_importance: float):
        self._tree = tree
        self._nodes = tree.nodes
        self._floor = min_importance
        self._composite = tree.composite()
        nodes, main_path = tree.nodes, [*tree.path(main)]
        article_nodes, main_nodes = (
            [i for i in main_path if nodes[i].role == role] for role in (ARTICLE, MAIN)
        )
        headlines = (
            i
            for i in range(len(nodes) - 1, 0, -1)
            if nodes[i].role == HEADLINE
            and not tree.furniture[i]
            and nodes[i].begins < nodes[main].ends
            if nodes[i].content >= min_importance
            or article_nodes
            and i > article_nodes[0]
        )
        self.headline = next(headlines, -1)
        self._spine = {*main_path, *tree.path(self.headline)}
        self._styles = {
            nodes[i].style
            for i in main_path
            if nodes[i].styled or nodes[i].kind == SECTION
        }
        self._openings = {self._opening(i) for i in main_path} - {None}
        self.branch = (
            article_nodes[0]
            if article_nodes
            else self._enclosing(main_path, main_nodes)
        )
        self._is_declared = nodes[self.branch].role in (ARTICLE, MAIN)
        self._begins = nodes[
            self.headline if self.headline >= 0 else self.branch
        ].begins
        self._ends = max(
            node.ends
            for i, node in enumerate(nodes)
            if node.chars and self._is_styled_like(i, main)
        )

    def has_branch(self, index: int) -> bool:
        """Return whether a subtree belongs to the article, assuming its parent does."""
        tree, node = self._tree, self._nodes[index]
        if index in self._spine or tree.furniture[index]:
            return index in self._spine
        if self._is_running(index):
            return (
                node.kind != LIST
                or self._nodes[node.parent].kind == LIST
                or 2 * tree.linked[index] < tree.chars[index]
            )
        if self._composite[index] < self._floor:
            return False
        outside_body = (
            node.kind == BOX
            and node.parent in self._spine
            and not self._begins <= node.begins < self._ends
        )
        matches_style = (
            node.style in self._styles or self._opening(index) in self._openings
        )
        return (
            not outside_body or matches_style or self._is_declared and not node.styled
        )

    def has_text(self, index: int) -> bool:
        """Return whether to keep an article node's own text."""
        return self._is_running(index) or self._tree.own[index] >= self._floor

    def _is_running(self, index: int) -> bool:
        node = self._nodes[index]
        is_plain = node.kind in (PARAGRAPH, LIST) and not node.styled
        return (is_plain or node.kind == HEADING) and node.begins >= self._begins

    def _enclosing(self, main_path: list[int], main_nodes: list[int]) -> int:
        """Find the smallest container that holds the main text, its headline and the parts that share its style."""
        nodes = self._nodes
        parents = {node.parent for node in nodes}
        candidates = {*self._tree.path(self.headline)} or {
            *self._tree.path(main_nodes[0] if main_nodes else main_path[0])
        }
        for i in main_path:
            if (
                i in candidates
                and i in parents
                and nodes[i].kind not in (PARAGRAPH, SECTION)
            ):
                same_style = (
                    node
                    for node in nodes
                    if (node.parent, node.style) == (nodes[i].parent, nodes[i].style)
                )
                if (
                    self.headline >= 0
                    or nodes[i].kind == BOX
                    and not (nodes[i].styled and len([*same_style]) > 1)
                ):
                    return i
        return 0

    def _opening(self, index: int) -> int | None:
        """Return the style of a container's leading subheading, or None if it has none."""
        first = self._nodes[index + 1 : index + 2]
        return next(
            (
                n.style
                for n in first
                if n.parent == index and n.kind == HEADING and n.role != HEADLINE
            ),
            None,
        )

    def _is_styled_like(self, left: int, right: int) -> bool:
        """Return whether two nodes match in style at every level up to a common ancestor within the article."""
        while (
            left != right
            and min(left, right) > self.branch
            and self._nodes[left].style == self._nodes[right].style
        ):
            left = self._nodes[left].parent
            right = self._nodes[right].parent
        return left == right
