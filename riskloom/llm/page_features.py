"""Feature extraction for the content model, based on DOM structure and text lengths, not words."""

from collections.abc import Iterable
from itertools import chain

import numpy as np

from riskloom.llm import arrays
from riskloom.llm.dom import CLUTTER_HINT, CONTENT_HINT, NodeKind, Node, Page
from riskloom.llm.tree_crf import UNKNOWN, Forest

_CONTAINERS = [
    NodeKind.PAGE,
    NodeKind.DIVISION,
    NodeKind.ARTICLE,
    NodeKind.MAIN,
    NodeKind.HEADER,
    NodeKind.CHROME,
]
# Caps the weight of a likely boilerplate container, however long, at that of a two-character text.
_MAX_UNCERTAIN_WEIGHT = 1.4


def _saturate_weights(weights: np.ndarray) -> np.ndarray:
    return weights / (1 + weights / _MAX_UNCERTAIN_WEIGHT)


class PageBatch:
    """A batch of parsed pages stored as one forest, with a row of ``features`` per node.

    Several features are relative to two reference nodes of the page. The *centre* is the container
    that directly holds the most body text, or the page root if there is only boilerplate. The
    *title* is the headline nearest to the centre.
    """

    def __init__(self, pages: Iterable[str]):
        parsed = [Page(html) for html in pages]
        node_values = chain.from_iterable(
            node for page in parsed for node in page.nodes
        )
        self._nodes = nodes = Node(
            *np.fromiter(node_values, np.int64).reshape(-1, len(Node._fields)).T
        )
        sizes = [len(page.nodes) for page in parsed]
        page_offsets = np.repeat(arrays.lengths_to_offsets(sizes)[:-1], sizes)
        self.forest = forest = Forest(nodes.parent + page_offsets, nodes.depth)
        self.kinds = nodes.kind
        self.is_text = nodes.kind == NodeKind.TEXT
        self.texts = [text for page in parsed for text in page.texts]

        self._plain = forest.below(nodes.n_chars - nodes.n_linked)
        self._link_share = 1 - self._plain / np.maximum(forest.below(nodes.n_chars), 1)
        self._is_clutter = (nodes.kind == NodeKind.CHROME) | (
            nodes.hints >= CLUTTER_HINT
        )
        self._container = self._nearest_containers()
        self._centre = self._find_centres()
        self._holds_centre = forest.below(self._is(self._centre)) > 0
        # Ancestors of the centre are page wrappers, not boilerplate, regardless of tag or class.
        self._in_clutter = forest.above(self._is_clutter & ~self._holds_centre) > 0
        self._in_article = (
            forest.above((nodes.kind == NodeKind.ARTICLE) & self._holds_centre) > 0
        )
        self.features = self._features()

    def given_labels(self) -> np.ndarray:
        """Return the text node labels annotated in the pages."""
        return self._nodes.label

    def markup_labels(self) -> np.ndarray:
        """Infer text node labels from ``article`` markup where it is unambiguous."""
        is_content = (
            self._in_article
            & (self._container == self._centre)
            & (self._link_share < 0.2)
        )
        is_boilerplate = (
            self._in_clutter & ~self._in_article & self._in_article[self._centre]
        )
        return np.select(
            [is_content & ~self._in_clutter, is_boilerplate], [1, 0], UNKNOWN
        )

    def with_elements(self, labels: np.ndarray) -> np.ndarray:
        """Propagate text node labels to all nodes: an element is content if any descendant is."""
        has_label = [
            self.forest.below(self.is_text & (labels == label)) > 0
            for label in (1, UNKNOWN)
        ]
        return np.select(has_label, [1, UNKNOWN], 0)

    def _is(self, node_idx: np.ndarray) -> np.ndarray:
        return np.arange(len(node_idx)) == node_idx

    def _nearest_containers(self) -> np.ndarray:
        """Find each node's container, skipping paragraphs, lists and tables not used for layout."""
        forest = self.forest
        has_prose = (
            forest.below(np.isin(self.kinds, [NodeKind.PARAGRAPH, NodeKind.HEADLINE]))
            > 1
        )
        is_container = np.isin(self.kinds, _CONTAINERS) | (
            (self.kinds == NodeKind.ITEM) & has_prose
        )
        is_container &= (forest.below(self.is_text) > 1) | (
            self.kinds != NodeKind.DIVISION
        )
        nearest = np.arange(len(self.kinds))
        for level in forest.levels:
            nearest[level] = np.where(
                is_container[level], level, nearest[forest.parents[level]]
            )
        return nearest

    def _find_centres(self) -> np.ndarray:
        forest, nodes = self.forest, self._nodes
        has_headline = forest.below(self.kinds == NodeKind.HEADLINE) > 0
        penalties = forest.above(self._is_clutter * np.where(has_headline, 0.25, 1))
        penalties += self._beside_the_article(has_headline)
        weights = np.sqrt(nodes.n_chars - nodes.n_linked) * 0.02**penalties
        text_scores = np.bincount(self._container, weights, len(weights))
        text_scores = np.where(
            penalties >= 1, _saturate_weights(text_scores), text_scores
        )
        is_only_clutter = (self.kinds == NodeKind.CHROME) | (
            nodes.hints == CLUTTER_HINT
        )
        text_scores[is_only_clutter & ~has_headline] = 0
        has_content_markup = np.isin(self.kinds, [NodeKind.ARTICLE, NodeKind.MAIN]) | (
            nodes.hints == CONTENT_HINT
        )
        wraps_headline = has_headline & ~np.isin(
            self.kinds, [NodeKind.PAGE, NodeKind.HEADER]
        )
        boost = 1 + 3 * wraps_headline + wraps_headline[forest.parents]
        return forest.best(
            text_scores * boost * (1 + 2 * (forest.above(has_content_markup) > 0))
        )

    def _beside_the_article(self, has_headline: np.ndarray) -> np.ndarray:
        """Flag nodes outside the ``article`` elements on pages whose headlines are all in articles."""
        forest = self.forest
        is_headline = self.kinds == NodeKind.HEADLINE
        in_article = forest.above((self.kinds == NodeKind.ARTICLE) & has_headline) > 0
        in_masthead = (forest.above(self.kinds == NodeKind.HEADER) > 0) | (
            self._link_share > 0.75
        )
        is_prose = self.is_text & (forest.above(is_headline) == 0) & ~in_masthead

        def any_on_page(mask: np.ndarray) -> np.ndarray:
            return np.logical_or.reduceat(mask, forest.roots)[forest.tree]

        has_other_headline = any_on_page(is_headline & ~in_article & ~in_masthead)
        return ~in_article & any_on_page(in_article & is_prose) & ~has_other_headline

    def _features(self) -> np.ndarray:
        forest = self.forest
        kinds = self.kinds
        node_idx = np.arange(len(self.kinds))
        in_centre = forest.above(self._is(self._centre)) > 0
        shared_depth = forest.above(self._holds_centre)
        is_headline = (kinds == NodeKind.HEADLINE) & ~self._in_clutter
        title = forest.best(
            is_headline * (shared_depth + 1 / (2 + abs(node_idx - self._centre)))
        )
        has_title = is_headline[title]
        # The main subtree is rooted at the lowest common ancestor of the centre and the title.
        in_main_subtree = in_centre | (
            has_title & (shared_depth >= shared_depth[title])
        )
        in_main_subtree &= in_centre | (shared_depth[title] > 1)
        in_header = forest.above((kinds == NodeKind.HEADER) & ~self._holds_centre) > 0
        in_title = has_title & (forest.above(self._is(title)) > 0)
        in_other_container = (self._container != self._centre) & ~self._holds_centre
        container_link_density = self._link_share[self._container]
        is_other_article = (kinds == NodeKind.ARTICLE) & ~self._holds_centre
        block_kind = np.where(self.is_text, kinds[forest.parents], kinds)
        columns = [
            self._nodes.hints == CONTENT_HINT,
            self._is_clutter & ~self._holds_centre,
            self._holds_centre,
            self._in_clutter,
            self._in_clutter & self.is_text,
            self._in_clutter & in_centre,
            self._in_article & ~self._in_clutter,
            self._in_article[self._centre] & ~self._in_article & ~self._holds_centre,
            forest.above(is_other_article) > 0,
            in_centre & ~self._in_clutter,
            in_main_subtree & ~self._in_clutter,
            in_title,
            in_title & (in_main_subtree | self._in_article),
            in_header & ~in_title,
            has_title & (node_idx < title) & (forest.below(in_title) == 0),
            ~in_centre & (node_idx > self._centre),
            in_other_container,
            in_other_container * container_link_density,
            in_other_container & (container_link_density > 0.05),
            ~self._holds_centre * self._link_share,
            ~self._holds_centre & ~in_title & (self._link_share > 0.75),
            self.is_text & (block_kind == NodeKind.DIVISION),
            self.is_text & (block_kind == NodeKind.PARAGRAPH),
            np.minimum(
                np.log1p(self._plain / np.maximum(forest.below(self.is_text), 1)) / 5, 1
            ),
            self._plain / np.maximum(self._plain[forest.roots][forest.tree], 1),
        ]
        return np.column_stack(columns)
