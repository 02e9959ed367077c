"""DOM node features for the extraction model, vectorized over many pages."""

import numpy as np

from platescore.llm.arrays import run_start_mask, lengths_to_offsets
from platescore.llm.dom import ATTRIBUTE_CUES, HEADLINE, PARAGRAPH, ROLES, TEXT, parse

_ARTICLE_CUE = 1


class Forest:
    """The DOM nodes of one or more pages, indexed in document order so that each subtree is a contiguous range."""

    def __init__(self, pages: list[str]):
        trees = [parse(page) for page in pages]
        self.page_offsets = lengths_to_offsets([len(tree) for tree in trees])
        self.root = np.repeat(self.page_offsets[:-1], np.diff(self.page_offsets))
        parent, role, cues, self.texts, link_chars = zip(
            *(node for tree in trees for node in tree)
        )
        self.parent = np.array(parent) + self.root
        self.role = np.array(role)
        self.cues = np.array(cues)
        self.link_chars = np.array(link_chars)
        self.number = np.arange(len(self.parent))
        last_child = self.number.copy()
        np.maximum.at(last_child, self.parent, self.number)
        self.end = _resolve_pointers(last_child) + 1

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def on_path(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over the nodes that precede each node in its page."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.root]

    def nearest(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each node's nearest marked ancestor, including the node itself, falling back to the root."""
        return _resolve_pointers(np.where(is_marked, self.number, self.parent))

    def siblings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's previous and next sibling, or the node itself where there is none."""
        children = np.flatnonzero(self.parent != self.number)
        children = children[np.argsort(self.parent[children], kind="stable")]
        non_first = np.flatnonzero(~run_start_mask(self.parent[children]))
        previous = self.number.copy()
        following = self.number.copy()
        previous[children[non_first]], following[children[non_first - 1]] = (
            children[non_first - 1],
            children[non_first],
        )
        return previous, following


def _resolve_pointers(pointers: np.ndarray) -> np.ndarray:
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return pointers


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def compute_node_features(forest: Forest) -> np.ndarray:
    """Compute a feature row per node: text density, tags and attribute cues, depth, position and sibling statistics."""
    parent = forest.parent
    role = forest.role
    is_text = forest.role == TEXT
    own_chars = np.fromiter(map(len, forest.texts), np.int64)
    chars = forest.in_subtree(own_chars)
    n_nodes = forest.end - forest.number
    page_ratio = _safe_ratio(chars, chars[forest.root])
    link_density = _safe_ratio(forest.in_subtree(forest.link_chars), chars)
    element = np.where(is_text, parent, forest.number)
    paragraph_ratio = _safe_ratio(
        forest.in_subtree(own_chars * (role[element] == PARAGRAPH)), chars
    )
    n_headlines = forest.in_subtree(role == HEADLINE)
    depth = forest.on_path(np.ones(len(role)))
    density = [
        chars,
        n_nodes,
        chars / n_nodes,
        _safe_ratio(chars, forest.in_subtree(is_text)),
    ]

    has_boilerplate_cue = forest.cues > _ARTICLE_CUE
    has_article_cue = forest.cues == _ARTICLE_CUE
    boilerplate = forest.nearest(has_boilerplate_cue)
    article = forest.nearest(has_article_cue)
    outer_boilerplate = boilerplate[parent[boilerplate]]
    n_articles = forest.in_subtree(has_article_cue)
    markup = [
        is_text,
        *(role[element] == role_id for role_id in range(len(ROLES)) if role_id != TEXT),
        *(forest.cues[boilerplate] >> cue & 1 for cue in range(len(ATTRIBUTE_CUES))),
        has_article_cue,
        has_boilerplate_cue,
        n_articles,
        n_articles[forest.root],
        n_articles[boilerplate],
        forest.on_path(has_article_cue),
        forest.on_path(has_boilerplate_cue),
        forest.on_path(has_boilerplate_cue & (n_headlines == 0)),
        forest.on_path(has_boilerplate_cue & (n_headlines == 0) & (n_articles == 0)),
        forest.on_path(has_article_cue & (n_headlines > 0)),
        depth[article] - depth[boilerplate],
        _safe_ratio(
            forest.in_subtree(own_chars * has_boilerplate_cue[boilerplate]), chars
        ),
    ]

    previous, following = (sibling[element] for sibling in forest.siblings())
    container = parent[element]
    headline_ancestor = forest.nearest(n_headlines > 0)
    n_children = np.bincount(parent, minlength=len(role))
    position = [
        depth,
        depth[element] - depth[headline_ancestor],
        forest.before(role == HEADLINE),
        n_headlines[forest.root],
        _safe_ratio(forest.before(own_chars), chars[forest.root]),
        _safe_ratio(forest.before(own_chars) + chars, chars[forest.root]),
        n_children,
        n_children[container],
        _safe_ratio(chars, chars[container]),
        _safe_ratio(chars[container], n_children[container]),
        previous == element,
        following == element,
        role[previous] == role[element],
        role[following] == role[element],
        chars[previous],
        chars[following],
    ]

    ancestors = (
        container,
        parent[container],
        boilerplate,
        outer_boilerplate,
        article,
        headline_ancestor,
    )
    related = (forest.number, previous, following, *ancestors)
    context = [
        metric[node]
        for node in related
        for metric in (page_ratio, link_density, paragraph_ratio, n_headlines)
    ]
    return np.ascontiguousarray(
        np.array([*density, *markup, *position, *context], np.float32).T
    )
