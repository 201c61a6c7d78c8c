"""Boosted tree models, with batch scoring and SHAP attribution inside a Spark task."""

import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Node(NamedTuple):
    """A split node or a leaf (no children). ``cover`` counts the training rows that reached it."""

    feature: str
    threshold: float
    missing_left: bool
    left_child: int
    right_child: int
    leaf_value: float
    cover: float

    @property
    def is_leaf(self) -> bool:
        return self.left_child < 0


ROOT = 0

Tree = dict[int, Node]
Model = list[Tree]

# Models keyed by fold.
Models = dict[int, Model]

# One array per feature, with NaN where the value is missing.
FeatureValues = Mapping[str, np.ndarray]


_NODE_DTYPE = np.dtype(
    [
        ("node", "<i4"),
        ("feature", "<i4"),
        ("threshold", "<f8"),
        ("missing_left", "?"),
        ("left_child", "<i4"),
        ("right_child", "<i4"),
        ("leaf_value", "<f8"),
        ("cover", "<f8"),
    ]
)


def flatten(models: Models) -> dict[int, tuple]:
    """Serialize each fold's model as feature names, 41-byte node records and tree offsets."""
    flattened = {}
    for fold, model in models.items():
        names = sorted({node.feature for tree in model for node in tree.values()})
        feature_indices = {name: i for i, name in enumerate(names)}
        records = (
            (node_id, feature_indices[node.feature], *node[1:])
            for tree in model
            for node_id, node in tree.items()
        )
        flattened[fold] = (
            names,
            np.fromiter(records, _NODE_DTYPE),
            np.cumsum([0, *map(len, model)]),
        )
    return flattened


def unflatten(
    names: list[str], records: np.ndarray, offsets: np.ndarray
) -> Iterator[Tree]:
    """Lazily deserialize one fold's trees from the output of :func:`flatten`."""
    for start, end in pairwise(offsets):
        nodes = records[start:end].tolist()
        yield {
            node_id: Node(names[feature_idx], *rest)
            for node_id, feature_idx, *rest in nodes
        }


def split_features(model: Model) -> Iterator[str]:
    """Yield the feature of every split, including duplicates."""
    return (
        node.feature for tree in model for node in tree.values() if not node.is_leaf
    )


def used_features(*models: Model) -> list[str]:
    """Return the distinct features that the models split on, sorted by code point."""
    return sorted({feature for model in models for feature in split_features(model)})


def expected_log_odds(model: Model) -> float:
    """Return the SHAP base value: the mean log-odds over the training rows."""
    return float(
        sum(
            node.leaf_value * node.cover / tree[ROOT].cover
            for tree in model
            for node in tree.values()
            if node.is_leaf
        )
    )


def _goes_left(node: Node, values: FeatureValues) -> np.ndarray:
    # Comparisons with NaN are false, so the choice of operator routes missing values.
    column = values[node.feature]
    return ~(column > node.threshold) if node.missing_left else column <= node.threshold


def leaf_values(tree: Tree, values: FeatureValues) -> np.ndarray:
    """Return each row's leaf value, or a scalar if the tree is a single leaf."""
    leaves = []

    def get_leaf_ids(node: Node) -> np.ndarray:
        if node.is_leaf:
            leaves.append(node.leaf_value)
            return np.int32(len(leaves) - 1)
        left = get_leaf_ids(tree[node.left_child])
        right = get_leaf_ids(tree[node.right_child])
        return right + _goes_left(node, values) * (left - right)

    leaf_ids = get_leaf_ids(tree[ROOT])
    return np.array(leaves).take(leaf_ids)


def staged_log_odds(
    model: Iterable[Tree], values: FeatureValues, n_rows: int
) -> Iterator[np.ndarray]:
    """Yield the cumulative log-odds after each tree, updating the same array in place."""
    total = np.zeros(n_rows)
    for tree in model:
        total += leaf_values(tree, values)
        yield total


def log_odds(model: Iterable[Tree], values: FeatureValues, n_rows: int) -> np.ndarray:
    """Compute each row's log-odds by summing its leaf values across all trees."""
    return sum((leaf_values(tree, values) for tree in model), np.zeros(n_rows))


def attributions(
    model: Iterable[Tree], values: FeatureValues, n_rows: int, features: list[str]
) -> np.ndarray:
    """Compute exact path-dependent Tree SHAP values (Lundberg et al., 2018).

    The result has shape ``(n_rows, len(features))``. A leaf's contribution depends only on which
    of a row's features satisfy the splits on its path. It is therefore computed once per match
    pattern and looked up per row, or computed per row if there are no more rows than patterns.
    """
    shap_values = np.zeros((len(features), n_rows))
    shap_by_feature = dict(zip(features, shap_values))
    for tree in model:
        for leaf, path in _iter_leaf_paths(tree, tree[ROOT], values, {}):
            if shap_by_feature.keys().isdisjoint(path):
                continue
            cover_ratios, masks = zip(*path.values())
            if 2 ** len(path) < n_rows:
                patterns = (
                    np.arange(2 ** len(path)) >> np.arange(len(path))[:, None] & 1
                )
                bits = (mask * np.int32(1 << bit) for bit, mask in enumerate(masks))
                pattern_ids = sum(bits).astype(np.intp)
            else:
                patterns = np.array(masks)
                pattern_ids = np.arange(n_rows)
            contributions = leaf.leaf_value * _shapley_values(
                np.array(cover_ratios), patterns
            )
            for feature, contribution in zip(path, contributions):
                if feature in shap_by_feature:
                    shap_by_feature[feature] += contribution.take(pattern_ids)
    return shap_values.T


def _iter_leaf_paths(
    tree: Tree, node: Node, values: FeatureValues, path: dict
) -> Iterator[tuple[Node, dict]]:
    """Yield each leaf with ``{feature: (cover ratio, mask of matching rows)}`` for its path."""
    if node.is_leaf:
        yield node, path
        return
    left = _goes_left(node, values)
    cover_ratio, mask = path.get(node.feature, (1.0, True))
    for child, branch_mask in (
        (tree[node.left_child], left),
        (tree[node.right_child], ~left),
    ):
        path_entry = (cover_ratio * child.cover / node.cover, mask & branch_mask)
        yield from _iter_leaf_paths(
            tree, child, values, path | {node.feature: path_entry}
        )


_QUADRATURE_CACHE: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _shapley_values(cover_ratios: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Compute Shapley values, as features by patterns, for the probability of reaching a leaf.

    The probability is a product with one factor per feature: the pattern's 0 or 1 if the feature is
    known, otherwise its cover ratio. A Shapley value is the integral of the product's
    derivative as all features go from unknown to known together (Owen, 1972). The integrand is a
    polynomial, so Gauss-Legendre quadrature is exact.
    """
    n_points = (len(cover_ratios) + 1) // 2
    if n_points not in _QUADRATURE_CACHE:
        points, weights = np.polynomial.legendre.leggauss(n_points)
        _QUADRATURE_CACHE[n_points] = (points + 1) / 2, weights / 2
    points, weights = _QUADRATURE_CACHE[n_points]
    deltas = patterns - cover_ratios[:, None]
    factors = cover_ratios[:, None, None] + deltas[:, :, None] * points
    return deltas * (factors.prod(axis=0) * weights / factors).sum(axis=2)
