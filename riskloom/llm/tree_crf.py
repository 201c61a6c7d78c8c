"""A tree-structured conditional random field (CRF) with binary node states.

Each node has a unary potential computed from its features, and a pairwise potential with its parent
that depends on the node type. One upward and one downward sum-product pass give exact marginals.
Computation is vectorized across all trees in a batch, one level at a time.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

UNKNOWN = -1

_CLAMP_LOG_POTENTIAL = 1e4


class Forest:
    """A batch of trees with nodes indexed in document order. Roots have depth 0."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents, self.depths = parents, depths
        self.roots = np.flatnonzero(depths == 0)
        self.tree = np.cumsum(depths == 0) - 1
        depth_order = np.argsort(depths, kind="stable")
        self.levels = np.split(depth_order, np.cumsum(np.bincount(depths))[:-1])[1:]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        totals = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(totals, self.parents[level], totals[level])
        return totals

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        totals = values.astype(float)
        for level in self.levels:
            totals[level] += totals[self.parents[level]]
        return totals

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return, for each node, the index of the first highest-scoring node in its tree."""
        is_best = scores == np.maximum.reduceat(scores, self.roots)[self.tree]
        best_indices = np.where(is_best, np.arange(len(scores)), len(scores))
        return np.minimum.reduceat(best_indices, self.roots)[self.tree]


def sum_product(forest: Forest, unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Compute the joint marginals, indexed by ``[node, parent state, node state]``.

    ``unary`` is each node's log potential for state 1 relative to state 0. ``pairwise`` holds the
    edge log potentials, indexed like the result. A root's parent is fixed in state 1.
    """
    belief = unary.astype(float)
    conditional_probs = np.empty((len(unary), 2))
    for level in [*reversed(forest.levels), forest.roots]:
        positive_score = pairwise[level, :, 1] + belief[level, None]
        message = np.logaddexp(pairwise[level, :, 0], positive_score)
        conditional_probs[level] = np.exp(positive_score - message)
        if level is not forest.roots:
            np.add.at(belief, forest.parents[level], message[:, 1] - message[:, 0])

    parent_probs = np.ones(len(unary))
    node_probs = conditional_probs[:, 1].copy()
    for level in forest.levels:
        parent_probs[level] = p_parent = node_probs[forest.parents[level]]
        node_probs[level] = (1 - p_parent) * conditional_probs[
            level, 0
        ] + p_parent * conditional_probs[level, 1]
    parent_dist = np.column_stack([1 - parent_probs, parent_probs])
    return np.stack(
        [parent_dist * (1 - conditional_probs), parent_dist * conditional_probs], axis=2
    )


@dataclass(frozen=True)
class TreeCrf:
    """A tree CRF with one weight per feature and a pairwise log-potential table per node type."""

    weights: np.ndarray
    edges: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray, node_types: np.ndarray
    ) -> np.ndarray:
        """Return each node's marginal probability of state 1."""
        return sum_product(forest, features @ self.weights, self.edges[node_types])[
            :, :, 1
        ].sum(axis=1)

    @classmethod
    def fit(
        cls,
        forest: Forest,
        features: np.ndarray,
        node_types: np.ndarray,
        labels: np.ndarray,
        n_node_types: int,
        n_steps: int = 150,
        l2_penalty: float = 0.1,
    ) -> Self:
        """Maximize the L2-regularized log-likelihood, marginalizing over ``UNKNOWN`` labels.

        The gradient is the feature expectation with labels clamped minus the unclamped expectation.
        Uses Rprop (Riedmiller and Braun): each weight's step size grows while its gradient keeps
        the same sign.
        """
        n_features = features.shape[1]
        evidence = np.where(
            labels == UNKNOWN,
            0,
            np.where(labels, _CLAMP_LOG_POTENTIAL, -_CLAMP_LOG_POTENTIAL),
        )
        edge_param_indices = (4 * node_types[:, None] + np.arange(4)).ravel()
        params = np.zeros(n_features + 4 * n_node_types)
        step_sizes = np.full(len(params), 0.1)
        prev_signs = np.zeros(len(params))
        for _ in range(n_steps):
            unary = features @ params[:n_features]
            pairwise = params[n_features:].reshape(-1, 2, 2)[node_types]
            marginal_diff = sum_product(
                forest, unary + evidence, pairwise
            ) - sum_product(forest, unary, pairwise)
            weight_grad = (marginal_diff[:, 0, 1] + marginal_diff[:, 1, 1]) @ features
            edge_grad = np.bincount(
                edge_param_indices, marginal_diff.ravel(), 4 * n_node_types
            )
            signs = np.sign(
                np.concatenate([weight_grad, edge_grad]) - l2_penalty * params
            )
            sign_product = signs * prev_signs
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
                1,
            )
            prev_signs = np.where(sign_product < 0, 0, signs)
            params += prev_signs * step_sizes
        return cls(params[:n_features], params[n_features:].reshape(-1, 2, 2))
