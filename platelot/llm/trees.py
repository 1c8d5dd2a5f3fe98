"""Gradient-boosted decision trees for training sets of bounded size (Friedman, 2001)."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEAF_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.05


class Condition(NamedTuple):
    """A threshold predicate on one feature: ``> cut`` if ``above``, otherwise ``<= cut``."""

    feature: int
    above: bool
    cut: float

    def holds(self, features):
        """Evaluate the predicate, given one array or Spark column per feature."""
        value = features[self.feature]
        return value > self.cut if self.above else value <= self.cut


@dataclass(frozen=True)
class Split:
    """An internal node. Leaves are floats holding their log-odds contribution."""

    condition: Condition
    then: "Split | float"
    otherwise: "Split | float"


Tree = Split | float


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    rounds: int,
    depth: int,
    rate: float,
    feature_share: float = 1.0,
) -> list[Tree]:
    """Fit trees whose outputs sum to the log-odds of label 1. ``features`` has one row per feature.

    Each tree uses a random ``feature_share`` fraction of the features, sampled with a fixed seed.
    """
    rng = np.random.default_rng(0)
    sorted_indices = features.argsort(axis=1, kind="stable")
    trees: list[Tree] = [
        float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    ]
    log_odds = predict(trees, features)

    def build_tree(
        feature_ids: np.ndarray, sample_ids: np.ndarray, remaining_depth: int
    ) -> Tree:
        """Build a subtree. Row ``i`` of ``sample_ids`` is sorted by feature ``feature_ids[i]``."""
        cum_resid = residuals[sample_ids].cumsum(axis=1)
        cum_hess = hessians[sample_ids].cumsum(axis=1)
        leaf = float(rate * cum_resid[0, -1] / (cum_hess[0, -1] + _LEAF_L2_PENALTY))
        if not remaining_depth or sample_ids.shape[1] < 2:
            return leaf
        values = features[feature_ids[:, None], sample_ids]
        score = cum_resid**2 / (cum_hess + _LEAF_L2_PENALTY)
        score += (cum_resid[0, -1] - cum_resid) ** 2 / (
            cum_hess[0, -1] - cum_hess + _LEAF_L2_PENALTY
        )
        gain = np.where(np.diff(values) > 0, score[:, :-1] - score[0, -1], 0)
        best_feature, split_idx = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best_feature, split_idx] < _MIN_SPLIT_GAIN:
            return leaf
        low, high = values[best_feature, split_idx : split_idx + 2].tolist()
        threshold = min((low + high) / 2, math.nextafter(high, low))
        condition = Condition(int(feature_ids[best_feature]), True, threshold)
        is_above = condition.holds(features)[sample_ids]
        children = (
            sample_ids[mask].reshape(len(feature_ids), -1)
            for mask in (is_above, ~is_above)
        )
        return Split(
            condition,
            *(build_tree(feature_ids, child, remaining_depth - 1) for child in children)
        )

    for _ in range(rounds):
        probabilities = sigmoid(log_odds)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        feature_subset = rng.permutation(len(features))[
            : max(round(feature_share * len(features)), 1)
        ]
        trees.append(build_tree(feature_subset, sorted_indices[feature_subset], depth))
        log_odds = log_odds + predict(trees[-1:], features)
    return trees


def predict(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Predict the log-odds of each sample."""

    def evaluate(tree: Tree):
        if not isinstance(tree, Split):
            return tree
        return np.where(
            tree.condition.holds(features),
            evaluate(tree.then),
            evaluate(tree.otherwise),
        )

    return sum(map(evaluate, trees), np.zeros(features.shape[1]))


def tree_to_column(tree: Tree, features: Sequence[Column]) -> Column:
    """Compile a tree into nested ``CASE`` expressions."""
    if not isinstance(tree, Split):
        return lit(tree)
    then = tree_to_column(tree.then, features)
    otherwise = tree_to_column(tree.otherwise, features)
    return when(tree.condition.holds(features), then).otherwise(otherwise)


def log_odds_to_probability(log_odds: Sequence[Column]) -> Column:
    """Convert summed log-odds to a probability. Adds pairwise to keep the expression shallow."""
    terms = list(log_odds)
    while len(terms) > 1:
        terms = [*terms[2:], terms[0] + terms[1]]
    return 1 / (1 + exp(-terms[0]))


def iter_node_paths(tree: Tree) -> Iterator[tuple[Condition, ...]]:
    """Yield the conditions along the path to each non-root node."""
    if isinstance(tree, Split):
        negated = tree.condition._replace(above=False)
        for condition, branch in (
            (tree.condition, tree.then),
            (negated, tree.otherwise),
        ):
            yield (condition,)
            yield from ((condition, *subpath) for subpath in iter_node_paths(branch))
