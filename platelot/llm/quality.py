"""Text quality classification with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Boosted trees generate candidate rules: each path from a root is a conjunction over text statistics.
Lasso logistic regression selects a small subset, which is compiled into one column expression.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, when, xxhash64

from platelot.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from platelot.llm.trees import (
    Condition,
    fit_boosted_trees,
    iter_node_paths,
    log_odds_to_probability,
    sigmoid,
)

MIN_SCORE = 0.7

Rule = tuple[Condition, ...]

_SATURATED_LOG_ODDS = 10.0


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log-odds of good quality: an intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """Return the probability of good quality, given a ``compute_text_statistics`` struct."""
        features = [statistics[name] for name in STATISTIC_NAMES]
        terms = (
            when(_evaluate_rule(r, features), w).otherwise(0.0)
            for r, w in self.weights.items()
        )
        return log_odds_to_probability([lit(self.intercept), *terms])

    def describe(self) -> list[str]:
        """Return the rules as human-readable strings, sorted by descending absolute weight."""

        def format_condition(condition: Condition) -> str:
            return f"{STATISTIC_NAMES[condition.feature]} {'>' if condition.above else '<='} {condition.cut:.3g}"

        sorted_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(format_condition, rule))}"
            for rule, weight in sorted_rules
        ]


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, penalty: float = 1.0
) -> RuleEnsemble:
    """Fit rules that predict ``labels.quality`` (0 or 1) from ``docs.text``, joined on ``doc_id``.

    At most ``max_examples`` are sampled by a hash of the id. A higher ``penalty`` yields fewer
    rules. Labels with a null value or id are ignored, duplicates count once, and conflicting labels
    both count. If the examples contain only one class, the model always predicts that class.
    """
    sort_keys = [xxhash64("doc_id"), "quality"]
    valid_labels = labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    sampled_labels = (
        valid_labels.select("doc_id", "quality")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            compute_text_statistics(docs.sparkSession, "text").alias("measured"),
        )
        .select("doc_id", "quality", "measured.*")
        .distinct()
        .orderBy(*sort_keys, *STATISTIC_NAMES)
        .limit(max_examples)
        .toArrow()
    )
    targets = examples["quality"].to_numpy().astype(float)
    if targets.all() or not targets.any():
        return RuleEnsemble(
            _SATURATED_LOG_ODDS if targets.all() else -_SATURATED_LOG_ODDS, {}
        )

    features = np.array([examples[name].to_numpy() for name in STATISTIC_NAMES])
    trees = fit_boosted_trees(
        features, targets, rounds=40, depth=3, rate=0.15, feature_share=0.5
    )
    rules = sorted(
        {_simplify_rule(path) for tree in trees for path in iter_node_paths(tree)},
        key=_rule_sort_key,
    )
    design = np.column_stack(
        [np.ones(len(targets), bool), *(_evaluate_rule(r, features) for r in rules)]
    )
    intercept, *weights = fit_lasso_logistic(design, targets, penalty).tolist()
    return RuleEnsemble(
        intercept, {rule: w for rule, w in zip(rules, weights) if abs(w) > 1e-6}
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a ``score`` in [0, 1] for the full ``text``, and ``predicted``: 1 if ``score >= min_score``.

    Null or empty text is scored normally, with all statistics equal to zero.
    """
    return (
        docs.withColumn("score", compute_text_statistics(docs.sparkSession, "text"))
        .withColumn("score", model.score(col("score")))
        .withColumn("predicted", (col("score") >= min_score).cast("int"))
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return docs.where(
        model.score(compute_text_statistics(docs.sparkSession, "text")) >= min_score
    )


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights for a boolean design matrix, minimizing total log loss plus ``penalty`` times L1.

    The first column is the unpenalized intercept. Identical rows are aggregated, and each Newton
    step is solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010).
    """
    packed = np.packbits(design, axis=1)
    _, unique_indices, group_ids = np.unique(
        packed, axis=0, return_index=True, return_inverse=True
    )
    design = design[unique_indices].astype(float)
    counts = np.bincount(group_ids)
    positives = np.bincount(group_ids, labels)
    penalties = np.append(0.0, np.full(design.shape[1] - 1, penalty))

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            counts @ np.logaddexp(0, log_odds)
            - positives @ log_odds
            + penalties @ abs(weights)
        )

    weights = np.zeros(design.shape[1])
    while True:
        probs = sigmoid(design @ weights)
        variances = counts * np.maximum(probs * (1 - probs), 1e-6)
        hessian = design.T @ (design * variances[:, None])
        gradient = design.T @ (counts * probs - positives)
        new_weights = weights.copy()
        for _ in range(30):
            for j in np.flatnonzero((new_weights != 0) | (abs(gradient) > penalties)):
                rho = new_weights[j] * hessian[j, j] - gradient[j]
                weight = np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
                gradient += hessian[j] * (weight - new_weights[j])
                new_weights[j] = weight
        step = new_weights - weights
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=loss
        )
        if loss(weights) - loss(best_weights) < 1e-3:
            return weights
        weights = best_weights


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _simplify_rule(path: Rule) -> Rule:
    """Drop conditions made redundant by a later, tighter one with the same feature and direction."""
    return tuple(sorted({condition[:2]: condition for condition in path}.values()))


def _rule_sort_key(rule: Rule) -> tuple:
    """Sort shorter rules first, so the lasso selects the shorter of two equivalent rules."""
    return len(rule), rule
