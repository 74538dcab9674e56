"""Sparse rule ensembles (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

Boosted trees generate candidate rules: the path to each node is a conjunction of comparisons. A
lasso logistic regression then selects a sparse subset. The result is a human-readable sum of
``CASE`` expressions that Spark evaluates in generated code.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, when

_LEARNING_RATE = 0.15
_MIN_LEAF_ROWS = 2
_LASSO_STEPS = 600


class Condition(NamedTuple):
    """A comparison of a statistic with a threshold: ``>`` if ``above``, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds are an intercept plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = [lit(self.intercept)] + [
            when(
                reduce(and_, (condition.column() for condition in rule)), weight
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rules(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.1,
) -> RuleEnsemble:
    """Fit a rule ensemble to rows of ``features`` with binary (0/1) labels.

    The L1 regularization strength is ``penalty / sqrt(n_rows)``. If either class is missing or all
    features are constant, the model is intercept-only and predicts the smoothed positive rate.
    """
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    rules = (
        _fit_boosted_rules(features, labels, feature_names, prior, n_trees, max_depth)
        if 0 < labels.sum() < len(labels)
        else {}
    )
    if not rules:
        return RuleEnsemble(prior, {})
    rule_matrix = np.array(list(rules.values()), np.float32)
    intercept, weights = _fit_lasso_logistic(
        rule_matrix, labels.astype(np.float32), prior, penalty / math.sqrt(len(labels))
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def _fit_boosted_rules(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    prior: float,
    n_trees: int,
    max_depth: int,
) -> dict[Rule, np.ndarray]:
    """Fit gradient-boosted trees and map each path to its row mask, keeping the shortest path per distinct mask."""
    rng = np.random.default_rng(0)
    sort_indices = np.argsort(features, axis=0, kind="stable").T
    log_odds = np.full(len(labels), prior)

    def grow_tree(rule: Rule, mask: np.ndarray) -> Iterator[tuple[Rule, np.ndarray]]:
        split = (
            _find_best_split(
                features, residuals, sort_indices, columns, mask & sample_mask
            )
            if len(rule) < max_depth
            else None
        )
        if split is None:
            log_odds[mask] += (
                _LEARNING_RATE * residuals[mask].sum() / (hessians[mask].sum() + 1)
            )
            return
        column, threshold = split
        for above in (False, True):
            branch_mask = (features[:, column] > threshold) == above
            child = (
                *rule,
                Condition(feature_names[column], above, threshold),
            ), mask & branch_mask
            yield child
            yield from grow_tree(*child)

    paths = []
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sample_mask = rng.random(len(labels)) < 0.8
        columns = rng.permutation(len(feature_names))[
            : math.ceil(len(feature_names) / 2)
        ]
        paths += grow_tree((), np.ones(len(labels), bool))
    longest_first = sorted(paths, key=lambda path: -len(path[0]))
    return dict({mask.tobytes(): (rule, mask) for rule, mask in longest_first}.values())


def _find_best_split(
    features: np.ndarray,
    residuals: np.ndarray,
    sort_indices: np.ndarray,
    columns: np.ndarray,
    node_mask: np.ndarray,
) -> tuple[int, float] | None:
    """Return the column and threshold that most reduce a node's squared error, or None if no valid split does."""
    n_rows = int(node_mask.sum())
    if n_rows < 2 * _MIN_LEAF_ROWS:
        return None
    row_indices = sort_indices[columns][node_mask[sort_indices[columns]]].reshape(
        len(columns), n_rows
    )
    sorted_values = features[row_indices, columns[:, None]]
    n_left = np.arange(1, n_rows)
    left_sums = np.cumsum(residuals[row_indices] - residuals[node_mask].mean(), axis=1)[
        :, :-1
    ]
    is_valid = (sorted_values[:, 1:] > sorted_values[:, :-1]) & (
        np.minimum(n_left, n_rows - n_left) >= _MIN_LEAF_ROWS
    )
    gain = is_valid * left_sums**2 / (n_left * (n_rows - n_left) / n_rows)
    col_idx, split_idx = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (
            int(columns[col_idx]),
            float(sorted_values[col_idx, split_idx : split_idx + 2].mean()),
        )
        if gain[col_idx, split_idx] > 1e-9
        else None
    )


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, prior: float, penalty: float
) -> tuple[float, np.ndarray]:
    """Minimize the mean log loss plus ``penalty`` times the weights' L1 norm by accelerated proximal gradient descent."""
    support = rule_matrix.mean(axis=1)
    design = np.vstack([np.ones_like(labels), rule_matrix - support[:, None]])
    step_size = 4 * len(labels) / float(np.linalg.eigvalsh(design @ design.T)[-1])
    weights = np.zeros(len(design), np.float32)
    weights[0] = prior
    lookahead = weights
    for iteration in range(_LASSO_STEPS):
        updated = lookahead - step_size / len(labels) * (
            design @ (_sigmoid(lookahead @ design) - labels)
        )
        updated[1:] = np.sign(updated[1:]) * np.maximum(
            np.abs(updated[1:]) - step_size * penalty, 0
        )
        lookahead = updated + iteration / (iteration + 3) * (updated - weights)
        weights = updated
    return float(weights[0] - weights[1:] @ support), weights[1:]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced tree to limit depth, since Spark analyzes expressions recursively."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
