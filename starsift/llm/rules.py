"""Sparse rule ensembles (Friedman and Popescu, 2008) that compile to Spark column expressions."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.llm.columns import sigmoid
from starsift.llm.fitting import base_log_odds, fit_lasso, probability

_LEARNING_RATE = 0.1
_MIN_LEAF_ROWS = 3


@dataclass(frozen=True, order=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds[T: (Column, np.ndarray)](self, value: T) -> T:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log odds are an intercept plus the weights of the rules whose conditions all hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, features: Column) -> Column:
        """Return the probability of label 1, given a struct column of features."""
        log_odds = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            matches_rule = reduce(
                and_,
                (condition.holds(features[condition.feature]) for condition in rule),
            )
            log_odds += F.when(matches_rule, weight).otherwise(0.0)
        return sigmoid(log_odds)

    def __str__(self) -> str:
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.5,
) -> RuleEnsemble:
    """Fit gradient-boosted trees, turn the path to each node into a candidate rule, and select rules with the lasso.

    Unless both classes are present, the model is intercept-only and predicts the smoothed rate of label 1.
    """
    # Deduplicate rules with identical or complementary row masks, keeping the shortest.
    candidates: dict[bytes, tuple[Rule, np.ndarray]] = {}
    for rule, mask in sorted(
        _generate_candidate_rules(features, labels, num_trees, max_depth),
        key=lambda candidate: len(candidate[0]),
    ):
        candidates.setdefault(np.packbits(mask ^ mask[0]).tobytes(), (rule, mask))
    if not candidates:
        return RuleEnsemble(base_log_odds(labels), {})
    rules, masks = zip(*candidates.values(), strict=True)
    intercept, weights = fit_lasso(np.column_stack(masks), labels, penalty)
    return RuleEnsemble(
        intercept,
        {
            rule: float(weight)
            for rule, weight in zip(rules, weights, strict=True)
            if weight
        },
    )


def _generate_candidate_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, num_trees: int, max_depth: int
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Yield the rule and row mask of every non-root node. Each split considers a random half of the features."""
    rng = np.random.default_rng(0)
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    log_odds = np.full(len(labels), base_log_odds(labels))
    for _ in range(num_trees):
        predicted = probability(log_odds)
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            rule, node_mask = nodes.pop()
            feature_subset = rng.permutation(list(features))[
                : (len(features) + 1) // 2
            ].tolist()
            split = (
                _find_best_split(
                    features, sort_indices, feature_subset, node_mask, residuals
                )
                if len(rule) < max_depth
                else None
            )
            if split is None:
                log_odds[node_mask] += (
                    _LEARNING_RATE
                    * residuals[node_mask].sum()
                    / (hessians[node_mask].sum() + 1)
                )
                continue
            for above in (False, True):
                condition = Condition(split[0], above, split[1])
                nodes.append(
                    (
                        (*rule, condition),
                        node_mask & condition.holds(features[condition.feature]),
                    )
                )
                yield nodes[-1]


def _find_best_split(
    features: dict[str, np.ndarray],
    sort_indices: dict[str, np.ndarray],
    feature_subset: Sequence[str],
    node_mask: np.ndarray,
    residuals: np.ndarray,
) -> tuple[str, float] | None:
    """Return the feature and threshold that most reduce the squared residuals, or None if no valid split does.

    Thresholds are midpoints between consecutive feature values.
    """
    if node_mask.sum() < 2 * _MIN_LEAF_ROWS:
        return None
    best_split, best_gain = None, 1e-6
    for name in feature_subset:
        row_indices = sort_indices[name][node_mask[sort_indices[name]]]
        values = features[name][row_indices]
        left_sums = np.cumsum(residuals[row_indices] - residuals[row_indices].mean())[
            :-1
        ]
        left_counts = np.arange(1, len(row_indices))
        right_counts = len(row_indices) - left_counts
        is_valid_split = (values[:-1] < values[1:]) & (
            np.minimum(left_counts, right_counts) >= _MIN_LEAF_ROWS
        )
        gains = np.where(
            is_valid_split, left_sums**2 * (1 / left_counts + 1 / right_counts), 0
        )
        if gains.max() > best_gain:
            split_index = gains.argmax()
            best_split = (
                name,
                float(values[split_index] + values[split_index + 1]) / 2,
            )
            best_gain = gains[split_index]
    return best_split
