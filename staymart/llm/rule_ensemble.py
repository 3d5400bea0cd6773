"""Sparse rule ensemble based on RuleFit (Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: each node's path is a conjunction of thresholds.
Lasso logistic regression selects a sparse subset, which is compiled into one Spark expression.
"""

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, exp, lit, when

from staymart.llm.logistic import fit_logistic, sigmoid

# Maximum candidate thresholds per feature, minimum rows per leaf, and boosting learning rate.
MAX_THRESHOLDS = 128
MIN_LEAF_ROWS = 3
LEARNING_RATE = 0.3


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule, features: Mapping):
    """Evaluate a rule on features given as NumPy arrays or Spark columns."""
    predicates = [
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in rule
    ]
    return reduce(operator.and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic model whose log odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability as a column expression."""
        terms = [
            when(holds(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        logit = aggregate(
            array(lit(0.0), *terms), lit(self.intercept), lambda a, b: a + b
        )
        return 1 / (1 + exp(-logit))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    lasso: float = 0.002,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels, using only a smoothed intercept if either class is missing."""
    n_positive = labels.sum()
    prior = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    if n_positive in (0, len(labels)):
        return RuleEnsemble(prior, {})

    # Deduplicate rules that match the same rows, keeping the shortest.
    by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(
        _boosted_paths(features, labels, prior, n_trees, max_depth), key=len
    ):
        by_coverage.setdefault(np.packbits(holds(rule, features)).tobytes(), rule)
    rules = list(by_coverage.values())
    if not rules:
        return RuleEnsemble(prior, {})

    coverage = np.packbits(
        np.column_stack([holds(rule, features) for rule in rules]), axis=1
    )
    patterns, inverse, counts = np.unique(
        coverage, axis=0, return_inverse=True, return_counts=True
    )
    patterns = np.unpackbits(patterns, axis=1, count=len(rules))
    support = counts @ patterns / len(labels)
    positive_rates = np.bincount(inverse, labels) / counts
    weights, intercept = fit_logistic(
        patterns - support, positive_rates, counts, lasso=lasso
    )
    nonzero_weights = {
        rule: float(weight) for rule, weight in zip(rules, weights) if weight
    }
    return RuleEnsemble(intercept - float(support @ weights), nonzero_weights)


def _boosted_paths(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Yield node paths of gradient-boosted trees, each fit on a random half of the features."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], features[name]) for name in features
    }
    margins = np.full(len(labels), prior)
    rng = np.random.default_rng(0)
    for _ in range(n_trees):
        predicted = sigmoid(margins)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        feature_subset = rng.permutation(list(features)).tolist()[
            : (len(features) + 1) // 2
        ]
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            splits = [
                (*_best_split(bins[name][rows], residuals[rows], hessians[rows]), name)
                for name in (feature_subset if len(path) < max_depth else [])
            ]
            gain, split_bin, name = max(splits, default=(0, 0, ""))
            if gain <= 0:
                margins[rows] += (
                    LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            for above in (False, True):
                child = (
                    *path,
                    Condition(name, above, float(thresholds[name][split_bin])),
                )
                nodes.append((child, rows[(bins[name][rows] > split_bin) == above]))
                # Keep only the last bound per feature and direction, since it is the tightest.
                yield tuple(
                    sorted({condition[:2]: condition for condition in child}.values())
                )


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, sampled evenly by rank."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    return midpoints[:: len(midpoints) // MAX_THRESHOLDS + 1]


def _best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the best split's gain and the last bin below its threshold."""
    count, grad, hess = (
        np.bincount(bins, w).cumsum() for w in (None, residuals, hessians)
    )
    gain = grad**2 / (hess + 1) + (grad[-1] - grad) ** 2 / (hess[-1] - hess + 1)
    gain = np.where(
        np.minimum(count, count[-1] - count) >= MIN_LEAF_ROWS, gain - gain[-1], 0
    )
    return float(gain.max()), int(gain.argmax())
