"""Sparse rule ensembles (Friedman and Popescu, 2008), fitted on a sample and scored in Spark.

Each path in a small set of boosted trees is a conjunction of threshold conditions. Lasso selects a
sparse subset of these rules, which become one readable column expression that Catalyst can compile.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

NEWTON_STEPS = 30
SWEEPS = 30
TOLERANCE = 1e-4


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Features = Mapping[str, np.ndarray]


def holds(
    rule: Rule, features: Mapping[str, np.ndarray | Column]
) -> np.ndarray | Column:
    """Evaluate a rule on NumPy arrays, or build its predicate from Spark columns."""
    predicates = (
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        terms = [
            when(holds(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])

    def to_json(self) -> str:
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, json_str: str) -> "RuleEnsemble":
        model = json.loads(json_str)
        weights = {
            tuple(map(Condition._make, rule)): weight for rule, weight in model["rules"]
        }
        return cls(model["intercept"], weights)


def _balanced_sum(terms: list[Column]) -> Column:
    half = len(terms) // 2
    return (
        _balanced_sum(terms[:half]) + _balanced_sum(terms[half:]) if half else terms[0]
    )


@dataclass(frozen=True)
class RuleFitConfig:
    """RuleFit hyperparameters. ``penalty`` is the L1 strength, relative to the summed log loss."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.5
    min_leaf_rows: int = 2
    penalty: float = 0.5
    seed: int = 0

    def fit(self, features: Features, labels: np.ndarray) -> RuleEnsemble:
        """Fit an ensemble. With one class or no rows, it predicts the smoothed positive rate."""
        positives = int(labels.sum())
        prior = float(np.log((positives + 0.25) / (len(labels) - positives + 0.25)))
        has_both_classes = 0 < positives < len(labels)
        rules = (
            self._candidate_rules(features, labels, prior) if has_both_classes else []
        )
        if not rules:
            return RuleEnsemble(prior, {})
        design = np.stack([holds(rule, features) for rule in rules], axis=1)
        intercept, *weights = lasso_logistic(design, labels, self.penalty).tolist()
        return RuleEnsemble(
            intercept, {rule: w for rule, w in zip(rules, weights) if w}
        )

    def _candidate_rules(
        self, features: Features, labels: np.ndarray, prior: float
    ) -> list[Rule]:
        """Extract node paths from boosted trees, keeping the shortest per set of matched rows."""
        rng = np.random.default_rng(self.seed)
        logits = np.full(len(labels), prior)
        paths = []
        for _ in range(self.trees):
            residuals = labels - _sigmoid(logits)
            names = rng.choice(
                list(features), (len(features) + 1) // 2, replace=False
            ).tolist()
            sampled_features = {name: features[name] for name in names}
            rows = np.flatnonzero(rng.random(len(labels)) < 0.7)
            for rule, leaf_rows in self._grow(sampled_features, residuals, rows, ()):
                paths.append(rule)
                if leaf_rows is not None:
                    # The sigmoid's slope is at most 1/4, so this step can't overshoot.
                    step = 4 * self.learning_rate * residuals[leaf_rows].mean()
                    logits[holds(rule, features)] += step
        rules_by_mask = {}
        for rule in sorted(paths, key=len):
            rules_by_mask.setdefault(np.packbits(holds(rule, features)).tobytes(), rule)
        return list(rules_by_mask.values())

    def _grow(
        self, features: Features, residuals: np.ndarray, rows: np.ndarray, path: Rule
    ) -> Iterator[tuple[Rule, np.ndarray | None]]:
        """Grow a regression tree from ``path``, yielding each node's path and each leaf's rows."""
        gain, threshold, name = 0.0, 0.0, ""
        if len(path) < self.depth:
            gain, threshold, name = max(
                (*_best_split(values[rows], residuals[rows], self.min_leaf_rows), name)
                for name, values in features.items()
            )
        if path:
            yield path, None if gain > TOLERANCE else rows
        if gain > TOLERANCE:
            for above in (False, True):
                child_rows = rows[(features[name][rows] > threshold) == above]
                child_path = (*path, Condition(name, above, threshold))
                yield from self._grow(features, residuals, child_rows, child_path)


def _best_split(
    values: np.ndarray, targets: np.ndarray, min_rows: int
) -> tuple[float, float]:
    """Return the best split's reduction in squared error and its midpoint threshold."""
    order = np.argsort(values)
    values = values[order]
    prefix_sums = np.cumsum(targets[order])
    left_sizes = np.flatnonzero(values[1:] > values[:-1]) + 1
    left_sizes = left_sizes[
        (left_sizes >= min_rows) & (left_sizes <= len(values) - min_rows)
    ]
    if not len(left_sizes):
        return 0.0, 0.0
    deviations = prefix_sums[left_sizes - 1] - prefix_sums[-1] * left_sizes / len(
        values
    )
    gains = deviations**2 * len(values) / (left_sizes * (len(values) - left_sizes))
    split_index = left_sizes[gains.argmax()]
    return float(gains.max()), float(values[split_index - 1] + values[split_index]) / 2


def lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L1-regularised logistic regression on boolean columns using proximal Newton.

    Returns the unpenalised intercept followed by the weights.
    """
    packed = np.packbits(np.column_stack([design, labels > 0]), axis=1)
    _, indices, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    inputs, labels = (
        np.column_stack([np.ones(len(indices)), design[indices]]),
        labels[indices],
    )
    penalties = np.r_[0.0, np.full(design.shape[1], penalty)]

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return counts @ (
            np.logaddexp(0, logits) - labels * logits
        ) + penalties @ np.abs(weights)

    weights = np.zeros(len(penalties))
    for _ in range(NEWTON_STEPS):
        predicted = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (predicted - labels))
        hessian = (
            inputs.T * (counts * np.maximum(predicted * (1 - predicted), 1e-9))
        ) @ inputs
        step = _coordinate_descent(hessian, gradient, weights, penalties) - weights
        while loss(weights + step) > loss(weights) and np.abs(step).max() > TOLERANCE:
            step /= 2
        weights += step
        if np.abs(step).max() <= TOLERANCE:
            break
    return np.where((np.abs(weights) > TOLERANCE) | (penalties == 0), weights, 0.0)


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the quadratic model around ``weights`` plus the L1 penalty, by soft thresholding."""
    weights = weights.copy()
    gradient = gradient.copy()
    for _ in range(SWEEPS):
        for column in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            scale = hessian[column, column]
            rho = scale * weights[column] - gradient[column]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[column], 0) / scale
            gradient += hessian[column] * (new_weight - weights[column])
            weights[column] = new_weight
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
