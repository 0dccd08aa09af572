"""Decision lists: ordered conjunctions of thresholds, learned by sequential covering.

Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the other third
(Cohen, "Fast effective rule induction", 1995).
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is set, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: Mapping):
        """Evaluate the condition on a mapping of feature names to arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(self, features: Mapping):
        """Evaluate the rule on a mapping of feature names to arrays or Spark columns."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression that returns the text of the first matching rule, or null if none matches."""
    if not rules:
        return lit(None).cast("string")
    case_expr = when(rules[0].holds(features), str(rules[0]))
    for rule in rules[1:]:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples, is_target: np.ndarray, min_precision: float, min_support: int
) -> list[Rule]:
    """Learn rules that cover the target examples, stopping when one falls below the minimum precision or support."""
    rules = []
    uncovered = np.ones(len(is_target), bool)
    holdout_mask = np.arange(len(is_target)) % 3 == 2
    while conditions := _grow_rule(examples, is_target, uncovered & ~holdout_mask):
        rule = _prune_rule(conditions, examples, is_target, uncovered & holdout_mask)
        covered = uncovered & rule.holds(examples)
        # Evaluate precision on the holdout set, falling back to the training examples if the rule covers none of it.
        eval_mask = (
            covered & holdout_mask if (covered & holdout_mask).any() else covered
        )
        if (
            is_target[covered].sum() < min_support
            or is_target[eval_mask].mean() < min_precision
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(
    examples: Examples, is_target: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until only targets are covered or no condition has a positive gain."""
    conditions = []
    while is_target[covered].any() and not is_target[covered].all():
        splits = [
            split
            for feature, values in examples.items()
            for split in _find_best_splits(feature, values[covered], is_target[covered])
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the feature's best upper and lower bounds by FOIL gain, each midway between two observed values."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    rows_below = np.bincount(value_indices).cumsum()[:-1]
    targets_below = np.bincount(value_indices, is_target).cumsum()[:-1]
    counts_by_side = {
        False: (targets_below, rows_below),
        True: (is_target.sum() - targets_below, len(values) - rows_below),
    }
    splits = []
    for above, (target_counts, row_counts) in counts_by_side.items():
        gains = target_counts * np.log2(
            np.maximum(target_counts, 1) / row_counts / is_target.mean()
        )
        best_idx = int(gains.argmax())
        splits.append(
            (
                float(gains[best_idx]),
                Condition(
                    feature, above, float(unique_values[best_idx : best_idx + 2].mean())
                ),
            )
        )
    return splits


def _prune_rule(
    conditions: Sequence[Condition],
    examples: Examples,
    is_target: np.ndarray,
    holdout_mask: np.ndarray,
) -> Rule:
    """Keep the shortest prefix of conditions whose holdout precision is within one standard error of the best."""

    def estimate_precision(rule: Rule) -> tuple[float, float]:
        covered_labels = is_target[holdout_mask & rule.holds(examples)]
        precision = (covered_labels.sum() + 1) / (len(covered_labels) + 2)
        return precision, math.sqrt(
            precision * (1 - precision) / (len(covered_labels) + 2)
        )

    candidates = [
        Rule(tuple(conditions[:size])) for size in range(1, len(conditions) + 1)
    ]
    best_precision, std_error = max(map(estimate_precision, candidates))
    shortest_rule = next(
        rule
        for rule in candidates
        if estimate_precision(rule)[0] >= best_precision - std_error
    )
    # A later bound on the same feature and in the same direction is tighter, so it replaces the earlier one.
    bounds = {
        (condition.feature, condition.above): condition
        for condition in shortest_rule.conditions
    }
    return Rule(tuple(bounds.values()))
