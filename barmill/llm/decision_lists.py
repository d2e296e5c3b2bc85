"""Decision lists learnt by sequential covering, as ordered conditional Spark expressions.

Each rule is grown on two thirds of the rows using FOIL information gain and pruned on the other
third, following Cohen, "Fast effective rule induction" (1995). The rows it covers are then removed,
and the next rule is learnt from the remaining rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values", np.ndarray, Column)
Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Return whether all conditions hold for each row."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules for the positive class, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression returning the first matching rule as a string, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def _best_condition(
    features: Features, labels: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Return the split with the highest FOIL gain, breaking ties by the widest relative gap."""
    best, best_score = None, (0.0, np.inf)
    n_positive = labels[rows].sum()
    for name, values in features.items():
        order = rows[np.argsort(values[rows], kind="stable")]
        sorted_values = values[order]
        splits = np.flatnonzero(np.diff(sorted_values) > 0)
        if not len(splits):
            continue
        positives_below = np.cumsum(labels[order])[splits]
        gaps = (sorted_values[splits + 1] - sorted_values[splits]) / (
            sorted_values[-1] - sorted_values[0]
        )
        sides = (False, positives_below, splits + 1), (
            True,
            n_positive - positives_below,
            len(rows) - splits - 1,
        )
        for above, true_positives, n_covered in sides:
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) * len(rows) / (n_covered * n_positive)
            )
            top = np.lexsort((gaps, gains))[-1]
            if (gains[top], gaps[top]) > best_score:
                threshold = float(sorted_values[splits[top] : splits[top] + 2].mean())
                best = Condition(name, above, threshold)
                best_score = (gains[top], gaps[top])
    return best


def _grow_rule(
    features: Features, labels: np.ndarray, rows: np.ndarray, max_conditions: int
) -> list[Rule]:
    """Greedily add conditions to exclude negative rows, and return every prefix of the rule."""
    conditions: list[Condition] = []
    while len(conditions) < max_conditions and 0 < labels[rows].sum() < len(rows):
        condition = _best_condition(features, labels, rows)
        if condition is None:
            break
        conditions.append(condition)
        rows = rows[condition.holds(features)[rows]]
    return [Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))]


def _rule_payoff(
    rule: Rule, features: Features, payoffs: np.ndarray, rows: np.ndarray
) -> float:
    return payoffs[rows[rule.holds(features)[rows]]].sum()


def learn_decision_list(
    features: Features,
    labels: np.ndarray,
    min_precision: float = 0.9,
    min_support: int = 3,
    max_conditions: int = 4,
    patience: int = 3,
    seed: int = 0,
) -> DecisionList:
    """Learn rules until ``patience`` consecutive random splits yield no acceptable rule.

    A rule must cover at least ``min_support`` of the remaining positive rows and reach
    ``min_precision``. Pruning penalizes each covered negative row according to ``min_precision``,
    and breaks ties in favour of the shortest prefix.
    """
    rng = np.random.default_rng(seed)
    payoffs = labels - min_precision
    rules: list[Rule] = []
    remaining, failures = np.arange(len(labels)), 0
    while failures < patience:
        prune_rows, grow_rows = np.split(
            rng.permutation(remaining), [len(remaining) // 3]
        )
        prefixes = _grow_rule(features, labels, grow_rows, max_conditions)
        failures += 1
        if prefixes:
            rule = max(
                prefixes,
                key=lambda prefix: _rule_payoff(prefix, features, payoffs, prune_rows),
            )
            covered = rule.holds(features)[remaining]
            covered_labels = labels[remaining[covered]]
            if (
                covered_labels.sum() >= min_support
                and covered_labels.mean() >= min_precision
            ):
                rules.append(rule)
                remaining, failures = remaining[~covered], 0
    return DecisionList(tuple(rules))
