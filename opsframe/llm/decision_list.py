"""Decision lists, learned by sequential covering with reduced-error pruning (Cohen, ICML 1995)."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A predicate of the form `statistic > threshold` or `statistic <= threshold`."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self, statistics: Statistics | Column) -> np.ndarray | Column:
        """Evaluate the condition on a mapping of named arrays or on a struct column."""
        value = statistics[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules, each a conjunction of conditions. The first matching rule applies."""

    rules: Sequence[Rule] = ()

    def first_match(self, statistics: Column) -> Column:
        """Build a `CASE` expression that returns the text of the first rule matching a statistics struct, or null."""
        case_expr = when(lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(
                _covers(rule, statistics), " AND ".join(map(str, rule))
            )
        return case_expr

    @classmethod
    def learn(
        cls,
        statistics: Statistics,
        is_positive: np.ndarray,
        max_rules: float = math.inf,
        max_conditions: float = math.inf,
        min_covered: int = 3,
        min_precision: float = 0.9,
    ) -> "DecisionList":
        """Learn rules that match the positive examples.

        The uncovered examples are split into three folds. Each rule is grown on two and pruned on the third.
        Training stops when no choice of holdout fold yields a rule that meets `min_covered` and `min_precision`.
        The number of rules and of conditions per rule is unlimited by default.
        """
        rules, remaining = [], np.arange(len(is_positive))
        while len(rules) < max_rules and is_positive[remaining].any():
            examples = _Examples(statistics, is_positive).subset(remaining)
            # Stratify by class so that each fold gets a third of the positives.
            fold_ids = np.argsort(np.argsort(examples.is_positive, kind="stable")) % 3
            for fold in range(3):
                unpruned_rule = _grow_rule(
                    examples.subset(fold_ids != fold), max_conditions
                )
                rule = _prune_rule(unpruned_rule, examples.subset(fold_ids == fold))
                true_positives, false_positives = (
                    examples.tally(rule) if rule else (0, 0)
                )
                if (
                    true_positives >= min_covered
                    and true_positives
                    >= min_precision * (true_positives + false_positives)
                ):
                    break
            else:
                break
            rules.append(rule)
            remaining = remaining[~_covers(rule, examples.statistics)]
        return cls(tuple(rules))


@dataclass(frozen=True)
class _Examples:
    statistics: Statistics
    is_positive: np.ndarray

    def subset(self, indexer: np.ndarray) -> "_Examples":
        return _Examples(
            {name: values[indexer] for name, values in self.statistics.items()},
            self.is_positive[indexer],
        )

    def tally(self, rule: Rule) -> tuple[int, int]:
        """Count the true positives and false positives of a rule."""
        covered_labels = self.is_positive[_covers(rule, self.statistics)]
        return int(covered_labels.sum()), int((~covered_labels).sum())


def _covers(rule: Rule, statistics: Statistics | Column) -> np.ndarray | Column:
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _grow_rule(examples: _Examples, max_conditions: float) -> Rule:
    """Greedily add the condition with the highest information gain until the rule covers no negatives."""
    rule = ()
    while len(rule) < max_conditions and 0 < examples.is_positive.sum() < len(
        examples.is_positive
    ):
        splits = [
            _find_best_split(examples, name, is_above)
            for name in examples.statistics
            for is_above in (True, False)
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        rule, examples = (*rule, condition), examples.subset(
            condition.holds(examples.statistics)
        )
    return rule


def _find_best_split(
    examples: _Examples, name: str, is_above: bool
) -> tuple[float, float, Condition | None]:
    """Return the gain, relative margin and condition of the best split for one statistic and comparison direction."""
    order = np.argsort(examples.statistics[name])[:: -1 if is_above else 1]
    values = examples.statistics[name][order]
    cum_positives = np.cumsum(examples.is_positive[order])
    split_points = np.flatnonzero(
        (values[:-1] != values[1:]) & (cum_positives[:-1] > 0)
    )
    if not len(split_points):
        return 0.0, 0.0, None
    gains = cum_positives[split_points] * np.log2(
        cum_positives[split_points] / (split_points + 1) / examples.is_positive.mean()
    )
    last_covered, first_uncovered = values[split_points[gains.argmax()] :][:2].tolist()
    margin = abs(last_covered - first_uncovered) / (
        abs(last_covered) + abs(first_uncovered)
    )
    return (
        gains.max(),
        margin,
        Condition(name, is_above, (last_covered + first_uncovered) / 2),
    )


def _prune_rule(rule: Rule, holdout: _Examples) -> Rule:
    """Drop trailing conditions to maximize the rule's Laplace-smoothed precision on the holdout set."""

    def smoothed_precision(candidate: Rule) -> float:
        true_positives, false_positives = holdout.tally(candidate)
        return (true_positives + 1) / (true_positives + false_positives + 2)

    return max(
        (rule[:length] for length in range(len(rule), 0, -1)),
        key=smoothed_precision,
        default=(),
    )
