"""RIPPER (Cohen 1995): an ordered list of short rules over categorical features.

Each coverage query is a single aggregation pass over the data. Only the counts leave the executors.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.seeded import uniform
from sluicebox.operators.blocks import Block, TrainingRows
from sluicebox.runtime import DEFAULT_SEED, collect_at_most

PRUNE_SHARE = 1 / 3
MAX_SURPLUS_BITS = 64
MAX_CONDITIONS = 30_000

# Minimum precision gain required to keep extra conditions. Smaller gains only fit label noise
# and fragment one good rule into dozens.
MIN_PRECISION_GAIN = 0.01

# During training, a rule is a tuple of condition indices; each condition tests ``feature == value``.
_Rule = tuple[int, ...]


@dataclass(frozen=True)
class RuleList:
    """An ordered list of ``(conditions, label)`` rules, where ``conditions`` maps features to required values."""

    rules: Sequence[tuple[dict[str, str], str | None]]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``rule_no``, ``conditions`` (as ``feature=value``) and ``predicted`` from the first matching rule."""
        outcomes = [
            F.when(
                reduce(
                    lambda acc, feature: acc & (F.col(feature) == conditions[feature]),
                    conditions,
                    F.lit(True),
                ),
                F.struct(
                    F.lit(rule_no).alias("rule_no"),
                    F.lit(sorted(map("=".join, conditions.items())))
                    .cast("array<string>")
                    .alias("conditions"),
                    F.lit(label).cast("string").alias("predicted"),
                ),
            )
            for rule_no, (conditions, label) in enumerate(self.rules, start=1)
        ]
        return df.withColumn("outcome", F.coalesce(*outcomes)).select(
            *df.columns, "outcome.*"
        )


def fit_rule_list(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    seed: int = DEFAULT_SEED,
) -> RuleList:
    """Learn rules for each class in ascending order of frequency; the majority class becomes the default rule."""
    label_counts = df.groupBy(label).count().orderBy("count", label)
    labels = [row[0] for row in collect_at_most(label_counts, MAX_CONDITIONS, "labels")]
    if len(labels) < 2 or not features:
        return RuleList([({}, labels[-1] if labels else None)])
    feature_values = df.select(F.posexplode(F.array(*features))).dropna().distinct()
    conditions = sorted(
        map(tuple, collect_at_most(feature_values, MAX_CONDITIONS, "trait values"))
    )
    encoded_df = df.select(
        _condition_indices(features, conditions).alias("facts"),
        (F.array_position(F.lit(labels), F.col(label)) - 1).alias("label"),
        (uniform(seed, F.lit("prune"), key) < PRUNE_SHARE).alias("prunes"),
    )
    learned = []
    with TrainingRows(encoded_df, min_rows_per_task=10_000) as rows:
        for target in range(len(labels) - 1):
            learner = _ClassRuleLearner(
                rows,
                [idx for idx, _ in conditions],
                target,
                [rule for rule, _ in learned],
            )
            learned += [(rule, labels[target]) for rule in learner.learn()]
    decoded = [
        ({features[conditions[i][0]]: conditions[i][1] for i in rule}, outcome)
        for rule, outcome in learned
    ]
    return RuleList([*decoded, ({}, labels[-1])])


def _condition_indices(
    features: Sequence[str], conditions: Sequence[tuple[int, str]]
) -> Column:
    """Encode each feature value as its condition index; nulls map to the sentinel ``len(conditions)``."""

    def encode_feature(position: int, feature: str) -> Column:
        value_to_index = {
            value: i
            for i, (feature_idx, value) in enumerate(conditions)
            if feature_idx == position
        }
        lookup = F.from_json(F.lit(json.dumps(value_to_index)), "map<string, short>")
        return F.coalesce(
            F.try_element_at(lookup, F.col(feature)),
            F.lit(len(conditions)).cast("short"),
        )

    return F.array(*(encode_feature(*entry) for entry in enumerate(features)))


class _Coverage(NamedTuple):
    """Counts of covered negatives (misses) and positives (hits) in the growing and pruning sets."""

    grow_misses: int
    grow_hits: int
    prune_misses: int
    prune_hits: int

    @property
    def hits(self) -> int:
        return self.grow_hits + self.prune_hits

    @property
    def misses(self) -> int:
        return self.grow_misses + self.prune_misses

    def precision(self) -> float:
        return (self.prune_hits + 1) / (self.prune_hits + self.prune_misses + 2)

    def errors_saved(self) -> int:
        return self.prune_hits - self.prune_misses


def _count_condition_coverage(
    trait_of: Sequence[int],
    target: int,
    tests: Sequence[tuple[list[_Rule], _Rule]],
    block: Block,
):
    """Count coverage per test and condition, over rows that match the test's rule and none of its excluded rules."""
    conditions = block["facts"].astype(np.intp)
    bucket = 2 * block["prunes"] + (block["label"] == target)

    def matches(rule: _Rule) -> np.ndarray:
        return (conditions[:, [trait_of[condition] for condition in rule]] == rule).all(
            axis=1
        )

    masks = (
        reduce(lambda acc, other: acc & ~matches(other), excluded, matches(rule))
        for excluded, rule in tests
    )
    bins = 4 * conditions + bucket[:, None]
    return np.array(
        [
            np.bincount(bins[mask].ravel(), minlength=4 * len(trait_of) + 4).reshape(
                -1, 4
            )
            for mask in masks
        ]
    )


def _select_shortest_rule(
    candidates: Sequence[tuple[_Rule, _Coverage]], metric: Callable[[_Coverage], float]
) -> tuple[_Rule, _Coverage]:
    """Return the shortest candidate scoring within ``MIN_PRECISION_GAIN`` of the best, non-empty if possible."""
    candidates = [candidate for candidate in candidates if candidate[0]] or candidates
    threshold = max(metric(coverage) for _, coverage in candidates) - MIN_PRECISION_GAIN
    return next(
        (rule, coverage)
        for rule, coverage in candidates
        if metric(coverage) >= threshold
    )


def _subset_description_length(n: int, k: int) -> float:
    """Return log2(n choose k), the number of bits needed to encode a subset of k out of n items."""
    return (
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    ) / math.log(2)


class _ClassRuleLearner:
    """Learns one-vs-rest rules for a single class from the rows not covered by earlier rules."""

    def __init__(
        self,
        rows: TrainingRows,
        trait_of: Sequence[int],
        target: int,
        earlier_rules: list[_Rule],
    ):
        self.rows = rows
        self.trait_of = trait_of
        self.target = target
        self.earlier = earlier_rules
        self.n_traits = rows.frame.select(F.size("facts")).first()[0]
        self.total = self._overall(self._count([([], ())])[0])

    def learn(self) -> list[_Rule]:
        rules = self._cover([])
        revised = self._revise(rules)
        return self._drop_costly(rules if revised == rules else self._cover(revised))

    def _cover(self, rules: list[_Rule]) -> list[_Rule]:
        """Add rules by sequential covering until a rule's error rate or the description length is too high."""
        (min_length,) = self._lengths([rules])
        while True:
            ((rule, coverage),) = self._grow_and_prune(
                [(rules, ())], _Coverage.precision
            )
            has_high_error = (
                coverage.errors_saved() < 0 or coverage.misses >= coverage.hits
            )
            if not rule or has_high_error:
                return rules
            (length,) = self._lengths([[*rules, rule]])
            if length > min_length + MAX_SURPLUS_BITS:
                return rules
            rules = [*rules, rule]
            min_length = min(min_length, length)

    def _revise(self, rules: list[_Rule]) -> list[_Rule]:
        """Grow a replacement and a revision of each rule, given the others, and choose by description length."""
        starts = [
            (rules[:i] + rules[i + 1 :], start)
            for i, rule in enumerate(rules)
            for start in ((), rule)
        ]
        variants = [
            rule for rule, _ in self._grow_and_prune(starts, _Coverage.errors_saved)
        ]
        for i in range(len(rules)):
            candidates = dict.fromkeys(
                filter(None, [rules[i], *variants[2 * i : 2 * i + 2]])
            )
            rules = self._cheapest(
                [[*rules[:i], candidate, *rules[i + 1 :]] for candidate in candidates]
            )
        return rules

    def _drop_costly(self, rules: list[_Rule]) -> list[_Rule]:
        while (
            best := self._cheapest(
                [rules, *(rules[:i] + rules[i + 1 :] for i in range(len(rules)))]
            )
        ) != rules:
            rules = best
        return rules

    def _grow_and_prune(
        self,
        starts: Sequence[tuple[list[_Rule], _Rule]],
        metric: Callable[[_Coverage], float],
    ) -> list[tuple[_Rule, _Coverage]]:
        """Grow a batch of rules greedily by FOIL gain, then prune each one using ``metric``."""
        active = dict(enumerate(starts))
        histories = [[] for _ in starts]
        while active:
            results = list(zip(active.items(), self._count(list(active.values()))))
            active = {}
            for (i, (excluded, rule)), condition_counts in results:
                coverage, (misses, hits) = (
                    self._overall(condition_counts),
                    condition_counts[:-1, :2].T,
                )
                histories[i].append((rule, coverage))
                if coverage.grow_hits and coverage.grow_misses:
                    base_precision = coverage.grow_hits / (
                        coverage.grow_hits + coverage.grow_misses
                    )
                    gains = hits * np.log2(
                        np.maximum(hits, 1)
                        / np.maximum(hits + misses, 1)
                        / base_precision
                    )
                    if gains.max() > 1e-9:
                        active[i] = (excluded, (*rule, int(gains.argmax())))
        return [_select_shortest_rule(history, metric) for history in histories]

    def _cheapest(self, rule_sets: list[list[_Rule]]) -> list[_Rule]:
        return rule_sets[
            np.argmin(self._lengths(rule_sets)) if len(rule_sets) > 1 else 0
        ]

    def _lengths(self, rule_sets: Sequence[list[_Rule]]) -> list[float]:
        """Return each rule set's description length: the bits to encode its rules and its misclassified rows."""
        lengths = []
        for rules, uncovered in zip(
            rule_sets,
            map(self._overall, self._count([(rules, ()) for rules in rule_sets])),
        ):
            hits = self.total.hits - uncovered.hits
            misses = self.total.misses - uncovered.misses
            theory_bits = sum(
                _subset_description_length(len(self.trait_of), len(rule))
                + math.log2(len(rule) + 1)
                for rule in rules
            )
            lengths.append(
                theory_bits / 2
                + _subset_description_length(hits + misses, misses)
                + _subset_description_length(sum(uncovered), uncovered.hits)
            )
        return lengths

    def _count(self, tests: Sequence[tuple[list[_Rule], _Rule]]) -> np.ndarray:
        scoped_tests = [(self.earlier + excluded, rule) for excluded, rule in tests]
        return self.rows.sum(
            partial(_count_condition_coverage, self.trait_of, self.target, scoped_tests)
        )

    def _overall(self, condition_counts: np.ndarray) -> _Coverage:
        return _Coverage(*(condition_counts.sum(axis=0) // self.n_traits).tolist())
