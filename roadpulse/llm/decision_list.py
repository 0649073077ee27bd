"""Learn an ordered list of threshold rules by sequential covering with reduced-error pruning.

The method follows Fürnkranz and Widmer (1994). Each step is one Spark aggregation over the examples not covered
by earlier rules. Only class counts for fixed histogram bins are collected to the driver.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Values are binned on a logarithmic scale, with about 5,300 bins per feature.
_CELLS_PER_DOUBLING = 64
_GRID_RANGE = (2.0**-20, 2.0**63)
# Excluded negatives within this factor of a threshold count as false positives in the margin-adjusted gain.
_MARGIN = 1.25


@dataclass(frozen=True)
class CoveringSettings:
    """Rule-learning limits. A rule needs at least ``min_matches`` true positives and ``min_precision`` precision."""

    max_rules: int = 12
    max_conditions: int = 4
    min_precision: float = 0.8
    min_matches: int = 2


@dataclass(frozen=True)
class Condition:
    feature: str
    comparison: str
    threshold: float

    def sql(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of threshold conditions."""

    conditions: tuple[Condition, ...] = ()

    def sql(self) -> str:
        return " AND ".join(condition.sql() for condition in self.conditions) or "true"

    def matches(self) -> Column:
        return F.expr(self.sql())


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Return a CASE expression that evaluates to the SQL text of the first matching rule, or null."""
        branches = " ".join(
            f"WHEN {rule.sql()} THEN '{rule.sql()}'" for rule in self.rules
        )
        return f"CASE {branches} END" if branches else "CAST(NULL AS STRING)"

    def first_match(self) -> Column:
        return F.expr(self.sql())


class _CandidateCondition(NamedTuple):
    condition: Condition
    mistakes: int
    gain: float
    cautious_gain: float


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    settings: CoveringSettings = CoveringSettings(),
) -> DecisionList:
    """Learn rules that predict the ``positive`` label from ``features``, which must be non-null and non-negative.

    Each rule is grown on the rows where ``for_pruning`` is false and pruned on those where it is true. The rows it
    covers are then removed, and learning stops at the first rejected rule. Ties between conditions are broken by
    feature order. Returns an empty list unless both classes are present.
    """
    rules: list[Rule] = []
    while len(rules) < settings.max_rules:
        unpruned_rule = _grow_rule(
            examples.filter("not for_pruning"), features, settings.max_conditions
        )
        rule = (
            _prune_rule(unpruned_rule, examples, settings)
            if unpruned_rule.conditions
            else None
        )
        if rule is None:
            break
        rules.append(rule)
        examples = examples.filter(~rule.matches())
    return DecisionList(tuple(rules))


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    """Add up to ``max_conditions`` conditions, stopping when there are no false positives or no further gain.

    Each feature's candidate is its threshold with the highest FOIL gain. Candidates are ranked with negatives inside
    the margin counted as false positives, because a wide margin avoids false positives on unseen data.
    """
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        by_feature = groupby(
            _class_counts(examples.filter(rule.matches()), features),
            attrgetter("feature"),
        )
        candidates = (
            max(
                _candidate_conditions(features[i], list(bins)),
                key=attrgetter("gain"),
                default=None,
            )
            for i, bins in by_feature
        )
        best = max(
            filter(None, candidates), key=attrgetter("cautious_gain"), default=None
        )
        if best is None:
            break
        rule = Rule((*rule.conditions, best.condition))
        if not best.mistakes:
            break
    return rule


def _class_counts(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    """Collect the positive count, row count and min/max value of each non-empty bin, sorted by feature and bin."""
    values = F.posexplode(
        F.array(*(F.col(name).cast("double") for name in features))
    ).alias("feature", "value")
    clamped = F.least(F.greatest("value", F.lit(_GRID_RANGE[0])), F.lit(_GRID_RANGE[1]))
    bins = examples.select("positive", values).groupBy(
        "feature", F.floor(F.log2(clamped) * _CELLS_PER_DOUBLING)
    )
    counts = F.count_if("positive").alias("positives"), F.count("*").alias("rows")
    return sorted(
        bins.agg(
            *counts, F.min("value").alias("low"), F.max("value").alias("high")
        ).collect()
    )


def _candidate_conditions(
    feature: str, bins: list[Row]
) -> Iterator[_CandidateCondition]:
    """Yield the ``>`` and ``<=`` conditions with positive gain at each split point between a feature's bins."""
    bin_mins = [row.low for row in bins]
    cum_pos = [0, *accumulate(row.positives for row in bins)]
    cum_neg = [0, *accumulate(row.rows - row.positives for row in bins)]

    def foil_gain(tp: int, fp: int) -> float:
        return tp * math.log2(
            tp * (cum_pos[-1] + cum_neg[-1]) / ((tp + fp) * cum_pos[-1])
        )

    for i in range(1, len(bins)):
        threshold = _round_number_between(bins[i - 1].high, bin_mins[i])
        cum_neg_low, cum_neg_high = (
            cum_neg[bisect(bin_mins, threshold * factor)]
            for factor in (1 / _MARGIN, _MARGIN)
        )
        upper_split = (
            ">",
            cum_pos[-1] - cum_pos[i],
            cum_neg[-1] - cum_neg[i],
            cum_neg[-1] - cum_neg_low,
        )
        for comparison, tp, fp, fp_with_margin in (
            upper_split,
            ("<=", cum_pos[i], cum_neg[i], cum_neg_high),
        ):
            if tp and foil_gain(tp, fp) > 0:
                condition = Condition(feature, comparison, threshold)
                yield _CandidateCondition(
                    condition, fp, foil_gain(tp, fp), foil_gain(tp, fp_with_margin)
                )


def _round_number_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that stay in the interval's middle half, leaving a margin each side."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        number for number in rounded if abs(number - midpoint) <= (high - low) / 4
    )


def _prune_rule(
    unpruned_rule: Rule, examples: DataFrame, settings: CoveringSettings
) -> Rule | None:
    """Return the acceptable rule prefix that scores highest on the pruning set, or None. Ties go to the shortest.

    The score rewards true positives and penalises false positives so that it is zero at ``min_precision``.
    """
    prefixes = [
        Rule(unpruned_rule.conditions[: i + 1])
        for i in range(len(unpruned_rule.conditions))
    ]
    positive = F.col("positive")
    for_pruning = F.col("for_pruning")
    filters = (positive, F.lit(True), positive & for_pruning, for_pruning)
    counts = examples.agg(
        *(
            F.array(*(F.count_if(rule.matches() & cond) for cond in filters))
            for rule in prefixes
        )
    )
    scores = {
        rule: pruning_tp - settings.min_precision * pruning_matches
        for rule, (tp, matches, pruning_tp, pruning_matches) in zip(
            prefixes, counts.first()
        )
        if tp >= max(settings.min_matches, settings.min_precision * matches)
        and 2 * pruning_tp >= pruning_matches
    }
    return max(scores, key=scores.get, default=None)
