"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

Each rule is grown on two thirds of the labelled rows, adding one condition at a time by FOIL's information
gain for as long as the gain exceeds the condition's description length.
The rule is then pruned to the prefix that performs best on the remaining third, and the rows it covers are
removed before the next rule is grown (Fürnkranz and Widmer 1994; Cohen 1995). Every count is a Spark
aggregate over all labelled rows. Only histograms of a few hundred thresholds per feature are collected.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.execution import materialize, scratch_scope

MIN_COVERED = 3


@dataclass(frozen=True)
class Condition:
    """A comparison (``<`` or ``>=``) between an integer feature and a threshold."""

    feature: str
    comparison: str
    threshold: int

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold}"


Rule = tuple[Condition, ...]


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(map(str, rule)) or "true"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection ``rules``. A row is rejected by the first rule it fully matches, and kept if none match."""

    rules: tuple[Rule, ...]

    def sql(self) -> str:
        """Return a ``CASE`` expression that evaluates to the text of the first matching rule, or null."""
        branches = "".join(
            f"  WHEN {_rule_to_sql(rule)} THEN '{_rule_to_sql(rule)}'\n"
            for rule in self.rules
        )
        return f"CASE\n{branches}END" if self.rules else "CAST(NULL AS string)"

    def rejected_by(self) -> Column:
        return F.expr(self.sql())


def _floor_to_two_digits(feature: str) -> Column:
    """Round a count down to two significant digits. Rules may only use such values as thresholds."""
    value = F.col(feature).cast("bigint")
    unit = F.pow(
        F.lit(10), F.greatest(F.length(value.cast("string")) - 2, F.lit(0))
    ).cast("bigint")
    return value - value % unit


def _build_histograms(
    df: DataFrame, features: Sequence[str]
) -> dict[str, dict[int, Counter]]:
    """Count the good (True) and bad (False) rows for each feature and rounded value."""
    values_df = df.select(
        "good",
        F.posexplode(F.array(*map(_floor_to_two_digits, features))).alias(
            "feature", "value"
        ),
    )
    histograms = {feature: defaultdict(Counter) for feature in features}
    for feature_idx, value, label, count in (
        values_df.groupBy("feature", "value", "good").count().collect()
    ):
        histograms[features[feature_idx]][value][label] = count
    return histograms


def _candidate_splits(
    feature: str, histogram: dict[int, Counter]
) -> Iterator[tuple[Condition, Counter, float]]:
    """Yield (condition, matching label counts, relative gap width) for each split midway between adjacent values."""
    total_counts = sum(histogram.values(), Counter())
    counts_below = Counter()
    values = sorted(histogram)
    for value, next_value in zip(values, values[1:]):
        counts_below = counts_below + histogram[value]
        midpoint = (value + next_value + 1) // 2
        threshold = min(
            midpoint + -midpoint % 10 ** max(len(str(midpoint)) - 2, 0), next_value
        )
        yield Condition(feature, "<", threshold), counts_below, 1 - value / next_value
        yield Condition(
            feature, ">=", threshold
        ), total_counts - counts_below, 1 - value / next_value


def _information_gain(counts_before: Counter, counts_after: Counter) -> float:
    """Return a condition's FOIL information gain in bits, with bad rows as the positive class."""
    if counts_after[False] < MIN_COVERED:
        return 0.0
    return counts_after[False] * math.log2(
        counts_after[False]
        * counts_before.total()
        / (counts_after.total() * counts_before[False])
    )


def _grow_rule(df: DataFrame, features: Sequence[str]) -> Rule:
    rule: Rule = ()
    while True:
        histograms = _build_histograms(df.where(_rule_to_sql(rule)), features)
        counts_before = sum(histograms[features[0]].values(), Counter())
        splits = [
            split
            for feature in features
            for split in _candidate_splits(feature, histograms[feature])
        ]
        condition, counts_after, _ = max(
            splits,
            key=lambda split: (_information_gain(counts_before, split[1]), split[2]),
            default=(None, Counter(), 0),
        )
        if _information_gain(counts_before, counts_after) <= math.log2(len(splits) + 1):
            return rule
        rule += (condition,)
        if not counts_after[True]:
            return rule


def _prune_rule(df: DataFrame, rule: Rule) -> Rule:
    """Return the shortest prefix that most reduces errors on the pruning set, or an empty rule if none qualifies.

    A single condition only has to avoid adding errors. Longer prefixes can overfit, so they must reduce errors.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    gain_exprs = (
        F.expr(f"sum(if({_rule_to_sql(prefix)}, if(good, -1, 1), 0))")
        for prefix in prefixes
    )
    gains = {
        in_growing_set: counts
        for in_growing_set, *counts in df.groupBy("growing").agg(*gain_exprs).collect()
    }
    pruning_gains = gains.get(False, [0] * len(prefixes))
    scored_prefixes = zip(prefixes, pruning_gains, gains[True])
    candidates = [
        (gain, prefix)
        for prefix, gain, growing_gain in scored_prefixes
        if gain >= (len(prefix) > 1) and growing_gain > 0
    ]
    return max(candidates, key=lambda candidate: candidate[0], default=(0, ()))[1]


def learn_decision_list(
    examples_df: DataFrame, features: Sequence[str], seed: int = 0
) -> DecisionList:
    """Learn rules that reject the examples where ``good`` is false, stopping when no new rule helps.

    ``features`` names non-negative integer columns. A hash of ``doc_id`` assigns each row to the growing
    or pruning set. Rows with a null label or feature are dropped, and duplicate rows are each counted.
    Ties between conditions are broken by the widest gap, then by feature order.
    If there are no bad examples, the list is empty and rejects nothing.
    """
    rules: list[Rule] = []
    in_growing_set = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(3)) > 0
    with scratch_scope(examples_df.sparkSession):
        uncovered_df = materialize(
            examples_df.select(
                *features, "good", in_growing_set.alias("growing")
            ).dropna()
        )
        while (
            unpruned_rule := _grow_rule(uncovered_df.where("growing"), features)
        ) and (rule := _prune_rule(uncovered_df, unpruned_rule)):
            rules.append(rule)
            uncovered_df = uncovered_df.where(f"NOT ({_rule_to_sql(rule)})")
    return DecisionList(tuple(rules))
