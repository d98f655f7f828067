"""Learn a short, ordered list of interpretable rules that predict which rows fail.

A rule is a conjunction of equality predicates, e.g. ``feed = 'core' AND load_date = '2025-01-18'``.
Rules are learned by sequential covering: select the best rule, remove the rows it covers, and
repeat. Every candidate is scored exactly, using counts pre-aggregated by attribute combination.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    element_at,
    grouping,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from keywarden.functions.columns import any_of, column, columns, total
from keywarden.sources.scratch import scratch_scope, stage

# Significance threshold for a rule. About one in a hundred million candidates reaches it by
# chance.
MIN_LOG_LIKELIHOOD_RATIO = 16.0
# Minimum ratio of a rule's failure rate to the baseline. The baseline is the failure rate of the
# uncovered rows, or of the whole table once most failures are covered.
MIN_LIFT = 1.5

_COUNT_COLUMNS = ("row_count", "failing_rows")


@dataclass(frozen=True)
class Rule:
    """A conjunction of null-safe equality predicates on attributes cast to strings."""

    values: Mapping[str, str | None]

    @property
    def condition(self) -> Column:
        return ~any_of(
            ~column(name).cast("string").eqNullSafe(value)
            for name, value in self.values.items()
        )

    def __str__(self) -> str:
        """Format the rule as a SQL condition."""
        return " AND ".join(
            _format_condition(name, value) for name, value in self.values.items()
        )


def _format_condition(name: str, value: str | None) -> str:
    if value is None:
        return f"{name} IS NULL"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"{name} = '{escaped}'"


def learn_rules(
    counts_df: DataFrame,
    attributes: Sequence[str],
    max_rules: int = 8,
    max_conditions: int = 2,
) -> list[Rule]:
    """Learn rules from the ``row_count`` and ``failing_rows`` of each attribute combination.

    Candidate counts are computed once and then updated incrementally: only the groups covered by
    a new rule are re-aggregated and subtracted from their candidates.
    """
    uncovered_df = counts_df.select(
        *(column(name).cast("string") for name in attributes), *_COUNT_COLUMNS
    )
    remaining = totals = counts_df.agg(*_sum_counts()).first().asDict()
    candidates_df = _count_candidate_rules(uncovered_df, attributes, max_conditions)
    rules = []
    with scratch_scope():
        while (
            len(rules) < max_rules
            and 0 < remaining["failing_rows"] < remaining["row_count"]
        ):
            baseline = (
                remaining
                if 2 * remaining["failing_rows"] >= totals["failing_rows"]
                else totals
            )
            baseline_rate = baseline["failing_rows"] / baseline["row_count"]
            staged = stage(
                candidates_df.filter(col("failing_rows") > 0),
                best=_best_candidate(baseline_rate),
            )
            best = staged.measures["best"]
            if best is None:
                break
            rules.append(Rule(dict(best.conditions)))
            remaining = {name: remaining[name] - best[name] for name in _COUNT_COLUMNS}
            covered_df = uncovered_df.filter(rules[-1].condition)
            uncovered_df = uncovered_df.filter(~rules[-1].condition)
            negated_df = covered_df.withColumns(
                {name: -col(name) for name in _COUNT_COLUMNS}
            )
            deltas_df = _count_candidate_rules(negated_df, attributes, max_conditions)
            candidates_df = (
                staged.rows.unionByName(deltas_df)
                .groupBy("conditions")
                .agg(*_sum_counts())
            )
    return rules


def _sum_counts() -> list[Column]:
    return [total(name).alias(name) for name in _COUNT_COLUMNS]


def _count_candidate_rules(
    counts_df: DataFrame, attributes: Sequence[str], max_conditions: int
) -> DataFrame:
    """Aggregate counts per candidate rule, with ``conditions`` as (attribute, value) pairs."""
    grouping_sets = [
        columns(subset)
        for size in range(1, max_conditions + 1)
        for subset in combinations(attributes, size)
    ]
    condition_structs = (
        when(
            grouping(value) == 0, struct(lit(name).alias("name"), value.alias("value"))
        )
        for name, value in zip(attributes, columns(attributes))
    )
    conditions = array_compact(array(*condition_structs)).alias("conditions")
    candidates_df = counts_df.groupingSets(grouping_sets, *columns(attributes)).agg(
        conditions, *_sum_counts()
    )
    return candidates_df.select("conditions", *_COUNT_COLUMNS)


def _best_candidate(baseline_rate: float) -> Column:
    """Build an aggregate that selects the top-scoring candidate, with ties going to the shortest."""
    row_count, failing_rows = columns(_COUNT_COLUMNS)
    score = _log_likelihood_ratio(row_count, failing_rows, baseline_rate)
    meets_thresholds = (
        failing_rows >= min(MIN_LIFT * baseline_rate, 1.0) * row_count
    ) & (score >= MIN_LOG_LIKELIHOOD_RATIO)
    sort_key = struct(
        -score, F.size("conditions"), "conditions", row_count, failing_rows
    )
    return F.min(when(meets_thresholds, sort_key))


def _log_likelihood_ratio(
    row_count: Column, failing_rows: Column, baseline_rate: float
) -> Column:
    """Compute the binomial log-likelihood ratio of a group's failure rate against the baseline."""

    def log_ratio_term(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * log(count / row_count / expected_rate)
        ).otherwise(0)

    return log_ratio_term(failing_rows, baseline_rate) + log_ratio_term(
        row_count - failing_rows, 1 - baseline_rate
    )


def evaluate_rules(
    counts_df: DataFrame, rules: Sequence[Rule], is_holdout: Column
) -> DataFrame:
    """Return metrics for each rule, plus a default row for records that match no rule.

    Each record counts toward its first matching rule only. ``lift`` is a rule's ``failing_share``
    relative to the whole table's, and ``explained_share`` is the cumulative fraction of failing rows
    covered. ``held_out_share`` is the failure rate on the holdout set, which shows whether a rule
    generalizes.
    """
    rule_matches = [
        when(rule.condition, number) for number, rule in enumerate(rules, start=1)
    ]
    rule_no = coalesce(*rule_matches, lit(len(rules) + 1)).alias("rule_no")
    row_count = col("row_count")
    failing_rows = col("failing_rows")
    rule_counts_df = counts_df.groupBy(rule_no).agg(
        total(row_count).alias("row_count"),
        total(failing_rows).alias("failing_rows"),
        try_divide(total(failing_rows, is_holdout), total(row_count, is_holdout)).alias(
            "held_out_share"
        ),
    )
    cumulative_window = Window.orderBy("rule_no")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_rows = F.sum(row_count).over(full_window)
    total_failing = F.sum(failing_rows).over(full_window)
    return rule_counts_df.select(
        "rule_no",
        element_at(lit([*map(str, rules), "otherwise"]), col("rule_no")).alias("rule"),
        row_count,
        failing_rows,
        (failing_rows / row_count).alias("failing_share"),
        try_divide(failing_rows / row_count, total_failing / total_rows).alias("lift"),
        try_divide(F.sum(failing_rows).over(cumulative_window), total_failing).alias(
            "explained_share"
        ),
        "held_out_share",
    )
