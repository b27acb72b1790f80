"""Data-quality rules with three actions: warn, drop and fail.

A :class:`Rule` is a name, a SQL boolean predicate over cleaned columns and an
action.  A row violates a rule when the predicate is false *or NULL*.

* ``warn`` keeps the row; violations are only counted.
* ``drop`` removes the row.
* ``fail`` aborts the run before anything is published.  When a row breaks a
  drop rule and a fail rule at once, fail wins.

All rules of a dataset are counted in one aggregation pass
(:func:`violation_counts`).  :func:`enforce` applies drop and fail rules lazily
in a single filter; the fail branch raises inside the plan, so a write of the
result never commits when a fail rule trips.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = ("warn", "drop", "fail")


class QualityGateError(RuntimeError):
    """Raised when a fail rule has violations; nothing has been published."""


@dataclass(frozen=True)
class Rule:
    """A named expectation on a dataset's cleaned rows."""

    name: str
    predicate: str
    action: str

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action!r} for rule {self.name}")

    def holds(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))

    def violated(self) -> Column:
        return ~self.holds()


def _any(cols: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | c
    return out


def _all(cols: Sequence[Column]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & c
    return out


def violation_counts(df: DataFrame, rules: Sequence[Rule], dataset: str) -> DataFrame:
    """One row per rule: dataset, rule, action, violations; one scan of ``df``."""
    counts = df.agg(*[F.count_if(r.violated()).alias(f"_v{i}") for i, r in enumerate(rules)])
    rows = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(r.name).alias("rule"),
            F.lit(r.action).alias("action"),
            F.col(f"_v{i}").cast("long").alias("violations"),
        )
        for i, r in enumerate(rules)
    ]
    return counts.select(F.inline(F.array(*rows)))


def keep_condition(rules: Sequence[Rule], dataset: str = "dataset") -> Column:
    """Filter condition: raise on any fail-rule violation, else keep rows passing all drop rules."""
    keep = _all([r.holds() for r in rules if r.action == "drop"])
    fail = [r for r in rules if r.action == "fail"]
    if not fail:
        return keep
    message = F.lit(
        f"{dataset}: fail rule violated ({', '.join(r.name for r in fail)}); nothing was published"
    )
    # One CASE expression, so the optimizer cannot evaluate a drop predicate
    # first and skip the fail check for rows that would be dropped anyway.
    # The non-deterministic conjunct (always true) stops predicates of later
    # steps, such as a join's inferred "key IS NOT NULL", from being pushed
    # below this filter: every row reaches the check.
    gate = F.when(_any([r.violated() for r in fail]), F.raise_error(message)).otherwise(keep)
    return gate & (F.spark_partition_id() >= 0)


def enforce(df: DataFrame, rules: Sequence[Rule], dataset: str = "dataset") -> DataFrame:
    """Apply drop and fail rules; warn rules leave rows untouched."""
    return df.filter(keep_condition(rules, dataset))


def failed_rule_names(rules: Sequence[Rule], actions: Sequence[str] = ("drop",)) -> Column:
    """Array of the names of broken rules with the given actions, in rule order."""
    chosen = [r for r in rules if r.action in actions]
    names = F.array(*[F.when(r.violated(), F.lit(r.name)) for r in chosen])
    return F.filter(names, lambda x: x.isNotNull())


def rejected_rows(df: DataFrame, rules: Sequence[Rule], dataset: str) -> DataFrame:
    """Rows that break at least one drop rule, with ``dataset`` and ``failed_rules``."""
    drop = [r for r in rules if r.action == "drop"]
    return (
        df.filter(_any([r.violated() for r in drop]))
        .withColumn("failed_rules", failed_rule_names(rules))
        .withColumn("dataset", F.lit(dataset))
    )


def raise_on_failures(counts: Sequence[tuple[str, str, str, int]]) -> None:
    """Raise :class:`QualityGateError` when any collected fail-rule count is positive."""
    broken = [(d, r, n) for d, r, a, n in counts if a == "fail" and n]
    if broken:
        detail = ", ".join(f"{d}.{r}={n}" for d, r, n in broken)
        raise QualityGateError(f"fail rules violated: {detail}")
