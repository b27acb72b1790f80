"""Table operators: data-quality rules and keyed deduplication and upserts."""

from shoplake.operators.keyed import apply_changes, first_per_key, latest_per_key, upsert
from shoplake.operators.quality import (
    QualityGateError,
    Rule,
    enforce,
    rejected_rows,
    raise_on_failures,
    violation_counts,
)

__all__ = [
    "QualityGateError",
    "Rule",
    "apply_changes",
    "enforce",
    "first_per_key",
    "latest_per_key",
    "raise_on_failures",
    "rejected_rows",
    "upsert",
    "violation_counts",
]
