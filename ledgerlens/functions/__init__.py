"""Column expressions shared by the operators (rounding, labels, scores)."""

from ledgerlens.functions.expressions import (
    compact_number,
    grade,
    month_label,
    month_start,
    pct,
    present,
    quality_score,
    truncate_label,
)

__all__ = [
    "compact_number",
    "grade",
    "month_label",
    "month_start",
    "pct",
    "present",
    "quality_score",
    "truncate_label",
]
