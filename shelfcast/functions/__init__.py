"""Column expressions shared by the operators; all are built-in Spark functions."""

from shelfcast.functions.columns import (
    clipped_order,
    has_unicode_digit,
    nearest_level,
    pinball,
    realized_cost,
    safe_pct,
    strip_unicode,
    week_start,
)

__all__ = [
    "clipped_order",
    "has_unicode_digit",
    "nearest_level",
    "pinball",
    "realized_cost",
    "safe_pct",
    "strip_unicode",
    "week_start",
]
