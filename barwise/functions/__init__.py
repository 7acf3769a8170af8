"""Column expressions shared by the operators."""

from barwise.functions.columns import (
    cents,
    nan_to_null,
    next_weekday,
    normalize_symbol,
    null_safe_equal,
    rows_equal,
    weekday_ordinal,
    weekdays_after,
    whole_volume,
)

__all__ = [
    "cents",
    "nan_to_null",
    "next_weekday",
    "normalize_symbol",
    "null_safe_equal",
    "rows_equal",
    "weekday_ordinal",
    "weekdays_after",
    "whole_volume",
]
