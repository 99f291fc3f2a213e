"""Column expressions shared by the jobs; all built-in, JVM-side functions."""

from strata.functions.columns import (
    accurate_mean,
    cols_equal_null_safe,
    missing_reason,
    one_decimal_label,
    ratio_half_up,
    utc_date,
    utc_hour_start,
    whole_seconds_between,
)

__all__ = [
    "accurate_mean",
    "cols_equal_null_safe",
    "missing_reason",
    "one_decimal_label",
    "ratio_half_up",
    "utc_date",
    "utc_hour_start",
    "whole_seconds_between",
]
