"""Column expressions shared by the jobs."""

from credence.functions.columns import (
    safe_ratio, ieee_ratio, flag, finite_or_null, row_mean, row_std, row_min, row_max,
    row_sum, days_to_years_trunc, days_to_years_floor, category_cross, null_if_in,
    missing_flag, INF,
)
