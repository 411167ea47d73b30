"""Column expressions: lineage, names, clock and lap times, scores and rounding."""

from paddock.functions.columns import (
    CLOCK_TIME_PATTERN,
    LAP_TIME_PATTERN,
    PLACEHOLDER,
    all_null,
    audit_timestamp,
    count_distinct_with_null,
    exact_mean,
    full_name,
    is_clock_time,
    lap_time_ms,
    lineage,
    mean_half_up,
    position_score,
    race_start,
)

__all__ = [
    "CLOCK_TIME_PATTERN", "LAP_TIME_PATTERN", "PLACEHOLDER", "all_null", "audit_timestamp",
    "count_distinct_with_null", "exact_mean", "full_name", "is_clock_time", "lap_time_ms",
    "lineage", "mean_half_up", "position_score", "race_start",
]
