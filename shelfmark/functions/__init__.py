"""Column helpers shared by the jobs."""

from .core import (
    as_date,
    day_lit,
    div,
    hour_start,
    interval_lookup,
    latest_per_key,
    overlap_join,
    percentiles,
    quarter_round,
    rows_valid_at,
    running_total,
    top_per_group,
    ts,
    valid_at,
    weighted_mean,
)

__all__ = [
    "as_date", "day_lit", "div", "hour_start", "interval_lookup", "latest_per_key",
    "overlap_join", "percentiles", "quarter_round", "rows_valid_at", "running_total", "top_per_group", "ts", "valid_at", "weighted_mean",
]
