"""Column expressions shared by the jobs: text parsing and calendar helpers."""

from aqweave.functions.parsing import (
    finite_double,
    strict_date,
    hour_of,
    valid_hour,
    trim_whitespace,
)
from aqweave.functions.calendar import week_start, month_start, days_in_month

__all__ = [
    "finite_double", "strict_date", "hour_of", "valid_hour", "trim_whitespace",
    "week_start", "month_start", "days_in_month",
]
