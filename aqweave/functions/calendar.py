"""Calendar periods of a GMT date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(c: Column | str) -> Column:
    """The Monday on or before the date (2016-01-01 falls in the week of 2015-12-28)."""
    return F.date_trunc("week", _col(c)).cast("date")


def month_start(c: Column | str) -> Column:
    """The first day of the date's month."""
    return F.trunc(_col(c), "month")


def days_in_month(c: Column | str) -> Column:
    """Number of days in the date's month."""
    return F.dayofmonth(F.last_day(_col(c)))
