"""Date arithmetic with explicit semantics."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start, end) -> Column:
    """Whole 24-hour spans from start to end, truncated toward zero
    (negative when end is earlier).  NULL in, NULL out."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def calendar_days(start, end) -> Column:
    """Calendar date boundaries crossed from start to end (23:00 to 01:00 the
    next day counts 1)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def whole_years(start, as_of) -> Column:
    """Completed calendar years from start to as_of; 29 Feb to 28 Feb of the
    next year is not a full year."""
    return F.timestamp_diff("YEAR", _col(start), _col(as_of))


def fractional_years(start, as_of) -> Column:
    """Calendar days / 365.25, rounded to one decimal."""
    return F.round(calendar_days(start, as_of) / F.lit(365.25), 1)


def month_start(period) -> Column:
    """``MMYYYY`` period text as the first day of that month (for ordering)."""
    p = F.trim(_col(period))
    return F.try_to_date(F.concat(F.substring(p, 3, 4), F.lit("-"), F.substring(p, 1, 2), F.lit("-01")))
