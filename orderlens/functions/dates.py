"""Date expressions used by the analyses.

Order timestamps carry no time zone; casting them to a date takes the wall-clock day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """Read a parameter given as ``date`` or ``'yyyy-MM-dd'`` text as a calendar date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    """Midnight of a date parameter, or a timestamp parameter unchanged."""
    if isinstance(value, dt.datetime):
        return value
    day = as_date(value)
    return dt.datetime(day.year, day.month, day.day)


def date_lit(value) -> Column:
    """A date literal; Catalyst folds it, so comparisons reach the Parquet scan."""
    return F.lit(as_date(value))


def ts_ntz_lit(value) -> Column:
    """A time-zone-less timestamp literal for comparisons with ``timestamp_ntz`` columns.

    Built from text, so neither the Python process's zone nor the session zone can
    shift it.
    """
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def calendar_day(ts: Column | str) -> Column:
    """The calendar day of a timestamp, with the time of day dropped."""
    return F.to_date(ts)


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(d), "month")


def year_month_label(d: Column | str) -> Column:
    """Sortable ``yyyyMM`` text of a date (``MM`` is the month; ``mm`` would be minutes)."""
    return F.date_format(d, "yyyyMM")


def month_index(d: Column | str) -> Column:
    """Months since year 0 (``year * 12 + month - 1``), so calendar months are consecutive ints."""
    return F.year(d) * 12 + F.month(d) - 1


def label_month_index(label: Column | str) -> Column:
    """:func:`month_index` of a ``yyyyMM`` label."""
    c = F.col(label) if isinstance(label, str) else label
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 5, 2).cast("int") - 1


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(end, start)
