"""Arithmetic on timezone-naive timestamps.

The tables store timestamps without a time zone. `timestamp_diff` and `date_trunc` would interpret
them in the session time zone and shift values that fall in a daylight-saving gap, so these
functions use only intervals and dates.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_dt_interval, rint, trunc

from marketlens.functions.columns import ColumnLike, as_column


def hours(count: int) -> Column:
    """Return an interval of `count` hours."""
    return make_dt_interval(hours=lit(count))


def days(count: int) -> Column:
    """Return an interval of `count` 24-hour days."""
    return make_dt_interval(days=lit(count))


def elapsed_hours(start: ColumnLike, end: ColumnLike) -> Column:
    """Return fractional hours from `start` to `end`; negative if `end` is earlier."""
    return _elapsed_microseconds(start, end) / 3600e6


def elapsed_days(start: ColumnLike, end: ColumnLike) -> Column:
    """Return fractional days from `start` to `end`; negative if `end` is earlier."""
    return _elapsed_microseconds(start, end) / 86400e6


def to_day(timestamp: ColumnLike) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def to_week_start(timestamp: ColumnLike) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return trunc(to_day(timestamp), "week")


def to_month_start(timestamp: ColumnLike) -> Column:
    """Return the date of the first day of a timestamp's month."""
    return trunc(to_day(timestamp), "month")


def _elapsed_microseconds(start: ColumnLike, end: ColumnLike) -> Column:
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return rint(seconds.cast("double") * 1e6)
