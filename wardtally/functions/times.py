"""Calendar and elapsed-time expressions.

Visit times are stored as `timestamp_ntz` values in UTC. These expressions never convert to a timezone-aware
timestamp, so a day is always 24 hours and results do not depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)
MICROS_PER_DAY = 86_400_000_000


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a `timestamp_ntz` literal. `F.lit` alone would use the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_or_today(day: date | None) -> Column:
    """Return `day` as a date column, defaulting to the current UTC date."""
    if day is None:
        return day_of(F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()))
    return day_of(timestamp_ntz_literal(day))


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def year_of(timestamp: Column | str) -> Column:
    """Return the calendar year of a timestamp."""
    return F.year(day_of(timestamp)).cast("long")


def month_index(timestamp: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return year_of(timestamp) * 12 + F.month(day_of(timestamp)) - 1


def days_interval(days: int) -> Column:
    """Return an interval of `days` * 24 hours. Unlike `date_add`, adding it preserves the time of day."""
    return F.make_dt_interval(F.lit(days))


def elapsed(start: Column | str, stop: Column | str, unit: str) -> Column:
    """Return `stop - start` in whole units ("day", "hour", "second", "microsecond"), truncated toward zero."""
    return F.call_function(
        "div", _to_column(stop) - _to_column(start), F.expr(f"INTERVAL 1 {unit}")
    )


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return elapsed(timestamp_ntz_literal(EPOCH), timestamp, "microsecond")
