"""Date and time arithmetic on local timestamps (``TIMESTAMP_NTZ``).

Meters and dispatch record wall-clock time without a time zone. These functions are independent of
the session time zone, so a daylight-saving gap never shifts a pickup timestamp.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    last_day,
    lit,
    make_dt_interval,
    month,
    rpad,
    sequence,
    split_part,
    substring_index,
    trunc,
    year,
)

from meterhouse.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"a date range must end after it starts: {self.start} to {self.end}"
            )

    def holds_time(self, time: ColumnOrName) -> Column:
        """Check whether a timestamp is in the range. The column is not cast, to allow predicate pushdown."""
        time = as_column(time)
        return (time >= timestamp_ntz_literal(self.start)) & (
            time < timestamp_ntz_literal(self.end)
        )

    def holds_date(self, day: ColumnOrName) -> Column:
        """Check whether a date is in the range."""
        day = as_column(day)
        return (day >= date_literal(self.start)) & (day < date_literal(self.end))

    def days(self) -> Column:
        """Return all dates in the range as an array column."""
        return sequence(
            date_literal(self.start), date_literal(self.end - timedelta(days=1))
        )


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def date_literal(value: date) -> Column:
    """Build a ``DATE`` literal."""
    return expr(f"DATE '{value.isoformat()}'")


def interval_literal(length: timedelta) -> Column:
    """Build an ``INTERVAL`` literal for timestamp arithmetic."""
    return expr(f"INTERVAL '{length.total_seconds():f}' SECOND")


def to_epoch_seconds(time: str) -> Column:
    """Convert the named timestamp column to Unix epoch seconds, rounding down.

    ``unix_timestamp`` rounds pre-1970 timestamps up, so those are first shifted past the epoch.
    """
    pre_epoch_sql = f"unix_timestamp({time} + INTERVAL 1000000 DAYS) - 86400000000"
    return expr(
        f"if({time} >= TIMESTAMP_NTZ '1970-01-01', unix_timestamp({time}), {pre_epoch_sql})"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start``, each truncated to whole seconds so that adjacent intervals sum exactly."""
    return to_epoch_seconds(end) - to_epoch_seconds(start)


def day_of(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def month_start(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(time), "month")


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(day_of(time), "week")


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(time).cast("timestamp_ntz") + make_dt_interval(lit(0), hour(time))


def day_of_week(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def days_in_month(day: ColumnOrName) -> Column:
    """Return the number of days in the date's month."""
    return dayofmonth(last_day(day)).cast("long")


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def second_text(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``. Avoids ``date_format``, which uses the session time zone."""
    return substring_index(as_column(time).cast("string"), ".", 1)


def format_timestamp_micros(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    fraction = split_part(as_column(time).cast("string"), lit("."), lit(2))
    return concat(second_text(time), lit("."), rpad(fraction, 6, "0"))
