"""Date and time arithmetic that is independent of the session time zone.

Instants (``timestamp``) are truncated in UTC. Wall-clock times (``timestamp_ntz``) are never converted
through a time zone, because a daylight saving gap would shift them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    hour,
    lit,
    minute,
    pmod,
    rpad,
    second,
    substring,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_CLOCK_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def to_micros(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // timedelta(microseconds=1)


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``. The result is exact for every bigint."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_index(instant: Column, period: timedelta) -> Column:
    """Return the number of whole periods since the Unix epoch (1970-01-01 UTC)."""
    return floor_div(unix_micros(instant), to_micros(period))


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(index * to_micros(period))


def floor_instant(instant: Column, period: timedelta) -> Column:
    """Truncate ``instant`` to the start of its UTC minute, hour or other period."""
    return period_start(period_index(instant, period), period)


def shifted(instant: Column, span: timedelta) -> Column:
    """Add exactly ``span`` to an instant. Adding an interval would count days in the session time zone."""
    return timestamp_micros(unix_micros(instant) + to_micros(span))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of an instant."""
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes elapsed from ``start`` to ``end``, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), to_micros(MINUTE))


def wall_clock_date(wall_clock: Column) -> Column:
    """Return the date of a wall-clock time."""
    return wall_clock.cast("date")


def week_of(wall_clock: Column) -> Column:
    """Return the Monday on or before a wall-clock time or date."""
    return trunc(wall_clock_date(wall_clock), "week")


def month_of(wall_clock: Column) -> Column:
    """Truncate a wall-clock time or date to the first day of its month."""
    return trunc(wall_clock_date(wall_clock), "month")


def wall_clock_from_day_seconds(day: Column, seconds: Column) -> Column:
    """Build a wall-clock time from a date and the seconds since midnight."""
    return day.cast("timestamp_ntz") + seconds * expr("interval 1 second")


def hour_of(wall_clock: Column) -> Column:
    """Truncate a wall-clock time to the hour."""
    return wall_clock_from_day_seconds(
        wall_clock_date(wall_clock), hour(wall_clock) * SECONDS_PER_HOUR
    )


def date_to_epoch_seconds(day: Column) -> Column:
    """Return the wall-clock seconds from 1970-01-01 to the start of ``day``."""
    return unix_date(day).cast("long") * SECONDS_PER_DAY


def wall_clock_from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since 1970-01-01 00:00 to a wall-clock time."""
    return wall_clock_from_day_seconds(date_from_unix_date(lit(0)), seconds)


def wall_clock_period_index(wall_clock: Column, period: timedelta) -> Column:
    """Return the number of whole wall-clock periods since 1970-01-01. ``period`` must be whole seconds."""
    time_of_day = (
        hour(wall_clock) * SECONDS_PER_HOUR
        + minute(wall_clock) * 60
        + second(wall_clock)
    )
    return floor_div(
        date_to_epoch_seconds(wall_clock_date(wall_clock)) + time_of_day,
        int(period.total_seconds()),
    )


def is_clock_time(text: Column) -> Column:
    """Check whether ``text`` is exactly HH:MM or HH:MM:SS, from 00:00 to 23:59:59."""
    return text.rlike(_CLOCK_TIME_PATTERN)


def seconds_of_day(text: Column) -> Column:
    """Parse HH:MM or HH:MM:SS into seconds since midnight, returning null for any other input."""
    padded = rpad(text, 8, ":00")
    hours, minutes, seconds = (
        substring(padded, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return when(is_clock_time(text), hours * SECONDS_PER_HOUR + minutes * 60 + seconds)


def shift_seconds(start: Column, end: Column, overnight: bool = True) -> Column:
    """Return the duration of a work shift in seconds, or null if either clock time is invalid.

    An end before the start is treated as the next day if ``overnight``; otherwise the duration is negative.
    """
    duration = seconds_of_day(end) - seconds_of_day(start)
    return pmod(duration, lit(SECONDS_PER_DAY)) if overnight else duration
