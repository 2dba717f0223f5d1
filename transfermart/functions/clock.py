"""Date and time arithmetic on UTC ``timestamp_ntz`` columns.

``date_trunc``, ``unix_seconds`` and ``timestamp_seconds`` convert through the session time zone and
shift timestamps around DST transitions. These expressions are independent of the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, lit, make_dt_interval, second, unix_date

from transfermart.functions import as_column

EPOCH = datetime(1970, 1, 1)

# Timestamp resolution.
TICK = timedelta(microseconds=1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime | date) -> Column:
    """Create a ``timestamp_ntz`` literal, treating a date as midnight on that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_of(time: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def midnight(time: Column | str) -> Column:
    """Truncate a timestamp or date to the start of the day."""
    return day_of(time).cast("timestamp_ntz")


def hours(count: Column) -> Column:
    """Return an interval of `count` hours."""
    return make_dt_interval(lit(0), count)


def clock_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return midnight(time) + hours(hour(time))


def floor_to_minutes(time: Column | str, minutes: int) -> Column:
    """Round a timestamp down to a multiple of `minutes`, which must be a divisor of 60."""
    if minutes <= 0 or 60 % minutes:
        raise ValueError(f"a slot must divide an hour, got {minutes} minutes")
    minute = F.minute(time)
    return midnight(time) + make_dt_interval(
        lit(0), hour(time), minute - minute % minutes
    )


def whole_second(time: Column | str) -> Column:
    """Truncate a timestamp to the second."""
    since_midnight = make_dt_interval(lit(0), hour(time), F.minute(time), second(time))
    return midnight(time) + since_midnight


def hour_number(time: Column | str) -> Column:
    """Return whole hours since the Unix epoch, for window range frames and hour differences."""
    return unix_date(day_of(time)) * 24 + hour(time)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in seconds, after truncating both to the second."""
    return (whole_second(end) - whole_second(start)).cast("bigint")


def from_unix_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC ``timestamp_ntz``."""
    return timestamp_literal(EPOCH) + seconds.cast("interval second")
