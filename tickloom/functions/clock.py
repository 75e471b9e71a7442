"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    dayofweek,
    lit,
    overlay,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Patterns for an ISO-8601 local datetime and its optional zone offset.
_LOCAL_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Beyond this many milliseconds from the epoch, a timestamp overflows.
_MAX_EPOCH_MILLIS = 9 * 10**15


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    with_seconds = when(substring(text, 17, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), 17, 0)
    )
    with_offset = when(
        with_seconds.rlike(rf"{_LOCAL_TIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z"),
        with_seconds,
    ).when(
        with_seconds.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), concat(with_seconds, lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null for out-of-range values."""
    return timestamp_millis(
        when(millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), millis)
    )


def _floor_micros(instant: Column | str, period: timedelta) -> Column:
    if period <= timedelta(0):
        raise ValueError(f"a period must have a positive length, not {period}")
    epoch_micros = unix_micros(instant)
    return epoch_micros - pmod(epoch_micros, lit(to_micros(period)))


def floor_time(instant: Column | str, period: timedelta) -> Column:
    """Round ``instant`` down to the start of its epoch-aligned ``period``."""
    return timestamp_micros(_floor_micros(instant, period))


def period_index(instant: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods from the epoch to ``instant``."""
    return call_function("div", _floor_micros(instant, period), lit(to_micros(period)))


def add_interval(
    instant: Column | str, interval: timedelta, count: Column | int = 1
) -> Column:
    """Add ``count`` intervals of elapsed time to ``instant``."""
    return timestamp_micros(
        unix_micros(instant) + lit(to_micros(interval)).cast("bigint") * count
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def periods_between(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """Return the number of whole periods from ``start`` to ``end``."""
    return call_function("div", micros_between(start, end), lit(to_micros(period)))


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    return pmod(period_index(instant, HOUR), lit(24))


def utc_minute(instant: Column | str) -> Column:
    return pmod(period_index(instant, MINUTE), lit(60))


def utc_weekday(instant: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(utc_date(instant)).cast("bigint")


def format_utc_timestamp(instant: Column | str) -> Column:
    """Format in UTC, e.g. ``2026-02-12 17:00:00``, with fractional seconds only if nonzero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch).cast("string")


def format_iso_timestamp(instant: Column | str) -> Column:
    """Format as ISO-8601 with microsecond precision, e.g. ``2026-02-12T17:00:00.25+00:00``."""
    return concat(
        replace(format_utc_timestamp(instant), lit(" "), lit("T")), lit("+00:00")
    )
