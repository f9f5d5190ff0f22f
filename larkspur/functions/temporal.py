"""Date and TIMESTAMP_NTZ helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    get,
    hour,
    lit,
    timestamp_add,
    try_make_timestamp_ntz,
    weekday,
    when,
)

from larkspur.functions.arithmetic import as_column

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def to_micros(timestamp: Column | str) -> Column:
    """Convert a date or TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    seconds = (as_column(timestamp).cast("timestamp_ntz") - expr(_EPOCH)).cast(
        "decimal(18, 6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return timestamp_add("MICROSECOND", as_column(micros), expr(_EPOCH))


def from_epoch_text(text: Column | str) -> Column:
    """Parse epoch seconds (one to ten ASCII digits) as a UTC time; return null for any other input."""
    text = as_column(text)
    return from_micros(
        when(text.rlike(r"\A[0-9]{1,10}\z"), text.try_cast("bigint")) * 1_000_000
    )


def from_iso_text(text: Column | str) -> Column:
    """Parse an ISO 8601 string as wall-clock time, discarding any time zone; return null for any other input."""
    text = as_column(text)
    return when(
        text.rlike(r"\A\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("timestamp_ntz")
    )


def date_from_parts(
    year: Column | str, month: Column | str, day: Column | str
) -> Column:
    """Build a Gregorian date from year, month and day; return null if the date is invalid."""
    parts = [as_column(part).try_cast("int") for part in (year, month, day)]
    return try_make_timestamp_ntz(*parts, lit(0), lit(0), lit(0)).cast("date")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate to the hour without `date_trunc`, which depends on the session time zone and its DST transitions."""
    timestamp = as_column(timestamp).cast("timestamp_ntz")
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def is_leap_year(year: Column | str) -> Column:
    """Check whether the year is a Gregorian leap year."""
    year = as_column(year)
    return (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))


def weekday_name(date: Column | str) -> Column:
    """Return the lowercase English weekday name."""
    return get(lit(list(WEEKDAYS)), weekday(as_column(date)))


def is_weekend(date: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return weekday(as_column(date)) >= 5
