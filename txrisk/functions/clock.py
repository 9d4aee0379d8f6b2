"""Timestamp arithmetic in UTC, independent of the session time zone. Durations are integer microseconds."""

from time import time_ns

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    hour,
    length,
    lit,
    lpad,
    pmod,
    replace,
    sequence,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    transform,
    translate,
    unix_micros,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Interval of the batch job and of all reports on the same schedule.
REPORT_PERIOD = 6 * HOUR

_ZONE = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ISO_8601 = (
    rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?(?:{_ZONE})?)?)?\z"
)


def now_micros() -> int:
    return time_ns() // 1000


def timestamp_lit(micros: int) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return timestamp_micros(lit(micros))


def add_micros(timestamp: Column | str, duration: Column | int) -> Column:
    """Add `duration` microseconds to `timestamp`."""
    return timestamp_micros(unix_micros(timestamp) + duration)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def window_start(timestamp: Column | str, duration: int) -> Column:
    """Return the start of the half-open tumbling window containing `timestamp`. Unlike `F.window`, keeps nulls."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(duration)))


def window_starts(first: Column | str, last: Column | str, duration: int) -> Column:
    """Return an array of tumbling window starts, from the window containing `first` to the one containing `last`."""
    bounds = [
        unix_micros(window_start(timestamp, duration)) for timestamp in (first, last)
    ]
    return transform(
        sequence(*bounds, lit(duration)), lambda micros: timestamp_micros(micros)
    )


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert `timestamp` to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def utc_date(timestamp: Column | str) -> Column:
    return to_utc_ntz(timestamp).cast("date")


def utc_hour(timestamp: Column | str) -> Column:
    return hour(to_utc_ntz(timestamp))


def format_utc(timestamp: Column | str, separator: str = "T") -> Column:
    """Format `timestamp` in UTC as `YYYY-MM-DD<separator>HH:MM:SS`."""
    return translate(
        substring_index(to_utc_ntz(timestamp).cast("string"), ".", 1), " ", separator
    )


def format_fractional_seconds(timestamp: Column | str) -> Column:
    """Format the fractional seconds as a decimal point followed by six digits."""
    digits = pmod(unix_micros(timestamp), lit(SECOND)).cast("string")
    return concat(lit("."), lpad(digits, 6, "0"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime, assuming UTC if it has no offset. Return null for invalid input.

    The regex rejects formats that a plain cast would parse leniently, such as a time without a date.
    """
    offset = substring(text, -len("+HH:MM"), len("+HH:MM"))
    has_offset = offset.substr(1, 1).isin("+", "-") & text.contains(":")
    suffix = (
        when(text.endswith("Z") | has_offset, "")
        .when(length(text) == len("YYYY-MM-DD"), "T00:00:00Z")
        .when(length(text) == len("YYYY-MM-DDTHH:MM"), ":00Z")
        .otherwise("Z")
    )
    # The cast rejects offsets beyond 18 hours, so parse those values as UTC and subtract the offset.
    large_offset_fallback = replace(text, offset, lit("Z")).try_cast(
        "timestamp"
    ) - offset.try_cast("interval hour to minute")
    parsed = coalesce(
        concat(text, suffix).try_cast("timestamp"),
        when(has_offset, large_offset_fallback),
    )
    return when(text.rlike(_ISO_8601), parsed)
