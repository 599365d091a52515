"""Helpers for timezone-naive (wall-clock) timestamps.

Meters record local time, so nothing here may depend on the session time zone. Spark's ``date_trunc`` and
``timestampdiff`` do, and would shift timestamps that fall in a daylight saving gap. Arithmetic therefore uses
wall-clock microseconds since 1970-01-01 00:00.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, typeof, weekday, when

from fareline.schema import DROPOFF_TEXT_COLUMN, PICKUP_TEXT_COLUMN

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The only accepted timestamp format. The subsequent cast rejects invalid calendar dates.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-[01]\d-[0-3]\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_clock(value: Column) -> Column:
    """Parse ``value`` as a ``timestamp_ntz``, or return null if it is invalid.

    Strings must match ``yyyy-MM-dd HH:mm:ss``, optionally with a ``T`` separator and up to six fractional digits.
    Timestamp columns pass through, so reports also run on tables with an inferred schema.
    """
    is_parseable = (typeof(value) != "string") | value.cast("string").rlike(
        _TIMESTAMP_PATTERN
    )
    return when(is_parseable, value.try_cast("timestamp_ntz"))


def pickup_time() -> Column:
    return wall_clock(col(PICKUP_TEXT_COLUMN))


def pickup_day() -> Column:
    return pickup_time().cast("date")


def dropoff_time() -> Column:
    return wall_clock(col(DROPOFF_TEXT_COLUMN))


def to_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the epoch."""
    return ((timestamp - expr(_EPOCH)).cast("decimal(18,6)") * MICROS_PER_SECOND).cast(
        "long"
    )


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a ``timestamp_ntz``. The inverse of :func:`to_micros`."""
    return expr(_EPOCH) + micros * expr("INTERVAL 1 MICROSECOND")


def hour_of(timestamp: Column) -> Column:
    return hour(timestamp).cast("long")


def is_weekend(day: Column) -> Column:
    return weekday(day) >= 5


def day_type(day: Column) -> Column:
    return when(is_weekend(day), "weekend").otherwise("weekday")
