"""UTC date and timestamp arithmetic.

Spark's `to_date`, `date_trunc` and `date_format` use the session time zone. These functions work on
epoch offsets instead, so that a table's partitions never depend on the writer's time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from gustline.functions.columns import as_column
from gustline.functions.numbers import floor_div

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_ISO_TIME_WITH_ZONE = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_DEVICE_TIME = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d\z"
_MINUTE_PRECISION_PATTERN = r"\A.{16}(?!:)"


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of `period_seconds` between the epoch and the timestamp."""
    return floor_div(unix_seconds(timestamp), period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period of `period_seconds`."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def plus_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add seconds to a timestamp, independent of daylight saving time."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds elapsed from `start` to `end`, after truncating each to millisecond precision."""
    return unix_millis(end) - unix_millis(start)


def utc_text(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, truncating fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def parse_device_time(text: Column | str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as UTC, or ISO 8601 with a zone offset; return null for anything else.

    A plain cast would also accept the year 0, a bare year, or a time of day to which it adds today's date.
    """
    text = as_column(text)
    text_with_zone = (
        when(text < "0001", None)
        .when(text.rlike(_DEVICE_TIME), concat(text, lit("Z")))
        .when(
            text.rlike(_ISO_TIME_WITH_ZONE),
            regexp_replace(text, _MINUTE_PRECISION_PATTERN, "$0:00"),
        )
    )
    return text_with_zone.try_cast("timestamp")
