"""Numeric helpers for sensor data, which can contain nulls, NaN, infinities and numeric strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_replace,
    when,
)

from gustline.functions.columns import as_column

JSON_NUMBER = r"\A *-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"
_PADDED_EXPONENT = r"(\.\d+?)0*E\+?(-?)0*"


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so the range check excludes it too."""
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return when(is_finite(value), as_column(value))


def clamp(value: Column | str, limit: float) -> Column:
    """Clamp a non-null value to the range `[-limit, limit]`."""
    return greatest(least(as_column(value), lit(limit)), lit(-limit))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide an integer. Unlike `/`, this stays exact beyond 2^53."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def band_start(value: Column | str, width: float) -> Column:
    """Round a non-negative double down to a multiple of `width`."""
    value = as_column(value)
    return value - value % width


def parse_number(text: Column | str) -> Column:
    """Parse a JSON number as a double, ignoring surrounding spaces; return null if it is invalid or non-finite."""
    text = as_column(text)
    return when(text.rlike(JSON_NUMBER), finite_or_null(text.try_cast("double")))


def normalize_double_text(text: Column | str) -> Column:
    """Remove the extra digits that Java before 19 emits when formatting some doubles in scientific notation."""
    text = as_column(text)
    number = text.try_cast("double")

    def format_if_lossless(precision: int) -> Column:
        rounded = format_string(f"%.{precision - 1}E", number)
        return when(
            rounded.try_cast("double") == number,
            regexp_replace(rounded, _PADDED_EXPONENT, "$1E$2"),
        )

    may_have_extra_digits = text.contains("E") & (length(text) > 17)
    return when(
        may_have_extra_digits,
        coalesce(format_if_lossless(15), format_if_lossless(16), text),
    ).otherwise(text)
