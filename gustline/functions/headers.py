"""Column expressions for the headers array that the hub attaches to each Kafka message."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    conv,
    get,
    lit,
    nullif,
    octet_length,
    reverse,
    size,
    sort_array,
    substring,
    timestamp_millis,
    when,
)

from gustline.schemas import HEADERS_TYPE

# Header keys set by the hub.
ENQUEUED_TIME = "iothub-enqueuedtime"
CONNECTION_DEVICE_ID = "iothub-connection-device-id"
MESSAGE_SOURCE = "iothub-message-source"

# Header keys set by the devices.
WEATHER_ALERT = "weatherAlert"
EQUIPMENT_ALERT = "equipmentAlert"

# An AMQP timestamp is one type byte followed by eight bytes of big-endian epoch milliseconds.
_AMQP_TIMESTAMP_BYTES = 9
_MAX_TIMESTAMP_HEX = f"{253_402_300_799_999:016X}"


def _last_index(key: Column | str) -> Column:
    """Return the index of the last header with this key, or the array length if the key is missing.

    Uses array functions because, unlike `filter` with a lambda, they support code generation.
    """
    return (size("headers") - array_position(reverse(col("headers.key")), key)).cast(
        "int"
    )


def header_position(key: Column | str) -> Column:
    """Return the zero-based index of the last `headers` entry with exactly this key, or null if it is missing."""
    return nullif(_last_index(key), size("headers"))


def header_at(index: Column | int) -> Column:
    """Return the `headers` entry at an index as a key/value struct, or null if the index is out of bounds."""
    return get("headers", index)


def header_value(key: Column | str) -> Column:
    """Return the binary value of the last `headers` entry with exactly this key."""
    return header_at(_last_index(key))["value"]


def header_keys() -> Column:
    """Return the distinct header keys in code point order, or an empty array if `headers` is null."""
    keys = coalesce("headers.key", array().cast("array<string>"))
    return sort_array(array_except(keys, array(lit(None).cast("string"))))


def header_flag(key: str) -> Column:
    """Parse a header as a boolean; return null unless its value is exactly `true` or `false`."""
    text = header_value(key).cast("string")
    return when(text == "false", False).when(text == "true", True)


def decode_amqp_time(encoded: Column) -> Column:
    """Decode an AMQP timestamp; return null if it has the wrong length or is after the year 9999."""
    millis_hex = F.hex(substring(encoded, 2, 8))
    is_valid = (octet_length(encoded) == _AMQP_TIMESTAMP_BYTES) & (
        millis_hex <= _MAX_TIMESTAMP_HEX
    )
    return when(is_valid, timestamp_millis(conv(millis_hex, 16, 10).try_cast("bigint")))


def register_sql_functions(spark: SparkSession) -> None:
    """Register temporary SQL functions for header lookup and timestamp decoding.

    Spark inlines SQL functions into the calling query, so no Python worker is needed.

    - `header_value(headers, name)`: the binary value of the last header with that name
    - `decode_enqueued_at(bytes)`: the enqueued time as a timestamp with millisecond precision
    - `decode_enqueuedtime_sql(bytes)`: the enqueued time as a UTC string, truncated to seconds
    """
    millis_hex_sql = "hex(substring(encoded, 2, 8))"
    definitions = (
        f"""header_value(headers {HEADERS_TYPE}, name STRING) RETURNS BINARY
        RETURN get(headers, CAST(size(headers) - array_position(reverse(headers.key), name) AS INT)).value""",
        f"""decode_enqueued_at(encoded BINARY) RETURNS TIMESTAMP
        RETURN CASE WHEN octet_length(encoded) = {_AMQP_TIMESTAMP_BYTES} AND {millis_hex_sql} <= '{_MAX_TIMESTAMP_HEX}'
            THEN timestamp_millis(try_cast(conv({millis_hex_sql}, 16, 10) AS BIGINT)) END""",
        """decode_enqueuedtime_sql(encoded BINARY) RETURNS STRING
        RETURN CAST(
            timestampadd(SECOND, unix_seconds(decode_enqueued_at(encoded)), TIMESTAMP_NTZ '1970-01-01 00:00:00')
            AS STRING)""",
    )
    for definition in definitions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
