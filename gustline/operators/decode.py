"""Decode envelopes into text and typed readings, without shuffling messages or failing on malformed ones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    map_entries,
    posexplode,
    unix_micros,
)

from gustline.functions import headers
from gustline.functions.payloads import json_elements, json_fields, payload_text
from gustline.functions.times import (
    millis_between,
    parse_device_time,
    utc_date,
    utc_text,
)
from gustline.operators.sequences import with_balanced_slices
from gustline.schemas import HEADERS_TYPE, MESSAGE_KEY, READING_FIELDS, READING_TYPES

# The order in which the hub received messages, using the column names from `normalize_envelope`.
LOG_ORDER = ("logged_at", *MESSAGE_KEY)


def normalize_envelope(messages: DataFrame) -> DataFrame:
    """Rename either endpoint's body to `payload` and arrival time to `logged_at`, freeing `timestamp` for readings."""
    if "payload" in messages.columns:
        return messages
    if "body" in messages.columns:
        return messages.withColumnsRenamed(
            {"body": "payload", "enqueued_at": "logged_at"}
        )
    return messages.withColumnsRenamed({"value": "payload", "timestamp": "logged_at"})


def with_headers(messages: DataFrame) -> DataFrame:
    """Add a `headers` column if it is missing, derived from the event's `properties` or null if there are none."""
    if "headers" in messages.columns:
        return messages
    entries = (
        map_entries("properties") if "properties" in messages.columns else lit(None)
    )
    return messages.withColumn("headers", entries.cast(HEADERS_TYPE)).drop("properties")


def with_log_slices(messages: DataFrame) -> DataFrame:
    """Assign stored messages to slices, so that the `sequences` operators can process them in `LOG_ORDER`."""
    return with_balanced_slices(
        normalize_envelope(messages), array(unix_micros("logged_at"), *MESSAGE_KEY)
    )


def expand_once(df: DataFrame, struct: Column) -> DataFrame:
    """Add an expensive struct's fields as columns, evaluating it exactly once per row.

    The optimizer inlines a plain projection into every filter that references it, which would reparse the payload
    for each condition. A generator acts as an optimization barrier.
    """
    return df.select("*", inline(array(struct)))


def _with_parsed_timestamp(readings: DataFrame) -> DataFrame:
    if "timestamp" not in readings.columns:
        return readings
    renamed = readings.withColumnRenamed("timestamp", "_time_text")
    parsed = expand_once(
        renamed, F.struct(parse_device_time("_time_text").alias("timestamp"))
    )
    return parsed.drop("_time_text").withColumn("date", utc_date("timestamp"))


def with_reading(
    messages: DataFrame,
    fields: Sequence[str] = READING_FIELDS,
    types: Mapping[str, str] = READING_TYPES,
) -> DataFrame:
    """Parse the payload's fields into columns and, if `timestamp` is among them, add its UTC `date`.

    Field names must match exactly. A missing or mistyped field is null without affecting the others; anything but
    a complete JSON object makes all fields null. Request only the fields you need, as the parser skips the rest.
    Extract what you need from `headers` first, to avoid copying the array.
    """
    return _with_parsed_timestamp(
        expand_once(normalize_envelope(messages), json_fields("payload", fields, types))
    )


def explode_batches(
    messages: DataFrame, fields: Sequence[str] = READING_FIELDS
) -> DataFrame:
    """Explode batched messages into one row per element, with its `position` and the columns of `with_reading`.

    A single message is treated as a batch of one, and a malformed batch produces no rows.
    """
    elements = posexplode(json_elements("payload", fields)).alias(
        "position", "_element"
    )
    exploded = normalize_envelope(messages).select("*", elements)
    return _with_parsed_timestamp(
        exploded.select("*", "_element.*").drop("payload", "_element")
    )


def with_enqueued_time(messages: DataFrame) -> DataFrame:
    """Add `enqueued_at`, the time the hub received each Kafka message."""
    with_header = messages.withColumn(
        "_encoded", headers.header_value(headers.ENQUEUED_TIME)
    )
    decoded = F.struct(headers.decode_amqp_time(col("_encoded")).alias("enqueued_at"))
    return expand_once(with_header, decoded).drop("_encoded")


def with_latency(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add `enqueued_at`, the device-to-hub and hub-to-log latencies, and `fields` to Kafka messages."""
    return with_reading(
        with_enqueued_time(messages), ("timestamp", *fields)
    ).withColumns(
        {
            "device_latency_ms": millis_between("timestamp", "enqueued_at"),
            "ingest_latency_ms": millis_between("enqueued_at", "logged_at"),
        }
    )


def decode_bodies(events: DataFrame) -> DataFrame:
    """Decode the `body` of Event Hubs messages as text."""
    return events.withColumn("body", payload_text("body"))


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Decode the `value` of Kafka messages as text and add the hub's enqueued time as a UTC string."""
    return with_enqueued_time(messages).select(
        *MESSAGE_KEY,
        payload_text("value").alias("value"),
        "timestamp",
        "headers",
        utc_text("enqueued_at").alias("enqueuedtime"),
    )


def extract_message_properties(messages: DataFrame) -> DataFrame:
    """Extract the device alert flags, the hub's text properties and the header keys into columns."""
    return messages.select(
        *MESSAGE_KEY,
        headers.header_flag(headers.WEATHER_ALERT).alias(headers.WEATHER_ALERT),
        headers.header_flag(headers.EQUIPMENT_ALERT).alias(headers.EQUIPMENT_ALERT),
        payload_text(headers.header_value(headers.CONNECTION_DEVICE_ID)).alias(
            "connection_device_id"
        ),
        payload_text(headers.header_value(headers.MESSAGE_SOURCE)).alias(
            "message_source"
        ),
        headers.header_keys().alias("header_keys"),
    )
