"""Queries that decode archived messages and report on their contents."""

from pyspark.sql import DataFrame, SparkSession

from gustline.analytics import alerts, messages
from gustline.operators import decode, reshape, route
from gustline.schemas import (
    MESSAGE_KEY,
    READING_FIELDS,
    TURBINE_SIGNALS,
    WEATHER_SIGNALS,
)
from gustline.sources.inputs import Inputs, read_table


def parse_telemetry(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse each Kafka message with the wide schema and add the reading's UTC date."""
    readings_df = decode.with_reading(read_table(spark, inputs, "kafka_messages"))
    return readings_df.select(*MESSAGE_KEY, *READING_FIELDS, "date")


def split_turbine(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the bronze turbine rows from the Kafka archive in batch mode."""
    fields = ("timestamp", "deviceId", "temperature", *TURBINE_SIGNALS)
    return route.turbine_rows(
        decode.with_reading(read_table(spark, inputs, "kafka_messages"), fields)
    )


def split_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the bronze weather rows from the Kafka archive in batch mode."""
    fields = ("timestamp", "deviceId", *WEATHER_SIGNALS)
    return route.weather_rows(
        decode.with_reading(read_table(spark, inputs, "kafka_messages"), fields)
    )


def key_value(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Unpivot the Kafka archive into key-value rows, one per signal."""
    return reshape.to_key_value(
        decode.with_reading(read_table(spark, inputs, "kafka_messages"))
    )


def explode_batch(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Explode the archived batches into one row per device message, with all of its signals."""
    exploded_df = decode.explode_batches(read_table(spark, inputs, "batched_messages"))
    return exploded_df.select(*MESSAGE_KEY, "position", *READING_FIELDS)


def header_lookup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Look up each message's enqueued-time header by key and by its usual position."""
    return messages.header_positions(read_table(spark, inputs, "kafka_messages"))


def header_inventory(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the observed message headers and their positions."""
    return messages.observed_headers(read_table(spark, inputs, "kafka_messages"))


def enqueued_time_sql(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Decode each message's enqueued time in SQL."""
    return messages.enqueued_times(read_table(spark, inputs, "kafka_messages"))


def message_properties(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract each message's alert flags and hub properties into columns."""
    return decode.extract_message_properties(
        read_table(spark, inputs, "kafka_messages")
    )


def payload_schema_discovery(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the observed payload fields and JSON types for each device type."""
    return messages.observed_fields(read_table(spark, inputs, "kafka_messages"))


def rescued_signals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the undeclared and type-mismatched values dropped from the bronze tables, as key-value rows."""
    return messages.dropped_fields(read_table(spark, inputs, "kafka_messages"))


def split_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report where the three message classification methods disagree."""
    return messages.classification_agreement(
        read_table(spark, inputs, "kafka_messages")
    )


def ingest_quality_daily(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count invalid, late and duplicate event-hub messages per gateway and day."""
    return messages.daily_quality(read_table(spark, inputs, "hub_events"))


def batch_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile the size, contents and wait time of each batched message."""
    return messages.batch_profiles(read_table(spark, inputs, "batched_messages"))


def alert_flag_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Audit each device's weather alert flag against its reported temperature."""
    return alerts.audit_weather_flags(read_table(spark, inputs, "kafka_messages"))


def equipment_alert_rates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize equipment alerts per turbine and day."""
    return alerts.daily_equipment_alerts(read_table(spark, inputs, "kafka_messages"))
