"""Queries that run a streaming job over all available data in a table and return its result.

Archive files are unordered, so the one job that finalizes windows reads them all in a single micro-batch. The other
jobs process them in bounded micro-batches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gustline.sources.inputs import Inputs, stream_in_batches, stream_table
from gustline.storage import specs
from gustline.storage.lake import Lake
from gustline.streaming import alerts, counts, sessions, signals, statistics


def _run_to_completion(
    start: Callable[[DataFrame, Lake], StreamingQuery], stream_df: DataFrame
) -> Lake:
    """Run the streaming job on all available input in a temporary lake and return the lake."""
    lake = Lake.temporary(stream_df.sparkSession, "stream")
    start(stream_df, lake).awaitTermination()
    return lake


def stream_key_value(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Unpivot the Kafka stream into key-value rows."""
    stream_df = stream_in_batches(spark, inputs, "kafka_messages")
    return (
        _run_to_completion(signals.start_key_value, stream_df)
        .read(specs.SIGNAL_ROWS)
        .drop("date")
    )


def stream_dedupe_resends(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deduplicate resent readings in the event-hub stream."""
    stream_df = stream_in_batches(spark, inputs, "hub_events")
    return (
        _run_to_completion(signals.start_unique_readings, stream_df)
        .read(specs.UNIQUE_READINGS)
        .drop("digest", "date")
    )


def stream_latest_signals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the latest value per device and signal."""
    stream_df = stream_in_batches(spark, inputs, "signal_history")
    return _run_to_completion(signals.start_latest_signals, stream_df).read(
        specs.LATEST_SIGNALS
    )


def stream_device_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the running count of turbine rows, sorted by device."""
    stream_df = stream_in_batches(spark, inputs, "turbine_history")
    return counts.running_counts(
        _run_to_completion(counts.start_device_counts, stream_df)
    )


def stream_windowed_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count turbine rows per device and ten-second window, including open windows, sorted by window."""
    stream_df = stream_in_batches(spark, inputs, "turbine_history")
    return counts.running_window_counts(
        _run_to_completion(counts.start_window_counts, stream_df)
    )


def stream_windowed_counts_final(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count turbine rows per device and ten-second window, for windows closed by the watermark."""
    stream_df = stream_table(spark, inputs, "turbine_history")
    return (
        _run_to_completion(counts.start_closed_window_counts, stream_df)
        .read(specs.CLOSED_WINDOW_COUNTS)
        .drop("date")
    )


def stream_turbine_hourly(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the incrementally updated table of hourly turbine statistics."""
    stream_df = stream_in_batches(spark, inputs, "turbine_history")
    hourly_df = _run_to_completion(statistics.start_turbine_hourly, stream_df).read(
        specs.TURBINE_HOURLY
    )
    return hourly_df.drop("sum_rpm", "n_angle", "sum_angle", "hour")


def stream_sliding_wind(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each station's mean wind speed and gust over ten-minute windows that slide every minute."""
    stream_df = stream_in_batches(spark, inputs, "weather_history")
    return statistics.sliding_wind(
        _run_to_completion(statistics.start_sliding_wind, stream_df)
    )


def stream_latency_monitor(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute per-minute message throughput and latency for the Kafka log."""
    stream_df = stream_in_batches(spark, inputs, "kafka_messages")
    return (
        _run_to_completion(statistics.start_latency_monitor, stream_df)
        .read(specs.LATENCY_BY_MINUTE)
        .drop("date")
    )


def stream_device_sessions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group each device's messages into activity sessions."""
    stream_df = stream_in_batches(spark, inputs, "hub_events")
    return sessions.device_sessions(
        _run_to_completion(sessions.start_sessions, stream_df)
    )


def stream_alert_transitions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the messages that raised or cleared an alert."""
    stream_df = stream_in_batches(spark, inputs, "kafka_messages")
    return (
        _run_to_completion(alerts.start_alert_transitions, stream_df)
        .read(specs.ALERT_TRANSITIONS)
        .drop("date")
    )


def stream_alert_confirmation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check each equipment alert against weather readings from the same gateway."""
    stream_df = stream_in_batches(spark, inputs, "kafka_messages")
    return alerts.alert_confirmations(
        _run_to_completion(alerts.start_alert_confirmation, stream_df)
    )
