"""Queries on the timing and volume of the hub's Kafka log."""

from pyspark.sql import DataFrame, SparkSession

from gustline.analytics import latency, traffic, turbines
from gustline.operators.decode import with_reading
from gustline.operators.route import is_turbine_row
from gustline.sources.inputs import Inputs, read_table


def device_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Decode the Kafka messages and count turbine rows per device in a single batch query."""
    readings_df = with_reading(
        read_table(spark, inputs, "kafka_messages"), ["deviceId", "temperature"]
    )
    return turbines.device_counts(readings_df.filter(is_turbine_row()))


def message_latency(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each message's device-to-hub and hub-to-log latency."""
    return latency.latency_by_message(read_table(spark, inputs, "kafka_messages"))


def latency_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize latency by device."""
    return latency.latency_by_device(read_table(spark, inputs, "kafka_messages"))


def approx_latency_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate median and tail latency per day."""
    return latency.daily_latency_quantiles(read_table(spark, inputs, "kafka_messages"))


def sender_clock_offsets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each gateway's clock offset."""
    return latency.clock_offsets(read_table(spark, inputs, "kafka_messages"))


def out_of_order_readings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find readings that arrived after a newer reading from the same device."""
    return latency.out_of_order(read_table(spark, inputs, "kafka_messages"))


def offset_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find gaps in the Kafka offsets."""
    return traffic.offset_gaps(read_table(spark, inputs, "kafka_messages"))


def partition_throughput(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute hourly throughput per Kafka partition."""
    return traffic.hourly_throughput(read_table(spark, inputs, "kafka_messages"))


def approx_active_devices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the number of active devices per day and per trailing week."""
    return traffic.active_devices(read_table(spark, inputs, "kafka_messages"))


def approx_chatty_devices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find devices that send more than one percent of all messages."""
    return traffic.high_volume_devices(read_table(spark, inputs, "kafka_messages"))


def device_link_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find groups of gateways that fail over to each other."""
    return traffic.gateway_groups(
        read_table(spark, inputs, "kafka_messages"),
        read_table(spark, inputs, "devices"),
    )
