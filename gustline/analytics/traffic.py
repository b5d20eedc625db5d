"""Hub traffic reports: offset gaps, partition throughput, device activity and gateway topology."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    octet_length,
    sequence,
    when,
    xxhash64,
)

from gustline.functions.columns import all_not_null
from gustline.functions.numbers import floor_div
from gustline.functions.sketches import merge_bucket
from gustline.functions.times import HOUR, period_start, utc_date
from gustline.operators.components import find_component_roots
from gustline.operators.decode import normalize_envelope, with_reading
from gustline.operators.joins import prepare_for_skew_join
from gustline.operators.sequences import SLICE, with_previous
from gustline.storage.scratch import materialize

OFFSETS_PER_SLICE = 2**16

# 2^16 registers give distinct counts a standard error of 0.4 percent.
HLL_LG_CONFIG_K = 16


def offset_gaps(
    messages: DataFrame, offsets_per_slice: int = OFFSETS_PER_SLICE
) -> DataFrame:
    """Find gaps between consecutive offsets in each partition, with the arrival times before and after each gap."""
    log = normalize_envelope(messages).select("partition_id", "msg_offset", "logged_at")
    lagged = with_previous(
        log.withColumn(SLICE, floor_div("msg_offset", offsets_per_slice)),
        {"offset_before": "msg_offset", "time_before": "logged_at"},
        keys=["partition_id"],
        order=["msg_offset"],
    )
    n_missing = col("msg_offset") - col("offset_before") - 1
    return lagged.filter(n_missing > 0).select(
        "partition_id",
        (col("offset_before") + 1).alias("first_missing"),
        (col("msg_offset") - 1).alias("last_missing"),
        n_missing.alias("n_missing"),
        "time_before",
        col("logged_at").alias("time_after"),
    )


def hourly_throughput(messages: DataFrame) -> DataFrame:
    """Compute message count, bytes, peak messages per second and share of messages per partition and hour."""
    n_bytes = coalesce(octet_length("payload"), lit(0)).cast("bigint")
    per_second = (
        normalize_envelope(messages)
        .groupBy("partition_id", period_start("logged_at", 1).alias("second"))
        .agg(
            count("*").alias("n"),
            F.sum(n_bytes).alias("total_bytes"),
            F.max(n_bytes).alias("max_bytes"),
        )
    )
    per_hour = per_second.groupBy(
        "partition_id", period_start("second", HOUR).alias("hour_start")
    ).agg(
        F.sum("n").alias("n"),
        F.sum("total_bytes").alias("total_bytes"),
        F.max("max_bytes").alias("max_bytes"),
        F.max("n").alias("peak_per_second"),
    )
    return per_hour.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("hour_start"))
    )


def active_devices(messages: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct devices and reports per arrival date, and distinct devices over a trailing window.

    Messages are scanned once; the trailing count comes from a union of the daily HyperLogLog sketches.
    """
    readings = with_reading(messages, ["timestamp", "deviceId"]).filter(
        all_not_null("timestamp", "deviceId")
    )
    # Hash device IDs first because the sketch ignores the empty string, which is a valid device ID.
    partial_sketches = readings.groupBy(
        utc_date("logged_at").alias("day"), merge_bucket()
    ).agg(
        count("*").alias("n"),
        hll_sketch_agg(xxhash64("deviceId"), HLL_LG_CONFIG_K).alias("devices"),
        hll_sketch_agg(xxhash64("deviceId", "timestamp"), HLL_LG_CONFIG_K).alias(
            "reports"
        ),
    )
    exploded = partial_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(trailing_days - 1)))
    )

    def same_day(name: str) -> Column:
        return when(col("age") == 0, col(name))

    cols = {
        "devices": same_day("devices"),
        "reports": same_day("reports"),
        f"devices_{trailing_days}d": col("devices"),
    }
    estimates = (
        hll_sketch_estimate(hll_union_agg(sketch)).alias(name)
        for name, sketch in cols.items()
    )
    return (
        exploded.groupBy(date_add("day", "age").alias("date"))
        .agg(F.sum(same_day("n")).alias("n"), *estimates)
        .filter(all_not_null("n"))
    )


def high_volume_devices(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find devices that send more than `min_share` of all messages with a device ID.

    Partial aggregation already reduces each task's output to one row per device, so the counts can be exact.
    """
    readings = with_reading(messages, ["deviceId"]).filter(all_not_null("deviceId"))
    counts = readings.groupBy("deviceId").agg(count("*").alias("n_estimate"))
    with_total = counts.withColumn("total", counts.select(F.sum("n_estimate")).scalar())
    return with_total.filter(col("n_estimate") > min_share * col("total"))


def gateway_groups(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Find connected components of gateways, where two are connected if a registered device sent through both."""
    pairs = (
        with_reading(messages, ["deviceId"])
        .select("sender", "deviceId")
        .filter(all_not_null("sender", "deviceId"))
    )
    links = materialize(
        pairs.distinct().join(devices, "deviceId", "left_semi"), "links"
    )

    # Link each device's gateways to the one with the lowest ID (the anchor) to avoid generating all pairwise edges.
    anchors = prepare_for_skew_join(
        links.groupBy("deviceId").agg(F.min("sender").alias("anchor"))
    )
    edges = materialize(
        links.join(anchors, "deviceId").groupBy("sender", "anchor").count(), "ties"
    )
    roots = find_component_roots(edges, "sender", "anchor").withColumnRenamed(
        "node", "sender"
    )

    # Count each device only at its anchor to avoid double counting within a group.
    device_count = when(col("sender") == col("anchor"), col("count")).otherwise(0)
    members = (
        edges.groupBy("sender")
        .agg(F.sum(device_count).alias("anchored"))
        .join(roots, "sender", "left")
        .select("sender", coalesce("root", "sender").alias("group_id"), "anchored")
    )
    sizes = members.groupBy("group_id").agg(
        count("*").alias("n_senders"), F.sum("anchored").alias("n_devices")
    )
    return members.join(prepare_for_skew_join(sizes), "group_id").select(
        "sender", "group_id", "n_senders", "n_devices"
    )
