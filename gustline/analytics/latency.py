"""Reports on Kafka message latency, clock skew and out-of-order readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from gustline.functions.sketches import merge_bucket
from gustline.functions.times import HOUR, millis_between, plus_seconds, utc_date
from gustline.operators.decode import (
    LOG_ORDER,
    with_latency,
    with_log_slices,
    with_reading,
)
from gustline.operators.joins import join_summary
from gustline.operators.medians import lower_median
from gustline.operators.sequences import SLICE, with_greatest_before
from gustline.schemas import MESSAGE_KEY
from gustline.storage.scratch import materialize

# Maximum expected delay between a message's device timestamp and its arrival at the hub.
EXPECTED_LATENCY_MS = 1000

# A KLL sketch of this size has a normalized rank error below 0.04 percent at 99 percent confidence.
QUANTILE_SKETCH_SIZE = 8192


def _messages_with_latency(messages: DataFrame, *fields: str) -> DataFrame:
    """Return messages with a non-null device latency, with that column renamed to `ms`."""
    latencies = with_latency(messages, fields).withColumnRenamed(
        "device_latency_ms", "ms"
    )
    return latencies.filter(col("ms").isNotNull())


def latency_by_message(messages: DataFrame) -> DataFrame:
    """Return each message's device-to-hub and hub-to-log latency, without correcting for clock skew."""
    latencies = with_latency(messages, ["deviceId"])
    return latencies.select(
        *MESSAGE_KEY,
        "deviceId",
        "enqueued_at",
        "device_latency_ms",
        "ingest_latency_ms"
    )


def latency_by_device(messages: DataFrame) -> DataFrame:
    """Compute min, mean and max latency per device, and the fraction of messages within the expected latency."""
    return (
        _messages_with_latency(messages, "deviceId")
        .groupBy("deviceId")
        .agg(
            count("*").alias("n"),
            F.min("ms").alias("min_ms"),
            avg("ms").alias("avg_ms"),
            F.max("ms").alias("max_ms"),
            avg((F.abs("ms") <= EXPECTED_LATENCY_MS).cast("int")).alias("within_1s"),
        )
    )


def daily_latency_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate median and tail latency per arrival date with KLL sketches. Estimates are values observed that day."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = (
        kll_sketch_get_quantile_bigint("sketch", lit(q)).alias(name)
        for name, q in quantiles.items()
    )
    return (
        _messages_with_latency(messages)
        .groupBy(utc_date("logged_at").alias("date"), merge_bucket())
        .agg(kll_sketch_agg_bigint("ms", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("date")
        .agg(kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select("date", kll_sketch_get_n_bigint("sketch").alias("n"), *estimates)
    )


def clock_offsets(messages: DataFrame) -> DataFrame:
    """Estimate each gateway's clock offset as its exact median latency, along with the median absolute deviation.

    Medians are used because a few late deliveries or clock jumps could shift a mean by years.
    """
    gateway_messages = _messages_with_latency(messages).filter(
        col("sender").isNotNull()
    )
    latencies = materialize(gateway_messages.select("sender", "ms"), "latencies")
    with_offsets = join_summary(
        latencies, lower_median(latencies, ["sender"], "ms", "offset_ms"), ["sender"]
    )
    abs_deviation = F.abs(col("ms") - col("offset_ms")).alias("distance")
    deviations = materialize(
        with_offsets.select("sender", "offset_ms", abs_deviation), "distances"
    )
    median_deviations = lower_median(
        deviations, ["sender", "offset_ms"], "distance", "spread_ms"
    )
    return median_deviations.select(
        "sender",
        "n",
        "offset_ms",
        "spread_ms",
        (F.abs("offset_ms") <= EXPECTED_LATENCY_MS).alias("in_sync"),
    )


def out_of_order(messages: DataFrame, max_lead: int = HOUR) -> DataFrame:
    """Find readings logged after a newer one from the same device; `behind_ms` is the required watermark delay.

    Readings timestamped more than `max_lead` seconds after their arrival are excluded, since a single clock jump
    would make all subsequent readings appear late.
    """
    readings = (
        with_reading(with_log_slices(messages), ["timestamp", "deviceId"])
        .filter(
            col("deviceId").isNotNull()
            & (col("timestamp") <= plus_seconds("logged_at", max_lead))
        )
        .select(SLICE, *LOG_ORDER, "deviceId", "timestamp")
    )
    return (
        with_greatest_before(
            readings, {"newest_before": "timestamp"}, ["deviceId"], LOG_ORDER
        )
        .filter(col("timestamp") < col("newest_before"))
        .select(*MESSAGE_KEY, "deviceId", "timestamp", "newest_before")
        .withColumn("behind_ms", millis_between("timestamp", "newest_before"))
    )
