"""Incremental aggregations that accept arbitrarily late data.

Where the number of groups grows with both fleet size and time, each micro-batch is reduced to partial aggregates
and merged into or appended to a table. Executors then remain stateless, however long the job runs.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when, window
from pyspark.sql.streaming import StreamingQuery

from gustline.analytics.latency import EXPECTED_LATENCY_MS
from gustline.functions.columns import all_not_null
from gustline.functions.signals import is_valid_angle, is_valid_speed, speed_or_null
from gustline.functions.times import HOUR, MINUTE, period_number, period_start, utc_date
from gustline.operators.decode import with_latency
from gustline.storage import specs
from gustline.storage.lake import Lake
from gustline.storage.merge import merge_aggregates, upsert
from gustline.streaming.runner import start_foreach_batch


def _merge_hourly_aggregates(partials: DataFrame) -> DataFrame:
    totals_df = partials.groupBy("deviceId", "hour_start").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n", "n_rpm", "sum_rpm", "n_angle", "sum_angle")
        ),
        F.min("min_rpm").alias("min_rpm"),
        F.max("max_rpm").alias("max_rpm"),
    )
    avg_cols = {
        f"avg_{name}": try_divide(f"sum_{name}", f"n_{name}")
        for name in ("rpm", "angle")
    }
    return totals_df.withColumns(
        {**avg_cols, "hour": period_number("hour_start", HOUR)}
    )


def start_turbine_hourly(
    turbines: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain `turbine_hourly`: row count, rotor speed range and mean blade angle per turbine and hour.

    The table is partitioned by hour, so each micro-batch reads and rewrites only the affected partitions.
    """
    table = lake.create(specs.TURBINE_HOURLY)
    rpm = speed_or_null("rpm")
    angle = when(is_valid_angle("angle"), col("angle"))
    partials_df = turbines.filter(all_not_null("deviceId", "timestamp")).select(
        "deviceId",
        period_start("timestamp", HOUR).alias("hour_start"),
        lit(1).alias("n"),
        rpm.isNotNull().cast("int").alias("n_rpm"),
        *(rpm.alias(name) for name in ("sum_rpm", "min_rpm", "max_rpm")),
        angle.isNotNull().cast("int").alias("n_angle"),
        angle.alias("sum_angle"),
    )

    def merge_batch(batch_df: DataFrame, txn_id: str) -> None:
        merge_aggregates(
            table,
            batch_df,
            ["deviceId", "hour_start"],
            _merge_hourly_aggregates,
            txn_id,
        )

    return start_foreach_batch(partials_df, merge_batch, lake, table.spec.name, every)


def start_sliding_wind(
    weather: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Track mean and maximum wind speed per station, which `sliding_wind` can read at any time.

    Each batch appends per-minute partial aggregates to `wind_parts`. Windows of any length are computed from
    these on read, so overlapping windows do not duplicate stored data.
    """
    table = lake.create(specs.PARTIAL_WIND_STATS)

    def append_batch(batch_df: DataFrame, txn_id: str) -> None:
        partials_df = batch_df.groupBy(
            "deviceId", period_start("timestamp", MINUTE).alias("minute_start")
        ).agg(
            count("*").alias("n"),
            F.sum("windspeed").alias("sum_windspeed"),
            F.max("windspeed").alias("gust"),
        )
        table.append(
            table.clustered(partials_df.withColumn("date", utc_date("minute_start"))),
            txn_id,
        )

    valid_df = weather.filter(all_not_null("deviceId", "timestamp")).filter(
        is_valid_speed("windspeed")
    )
    return start_foreach_batch(
        valid_df.select("deviceId", "timestamp", "windspeed"),
        append_batch,
        lake,
        table.spec.name,
        every,
    )


def sliding_wind(
    lake: Lake, minutes: int = 10, since: datetime.date | None = None
) -> DataFrame:
    """Return per-station wind statistics over `minutes`-long windows sliding by a minute, from `since` if given."""
    partials_df = lake.read(specs.PARTIAL_WIND_STATS)
    windowed_df = partials_df.withColumn(
        "window", window("minute_start", f"{minutes} minutes", "1 minute")
    )
    if since:
        windowed_df = windowed_df.filter(
            (col("date") >= since) & (utc_date("window.start") >= since)
        )
    window_bounds = (
        col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    )
    return windowed_df.groupBy("deviceId", *window_bounds).agg(
        F.sum("n").alias("n"),
        (F.sum("sum_windspeed") / F.sum("n")).alias("avg_windspeed"),
        F.max("gust").alias("gust"),
    )


def start_latency_monitor(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain `latency_by_minute`: Kafka message throughput and latency. State is one row per minute of the log."""
    table = lake.create(specs.LATENCY_BY_MINUTE)
    latency_stats_df = (
        with_latency(messages)
        .groupBy(period_start("logged_at", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("n"),
            count("device_latency_ms").alias("n_measured"),
            count_if(col("device_latency_ms") > EXPECTED_LATENCY_MS).alias("n_slow"),
            F.max("device_latency_ms").alias("max_device_latency_ms"),
            F.max("ingest_latency_ms").alias("max_ingest_latency_ms"),
        )
        .withColumn("date", utc_date("minute_start"))
    )

    def upsert_batch(updates_df: DataFrame, _: str) -> None:
        # Each date has at most 1440 rows, so write one file per date.
        upsert(table, updates_df.repartition("date"), ["minute_start"])

    return start_foreach_batch(
        latency_stats_df, upsert_batch, lake, table.spec.name, every, "update"
    )
