"""Build validated points (silver) and hourly turbine aggregates with site weather (gold) from the bronze tables.

Both layers are partitioned by hour, so a micro-batch rewrites only the hours it has readings for, however late they
arrive. Every step is idempotent, so a batch can be safely retried.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.columns import all_not_null
from gustline.functions.numbers import is_finite
from gustline.functions.signals import is_valid_speed
from gustline.functions.times import HOUR, period_number
from gustline.storage import specs
from gustline.storage.lake import Lake
from gustline.storage.merge import (
    merge_aggregates,
    cached,
    overwrite,
    get_affected_partitions,
)
from gustline.streaming.runner import start_foreach_batch

_POINT_KEY = ["deviceId", "timestamp"]
_SIGNALS = {
    specs.TURBINE_POINTS: ["rpm"],
    specs.WEATHER_POINTS: ["temperature", "windspeed"],
}


def _aggregate_points(readings: DataFrame, signals: list[str]) -> DataFrame:
    return readings.groupBy(*_POINT_KEY, "hour").agg(
        *(F.max(signal).alias(signal) for signal in signals)
    )


def compute_hourly_stats(
    turbine_points: DataFrame, weather_points: DataFrame, devices: DataFrame
) -> DataFrame:
    """Compute each turbine's hourly point count and average RPM, with its site's weather point count and averages."""
    sites = devices.select("deviceId", "site_id")
    # Pre-aggregate before joining the device registry, so even the busiest device has only one row per hour.
    station_totals = weather_points.groupBy("deviceId", "hour").agg(
        count("*").alias("n"),
        *(F.sum(signal).alias(signal) for signal in _SIGNALS[specs.WEATHER_POINTS]),
    )
    means = (
        (F.sum(signal) / F.sum("n")).alias(f"avg_{signal}")
        for signal in _SIGNALS[specs.WEATHER_POINTS]
    )
    weather = (
        station_totals.join(sites, "deviceId")
        .groupBy("site_id", "hour")
        .agg(F.sum("n").alias("n_weather"), *means)
    )
    return (
        turbine_points.groupBy("deviceId", "hour")
        .agg(count("*").alias("n_points"), avg("rpm").alias("avg_rpm"))
        .join(sites, "deviceId", "left")
        .join(weather, ["site_id", "hour"], "left")
        .fillna({"n_weather": 0})
        .withColumn("hour_start", timestamp_seconds(col("hour") * HOUR))
    )


def start_silver_and_gold(
    turbines: DataFrame, weather: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain `turbine_points` and `weather_points` from the bronze streams, and `turbine_site_hourly` from those.

    Points are valid readings deduplicated by device and timestamp, keeping the maximum of each signal. Sites are
    looked up in the lake's `devices` table, which must already exist. Changes to it only affect hours written later.
    """
    devices = lake.open(specs.DEVICES)
    hourly_table = lake.create(specs.TURBINE_SITE_HOURLY)
    point_tables = {spec: lake.create(spec) for spec in _SIGNALS}

    def process_batch(batch: DataFrame, _: str) -> None:
        with cached(batch):
            hours = get_affected_partitions(hourly_table, batch)
            for spec, signals in _SIGNALS.items():
                aggregate_fn = partial(_aggregate_points, signals=signals)
                merge_aggregates(
                    point_tables[spec],
                    batch.filter(all_not_null(*signals)),
                    _POINT_KEY,
                    aggregate_fn,
                )
        if hours:
            devices.register()
            overwrite(
                hourly_table,
                compute_hourly_stats(
                    *(table.read(hours) for table in point_tables.values()),
                    devices.read(),
                ),
                hours,
            )

    valid_turbines = turbines.filter(is_valid_speed("rpm")).select(
        *_POINT_KEY, *_SIGNALS[specs.TURBINE_POINTS]
    )
    valid_weather = weather.filter(
        is_finite("temperature") & is_valid_speed("windspeed")
    )
    readings = valid_turbines.unionByName(
        valid_weather.select(*_POINT_KEY, *_SIGNALS[specs.WEATHER_POINTS]), True
    )
    stream = readings.filter(all_not_null(*_POINT_KEY)).withColumn(
        "hour", period_number("timestamp", HOUR)
    )
    return start_foreach_batch(
        stream, process_batch, lake, hourly_table.spec.name, every
    )
