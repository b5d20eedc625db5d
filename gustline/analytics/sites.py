"""Reports that join turbine and weather data through the device registry.

The registry grows with the fleet, so no join forces a broadcast; Spark broadcasts it automatically while it is small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    row_number,
    try_divide,
    when,
)

from gustline.functions.numbers import band_start, finite_or_null, is_finite
from gustline.functions.signals import expected_rpm, is_valid_speed, speed_or_null
from gustline.functions.times import DAY, MINUTE, period_start, plus_seconds, utc_date
from gustline.operators.joins import asof_join, join_null_safe, join_summary
from gustline.operators.medians import lower_median, lower_median_of_slices
from gustline.storage.scratch import materialize

SITE_MINUTE_KEYS = ["site_id", "minute_start"]


def minute_speeds(rows: DataFrame, signal: str) -> DataFrame:
    """Select the valid values of a speed signal, with `deviceId` and `minute_start`."""
    valid_rows = rows.filter(col("timestamp").isNotNull() & is_valid_speed(signal))
    return valid_rows.select(
        "deviceId", period_start("timestamp", MINUTE).alias("minute_start"), signal
    )


def with_site(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Add `site_id` and `model` from the device registry, dropping rows whose device has no known site."""
    return rows.join(devices.filter(col("site_id").isNotNull()), "deviceId")


def with_site_wind(
    rows: DataFrame, weather: DataFrame, devices: DataFrame
) -> DataFrame:
    """Apply `with_site` and add `wind`, the site's median wind speed for the row's minute, where available."""
    speeds = with_site(minute_speeds(weather, "windspeed"), devices)
    median_speeds = lower_median_of_slices(
        speeds, SITE_MINUTE_KEYS, "windspeed", "wind"
    ).drop("n")
    return join_summary(with_site(rows, devices), median_speeds, SITE_MINUTE_KEYS)


def device_status(
    turbines: DataFrame, weather: DataFrame, devices: DataFrame, silent_after: int = DAY
) -> DataFrame:
    """Classify every registered or reporting device as `active`, `silent`, `never_seen` or `unregistered`.

    Inactivity is measured against the latest reading of any device, so the report also works on historical data.
    """
    readings = turbines.select("deviceId", "timestamp").union(
        weather.select("deviceId", "timestamp")
    )
    activity = (
        readings.filter(col("deviceId").isNotNull())
        .groupBy("deviceId")
        .agg(count("*").alias("n"), F.max("timestamp").alias("last_seen"))
    )
    activity = materialize(activity, "seen_devices")
    latest_timestamp = activity.select(F.max("last_seen")).scalar()
    status = (
        when(col("registered").isNull(), "unregistered")
        .when(col("n").isNull(), "never_seen")
        .when(plus_seconds("last_seen", silent_after) >= latest_timestamp, "active")
        .otherwise("silent")
    )
    return (
        devices.withColumn("registered", lit(True))
        .join(activity, "deviceId", "full")
        .select(
            "deviceId",
            "site_id",
            coalesce("n", lit(0)).alias("n"),
            "last_seen",
            status.alias("status"),
        )
    )


def with_latest_weather(
    turbines: DataFrame, weather: DataFrame, devices: DataFrame, tolerance: int = MINUTE
) -> DataFrame:
    """Left as-of join turbine rows to their site's latest valid weather reading, at most `tolerance` seconds old."""
    sites = devices.select("deviceId", "site_id")
    turbine_rows = turbines.join(sites, "deviceId", "left").select(
        "deviceId", "timestamp", "rpm", "angle", "site_id"
    )
    weather_rows = (
        weather.filter(is_finite("temperature") & is_valid_speed("windspeed"))
        .join(sites, "deviceId")
        .withColumnsRenamed({"deviceId": "station", "timestamp": "weather_timestamp"})
        .select("site_id", "station", "weather_timestamp", "windspeed", "temperature")
    )
    tie_breakers = [col("station"), -col("windspeed"), -col("temperature")]
    return asof_join(
        turbine_rows,
        weather_rows,
        "site_id",
        "timestamp",
        "weather_timestamp",
        tolerance,
        tie_breakers,
    )


def daily_report(
    turbines: DataFrame, weather: DataFrame, devices: DataFrame
) -> DataFrame:
    """Roll up row counts, means and peak temperature at three levels: `site_day`, `site` and `fleet`."""
    readings = turbines.select(
        "deviceId", "timestamp", "rpm", lit(True).alias("is_turbine")
    ).unionByName(
        weather.select(
            "deviceId",
            "timestamp",
            "windspeed",
            "temperature",
            lit(False).alias("is_turbine"),
        ),
        allowMissingColumns=True,
    )
    daily_device_stats = (
        readings.filter(col("timestamp").isNotNull())
        .groupBy("deviceId", utc_date("timestamp").alias("date"))
        .agg(
            count_if("is_turbine").alias("n_turbine_rows"),
            count_if(~col("is_turbine")).alias("n_weather_rows"),
            F.max(finite_or_null("temperature")).alias("max_temperature"),
            *(
                F.sum(speed_or_null(name)).alias(f"sum_{name}")
                for name in ("rpm", "windspeed")
            ),
            *(
                count(speed_or_null(name)).alias(f"n_{name}")
                for name in ("rpm", "windspeed")
            ),
        )
        .transform(with_site, devices)
    )
    # A rollup of empty input returns no rows; a placeholder row, filtered out below, guarantees a fleet-level row.
    placeholder = turbines.sparkSession.range(1, numPartitions=1).select(
        lit(None).cast("bigint").alias("site_id")
    )
    level = (
        when(grouping("site_id") == 1, "fleet")
        .when(grouping("date") == 1, "site")
        .otherwise("site_day")
    )
    metrics = {
        "n_turbine_rows": coalesce(F.sum("n_turbine_rows"), lit(0)),
        "n_weather_rows": coalesce(F.sum("n_weather_rows"), lit(0)),
        "n_turbines": count_distinct(when(col("n_turbine_rows") > 0, col("deviceId"))),
        "avg_rpm": try_divide(F.sum("sum_rpm"), F.sum("n_rpm")),
        "avg_windspeed": try_divide(F.sum("sum_windspeed"), F.sum("n_windspeed")),
        "max_temperature": F.max("max_temperature"),
    }
    return (
        daily_device_stats.unionByName(placeholder, allowMissingColumns=True)
        .rollup("site_id", "date")
        .agg(
            level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .filter(col("site_id").isNotNull() | (col("level") == "fleet"))
        .select("level", "site_id", "date", *metrics)
    )


def rpm_wind_curve(
    turbines: DataFrame, weather: DataFrame, devices: DataFrame, bin_width: float = 0.5
) -> DataFrame:
    """Compute mean and exact median rotor speed per turbine model and wind speed bin."""
    group_keys = ["model", "wind_from"]
    with_wind = with_site_wind(minute_speeds(turbines, "rpm"), weather, devices)
    binned = with_wind.withColumn("wind_from", band_start("wind", bin_width))
    df = materialize(binned.select(*group_keys, "deviceId", "rpm"), "rpm_in_wind")
    means = df.groupBy(*group_keys).agg(
        count_distinct("deviceId").alias("n_turbines"), avg("rpm").alias("avg_rpm")
    )
    medians = lower_median(df, group_keys, "rpm", "median_rpm")
    return join_null_safe(means, medians, group_keys).select(
        *group_keys, "n", "n_turbines", "avg_rpm", "median_rpm"
    )


def slowest_turbines(
    turbines: DataFrame, weather: DataFrame, devices: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` turbines per site with the lowest `ratio` of actual to expected rotor speed."""
    ratios = (
        with_site_wind(minute_speeds(turbines, "rpm"), weather, devices)
        .filter(col("wind") > 0)
        .groupBy("site_id", "deviceId")
        .agg(
            count("*").alias("n"),
            (F.sum("rpm") / F.sum(expected_rpm("wind"))).alias("ratio"),
        )
    )
    rank = row_number().over(Window.partitionBy("site_id").orderBy("ratio", "deviceId"))
    return ratios.select(
        "site_id", rank.alias("place"), "deviceId", "n", "ratio"
    ).filter(col("place") <= top_n)
