"""Reports on the bronze weather table."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    lag,
    lit,
    struct,
    translate,
    trim,
    try_divide,
    when,
)

from gustline.functions.columns import all_not_null
from gustline.functions.headers import WEATHER_ALERT
from gustline.functions.numbers import band_start, finite_or_null, is_finite
from gustline.functions.signals import (
    STATION_INTERVAL,
    exceeds_alert_temperature,
    is_valid_humidity,
    is_valid_speed,
    speed_or_null,
)
from gustline.functions.times import (
    HOUR,
    MINUTE,
    period_start,
    seconds_between,
    utc_date,
)
from gustline.operators.encode import weather_alert
from gustline.operators.runs import RunRule, find_runs
from gustline.operators.sequences import (
    SLICE,
    slice_window,
    time_slice,
    to_points,
    with_overlap,
)
from gustline.operators.series import smooth


def flag_alerts(weather: DataFrame) -> DataFrame:
    """Return each reading with a weather alert flag derived from its temperature."""
    return weather.select(
        "deviceId", "timestamp", "temperature", weather_alert().alias(WEATHER_ALERT)
    )


def hourly_summary(weather: DataFrame) -> DataFrame:
    """Compute hourly means, peak temperature, alert count and prevailing wind per station, ignoring error codes."""
    cleaned_signals = {
        "temperature": finite_or_null("temperature"),
        "humidity": when(is_valid_humidity("humidity"), col("humidity")),
        "windspeed": speed_or_null("windspeed"),
    }
    by_direction = (
        weather.filter(all_not_null("deviceId", "timestamp"))
        .withColumns(cleaned_signals)
        .groupBy(
            "deviceId",
            period_start("timestamp", HOUR).alias("hour_start"),
            "winddirection",
        )
        .agg(
            count("*").alias("n"),
            F.max("temperature").alias("max_temperature"),
            count_if(exceeds_alert_temperature("temperature")).alias("n_alerts"),
            *(F.sum(name).alias(f"sum_{name}") for name in cleaned_signals),
            *(count(name).alias(f"n_{name}") for name in cleaned_signals),
        )
    )

    def mean(name: str) -> Column:
        return try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(f"avg_{name}")

    direction_sort_key = when(
        all_not_null("winddirection"), struct(-col("n"), "winddirection")
    )
    return by_direction.groupBy("deviceId", "hour_start").agg(
        F.sum("n").alias("n"),
        mean("temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.sum("n_alerts").alias("n_alerts"),
        mean("humidity"),
        mean("windspeed"),
        F.min(direction_sort_key)["winddirection"].alias("prevailing_direction"),
    )


def wind_rose(weather: DataFrame, bin_width: float = 2.0) -> DataFrame:
    """Compute each station's distribution of readings by wind direction (trimmed and uppercased) and speed bin."""
    direction = translate(trim("winddirection"), ascii_lowercase, ascii_uppercase)
    bin_counts = (
        weather.filter(
            all_not_null("deviceId")
            & is_valid_speed("windspeed")
            & (trim("winddirection") != "")
        )
        .groupBy(
            "deviceId",
            direction.alias("direction"),
            band_start("windspeed", bin_width).alias("speed_from"),
        )
        .agg(count("*").alias("n"))
    )
    return bin_counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("deviceId"))
    )


def daily_completeness(
    weather: DataFrame, interval: int = STATION_INTERVAL, max_gap: int = MINUTE
) -> DataFrame:
    """Compute distinct readings received, readings missed and the completeness ratio per station and day.

    An online station reports every `interval` seconds. A gap longer than `max_gap` is treated as downtime and a
    shorter one as lost readings, which are attributed to the date of the reading that ends the gap.
    """
    timestamps = (
        weather.filter(all_not_null("deviceId", "timestamp"))
        .select("deviceId", "timestamp")
        .distinct()
    )
    previous_timestamp = lag("timestamp").over(
        slice_window("deviceId").orderBy("timestamp")
    )
    n_missed = greatest(floor(col("pause") / interval + 0.5) - 1, lit(0))
    return (
        with_overlap(timestamps, "timestamp", max_gap)
        .withColumn("pause", seconds_between(previous_timestamp, "timestamp"))
        .filter(col(SLICE) == time_slice("timestamp"))
        .groupBy("deviceId", utc_date("timestamp").alias("date"))
        .agg(
            count("*").alias("n_received"),
            F.sum(when(col("pause") <= max_gap, n_missed).otherwise(0)).alias(
                "n_missed"
            ),
        )
        .withColumn(
            "completeness", col("n_received") / (col("n_received") + col("n_missed"))
        )
    )


def _temperature_points(weather: DataFrame) -> DataFrame:
    return to_points(weather, "temperature", is_finite("temperature"))


def heat_episodes(weather: DataFrame, max_gap: int = MINUTE) -> DataFrame:
    """Return one row per run of consecutive readings above the alert threshold, at most `max_gap` seconds apart."""
    points = _temperature_points(weather).withColumn(
        "is_hot", exceeds_alert_temperature("temperature")
    )
    episodes = find_runs(
        points,
        RunRule({"temperature": F.max}, max_gap, level="is_hot"),
        wanted=col("is_hot"),
    )
    return episodes.select(
        "deviceId",
        "started_at",
        "ended_at",
        "n_points",
        col("temperature").alias("peak_temperature"),
    )


def smoothed_temperature(weather: DataFrame, half_life: int = MINUTE) -> DataFrame:
    """Smooth each station's temperature with a time-weighted moving average so that noise doesn't trigger alerts."""
    return smooth(_temperature_points(weather), "temperature", half_life)
