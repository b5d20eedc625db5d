"""Detect sustained drops in rotor speed relative to wind speed, an early sign of turbine wear."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    lag,
    last,
    least,
    lit,
    rint,
    row_number,
    sqrt,
    try_divide,
    var_pop,
)

from gustline.analytics.sites import minute_speeds, with_site_wind
from gustline.functions.signals import expected_rpm
from gustline.functions.times import DAY, HOUR, period_start, seconds_between
from gustline.operators.medians import lower_median_of_slices

# Wind speed in metres per second below which even healthy rotors do not turn.
CUT_IN_WIND = 3.0

MIN_READINGS_PER_HOUR = 3
MIN_HOURS_EACH_SIDE = 3

# Noise floor: the minimum standard deviation assumed for hourly ratios, however stable a turbine has been.
MIN_NOISE = 0.005


def compute_hourly_ratios(
    turbines: DataFrame, weather: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return each running turbine's hourly `ratio` of actual to expected rpm, using the median to ignore spikes."""
    with_wind = with_site_wind(minute_speeds(turbines, "rpm"), weather, devices)
    running = with_wind.filter((col("wind") >= CUT_IN_WIND) & (col("rpm") > 0))
    ratios = running.select(
        "deviceId",
        "site_id",
        period_start("minute_start", HOUR).alias("hour_start"),
        (rint(1000 * col("rpm") / expected_rpm("wind")) / 1000).alias("ratio"),
    )
    hourly_ratios = lower_median_of_slices(
        ratios, ["deviceId", "site_id", "hour_start"], "ratio", "ratio"
    )
    return hourly_ratios.filter(col("n") >= MIN_READINGS_PER_HOUR).drop("n")


def detect_sustained_drops(
    hourly_ratios: DataFrame,
    min_drop: float = 0.1,
    min_score: float = 5.0,
    min_duration: int = DAY,
) -> DataFrame:
    """Return one row per turbine with a sustained drop in the output of `compute_hourly_ratios`.

    Every hour is a candidate change point; the one with the highest two-sample t-statistic (`score`) is selected.
    It is reported if the score reaches `min_score` and the ratio fell by at least the fraction `min_drop`, has been
    observed for `min_duration` seconds since, and is still low in the latest hours. The change occurred between
    `last_normal_at` and `changed_at`. Window partitions hold one row per hour, regardless of message volume.
    """
    device_window = Window.partitionBy("deviceId").orderBy("hour_start")
    preceding_window = device_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = device_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = (
        hourly_ratios.withColumn(
            "lately",
            avg("ratio").over(device_window.rowsBetween(1 - MIN_HOURS_EACH_SIDE, 0)),
        )
        .select(
            "deviceId",
            "site_id",
            lag("hour_start").over(device_window).alias("last_normal_at"),
            col("hour_start").alias("changed_at"),
            count("*").over(preceding_window).alias("hours_before"),
            (count("*").over(full_window) - count("*").over(preceding_window)).alias(
                "hours_after"
            ),
            avg("ratio").over(preceding_window).alias("ratio_before"),
            (
                F.sum("ratio").over(full_window) - F.sum("ratio").over(preceding_window)
            ).alias("sum_after"),
            var_pop("ratio").over(full_window).alias("variance"),
            last("lately").over(full_window).alias("ratio_lately"),
            F.max("hour_start").over(full_window).alias("last_hour"),
        )
        .filter(least("hours_before", "hours_after") >= MIN_HOURS_EACH_SIDE)
        .withColumn("ratio_after", col("sum_after") / col("hours_after"))
    )
    n = col("hours_before") + col("hours_after")
    effective_n = col("hours_before") * col("hours_after") / n
    diff = col("ratio_before") - col("ratio_after")
    pooled_sd = sqrt(
        greatest(
            (n * col("variance") - effective_n * diff * diff) / (n - 2),
            lit(MIN_NOISE**2),
        )
    )
    rank_window = Window.partitionBy("deviceId").orderBy(desc("score"), "changed_at")
    return (
        splits.withColumns(
            {
                "drop": try_divide(diff, "ratio_before"),
                "score": diff * sqrt(effective_n) / pooled_sd,
            }
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(
            (col("place") == 1)
            & (col("drop") >= min_drop)
            & (col("score") >= min_score)
        )
        .filter(seconds_between("changed_at", "last_hour") >= min_duration)
        .filter(col("ratio_lately") <= col("ratio_before") - diff / 2)
        .select(
            *(
                "deviceId",
                "site_id",
                "last_normal_at",
                "changed_at",
                "hours_before",
                "hours_after",
            ),
            *("ratio_before", "ratio_after", "drop", "score"),
        )
    )
