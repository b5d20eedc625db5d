"""Predict rotor speed from wind speed."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from gustline.analytics.sites import SITE_MINUTE_KEYS, minute_speeds, with_site
from gustline.functions.numbers import band_start
from gustline.functions.times import DAY, seconds_between
from gustline.models.least_squares import fit_linear
from gustline.storage.scratch import materialize, materialize_and_measure

# Values above this are sensor faults; they are capped so that a single one cannot overflow the fit.
MAX_SPEED = 1000.0

WIND_BIN_WIDTH = 0.5
MIN_BIN_EXAMPLES = 10

# Each turbine's scale factor is a recency-weighted mean of its in-range ratios, smoothed with PRIOR_MINUTES
# pseudo-observations at factor 1.
FACTOR_HALF_LIFE = 2 * DAY
NORMAL_FACTOR_RANGE = (0.5, 1.5)
PRIOR_MINUTES = 1.0


def build_minute_examples(
    turbines: DataFrame, weather: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return the mean `rpm` and the site's mean `windspeed` for each turbine and minute."""

    def sum_by_minute(df: DataFrame, signal: str) -> DataFrame:
        # Aggregate before joining the device registry, so even a hot device has only one row per minute.
        grouped = minute_speeds(df, signal).groupBy("deviceId", "minute_start")
        return with_site(
            grouped.agg(F.sum(signal).alias("total"), count("*").alias("n")), devices
        )

    site_wind = (
        sum_by_minute(weather, "windspeed")
        .groupBy(SITE_MINUTE_KEYS)
        .agg((F.sum("total") / F.sum("n")).alias("windspeed"))
    )
    turbine_rpm = sum_by_minute(turbines, "rpm").withColumn(
        "rpm", col("total") / col("n")
    )
    return turbine_rpm.join(site_wind, SITE_MINUTE_KEYS).select(
        "deviceId", "minute_start", "windspeed", "rpm"
    )


def predict_rpm(
    examples: DataFrame,
    cutoff: datetime.datetime,
    max_speed: float = MAX_SPEED,
    normal_factor_range: tuple[float, float] = NORMAL_FACTOR_RANGE,
) -> DataFrame:
    """Train on the examples before `cutoff` and return the rest with `predicted_rpm`.

    The fleet-wide speed curve is a least-squares line, corrected by the median residual in each wind speed bin. This
    removes the bias from spikes and captures that rotors stop in low wind. The curve is then scaled by a per-turbine
    factor, which is 1 for a new turbine. Predictions are null only if there are no training examples.

    Speeds are capped at `max_speed`. A minute contributes to its turbine's factor only if its ratio to the curve
    lies within `normal_factor_range`. Neither setting drops rows from the result.
    """
    columns = examples.columns
    is_train = col("minute_start") < lit(cutoff)
    examples, n_train = materialize_and_measure(
        examples, "rpm_examples", count_if(is_train)
    )
    if not n_train:
        return examples.withColumn("predicted_rpm", lit(None).cast("double"))

    wind = least("windspeed", lit(max_speed))
    rpm = least("rpm", lit(max_speed))
    binned = examples.withColumn("band", band_start(wind, WIND_BIN_WIDTH))
    linear_fit = fit_linear(binned.filter(is_train), [lit(1.0), wind], rpm)
    median_residual = when(
        count("*") >= MIN_BIN_EXAMPLES, percentile_approx(rpm - linear_fit, 0.5)
    )
    corrections = materialize(
        binned.filter(is_train).groupBy("band").agg(median_residual.alias("bend")),
        "speed_curve",
    )
    curve = greatest(linear_fit + coalesce("bend", lit(0.0)), lit(0.0))
    fitted = binned.join(corrections, "band", "left").withColumn("curve", curve)

    ratio = try_divide("rpm", "curve")
    weight = F.pow(0.5, seconds_between("minute_start", lit(cutoff)) / FACTOR_HALF_LIFE)
    factors = (
        fitted.filter(is_train & ratio.between(*normal_factor_range))
        .groupBy("deviceId")
        .agg(
            (
                (F.sum(weight * ratio) + PRIOR_MINUTES)
                / (F.sum(weight) + PRIOR_MINUTES)
            ).alias("factor")
        )
    )
    predicted = col("curve") * coalesce("factor", lit(1.0))
    return (
        fitted.filter(~is_train)
        .join(factors, "deviceId", "left")
        .select(*columns, predicted.alias("predicted_rpm"))
    )
