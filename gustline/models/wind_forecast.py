"""Forecast each station's mean wind speed one minute ahead."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, greatest, lag, lit, when

from gustline.functions.columns import all_not_null
from gustline.functions.numbers import clamp
from gustline.functions.signals import is_valid_speed
from gustline.functions.times import (
    DAY,
    MINUTE,
    period_start,
    plus_seconds,
    seconds_between,
)
from gustline.models.least_squares import fit_linear
from gustline.operators.sequences import SLICE, slice_window, time_slice, with_overlap

# Time constants, in seconds, of the exponentially weighted means that capture the wind trend within a minute.
RECENCY_SECONDS = (5, 15)

# Changes are clamped to this many metres per second, so that a spike cannot distort the fit or a forecast.
MAX_CHANGE = 2.0

RIDGE = 0.1


def _build_examples(weather: DataFrame) -> DataFrame:
    """Build the label `actual` and lag features for each station and minute with data in the previous minute."""
    minute_start = period_start("timestamp", MINUTE)
    weights = {
        f"recent_{tau}": exp(seconds_between(minute_start, "timestamp") / tau)
        for tau in RECENCY_SECONDS
    }
    minute_means = (
        weather.filter(all_not_null("deviceId", "timestamp"))
        .filter(is_valid_speed("windspeed"))
        .groupBy("deviceId", minute_start.alias("minute_start"))
        .agg(
            avg("windspeed").alias("actual"),
            *(
                (F.sum(weight * col("windspeed")) / F.sum(weight)).alias(name)
                for name, weight in weights.items()
            ),
        )
    )
    window = slice_window("deviceId").orderBy("minute_start")

    def lag_minutes(n: int, name: str) -> Column:
        is_expected_minute = lag("minute_start", n).over(window) == plus_seconds(
            "minute_start", -n * MINUTE
        )
        return when(is_expected_minute, lag(name, n).over(window))

    lag_features = {
        "previous": lag_minutes(1, "actual"),
        "before_previous": lag_minutes(2, "actual"),
    }
    lag_features |= {f"previous_{name}": lag_minutes(1, name) for name in weights}
    return (
        with_overlap(minute_means, "minute_start", 2 * MINUTE, DAY)
        .withColumns(lag_features)
        .filter(
            (col(SLICE) == time_slice("minute_start", DAY)) & all_not_null("previous")
        )
    )


def forecast_wind(
    weather: DataFrame, cutoff: datetime.datetime, max_change: float = MAX_CHANGE
) -> DataFrame:
    """Return the `previous`, `actual` and `forecast` mean wind speed per station and minute from `cutoff` on.

    A linear model predicts the change from the previous minute, so without training data it predicts no change.
    Changes are clamped to `max_change` metres per second, both in training and in the forecast's features.
    """

    def compute_change(name: str) -> Column:
        return clamp(coalesce(col(name) - col("previous"), lit(0.0)), max_change)

    features = [
        compute_change("before_previous"),
        *(compute_change(f"previous_recent_{tau}") for tau in RECENCY_SECONDS),
    ]
    train_df = _build_examples(weather.filter(col("timestamp") < lit(cutoff)))
    predicted_change = fit_linear(train_df, features, compute_change("actual"), RIDGE)

    scoring_df = _build_examples(
        weather.filter(col("timestamp") >= lit(cutoff - datetime.timedelta(minutes=2)))
    )
    forecast = greatest(col("previous") + predicted_change, lit(0.0))
    return scoring_df.filter(col("minute_start") >= lit(cutoff)).select(
        "deviceId", "minute_start", "previous", "actual", forecast.alias("forecast")
    )
