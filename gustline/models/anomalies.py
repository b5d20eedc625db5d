"""Detect readings whose combination of rotor speed and blade angle deviates from the turbine's baseline."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_samp,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from gustline.functions.columns import all_not_null
from gustline.functions.signals import is_valid_angle, is_valid_speed
from gustline.storage.scratch import materialize

MIN_HISTORY = 10

# Four standard deviations, squared.
ANOMALY_THRESHOLD = 16

# When 1 - r * r is below this value, the signals are collinear and the Mahalanobis distance is meaningless.
MIN_UNEXPLAINED_VARIANCE = 1e-6


def _filter_valid_readings(turbines: DataFrame) -> DataFrame:
    return turbines.filter(
        all_not_null("deviceId", "timestamp")
        & is_valid_speed("rpm")
        & is_valid_angle("angle")
    )


def fit_baselines(turbines: DataFrame) -> DataFrame:
    """Compute each turbine's valid reading count (`n_train`), signal means, standard deviations and correlation."""

    def stddev_or_null(signal: str) -> Column:
        return when(F.min(signal) < F.max(signal), stddev_samp(signal))

    return (
        _filter_valid_readings(turbines)
        .groupBy("deviceId")
        .agg(
            count("*").alias("n_train"),
            avg("rpm").alias("mean_rpm"),
            avg("angle").alias("mean_angle"),
            stddev_or_null("rpm").alias("sd_rpm"),
            stddev_or_null("angle").alias("sd_angle"),
            try_divide(
                covar_samp("rpm", "angle"),
                stddev_or_null("rpm") * stddev_or_null("angle"),
            ).alias("r"),
        )
    )


def score_readings(turbines: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score valid readings by their squared Mahalanobis distance from the turbine's stored baseline.

    The score is null when the training history is too short, or its signals are constant or collinear.
    """
    x, y = (
        try_divide(col(signal) - col(f"mean_{signal}"), f"sd_{signal}")
        for signal in ("rpm", "angle")
    )
    r = col("r")
    is_scorable = (col("n_train") >= MIN_HISTORY) & (
        1 - r * r >= MIN_UNEXPLAINED_VARIANCE
    )
    return (
        _filter_valid_readings(turbines)
        .join(baselines, "deviceId", "left")
        .select(
            "deviceId",
            "timestamp",
            "rpm",
            "angle",
            coalesce("n_train", lit(0)).alias("n_train"),
            when(is_scorable, (x * x - 2 * r * x * y + y * y) / (1 - r * r)).alias(
                "score"
            ),
        )
        .withColumn("anomalous", col("score") > ANOMALY_THRESHOLD)
    )


def compute_anomaly_scores(turbines: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """Score readings at or after `cutoff` against baselines fitted on earlier readings."""
    is_train = col("timestamp") < lit(cutoff)
    return score_readings(
        turbines.filter(~is_train),
        materialize(fit_baselines(turbines.filter(is_train)), "habits"),
    )
