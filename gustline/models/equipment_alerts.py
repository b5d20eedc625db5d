"""Predict the equipment alert flag for turbine messages whose header is missing.

A gateway raises the alert when it overheats, but turbine payloads contain no temperature. Weather messages from
the same gateway do, so the model estimates the alert probability from the gateway's last reported temperature.
"""

import datetime

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    rint,
    when,
)

from gustline.functions.columns import all_not_null
from gustline.functions.headers import EQUIPMENT_ALERT, header_flag
from gustline.functions.numbers import clamp, is_finite
from gustline.functions.signals import is_turbine
from gustline.operators.decode import LOG_ORDER, with_log_slices, with_reading
from gustline.operators.sequences import SLICE, with_previous
from gustline.schemas import MESSAGE_KEY
from gustline.storage.scratch import materialize

# Candidate features: a gateway's last temperature from any device, and its last plausible non-turbine temperature.
FEATURE_COLUMNS = ["any_temperature", "air_temperature"]
AIR_TEMPERATURE_RANGE = (-70.0, 70.0)

# Temperatures are clamped to this magnitude and binned to tenths of a degree to bound the training table size.
MAX_TEMPERATURE = 1000.0
STEPS_PER_DEGREE = 10


def build_turbine_features(
    messages: DataFrame,
    air_range: tuple[float, float] = AIR_TEMPERATURE_RANGE,
    max_temperature: float = MAX_TEMPERATURE,
) -> DataFrame:
    """Return each turbine message with its alert flag as `label` and point-in-time `FEATURE_COLUMNS`, if available."""
    from_turbine = coalesce(is_turbine("deviceId"), lit(False))
    has_gateway_temperature = all_not_null("sender") & is_finite("temperature")
    has_air_temperature = (
        has_gateway_temperature & ~from_turbine & col("temperature").between(*air_range)
    )
    labelled = with_log_slices(messages).withColumn(
        "label", header_flag(EQUIPMENT_ALERT)
    )
    events = (
        with_reading(labelled, ["deviceId", "temperature"])
        .filter(from_turbine | has_gateway_temperature)
        .select(
            SLICE,
            *LOG_ORDER,
            coalesce("sender", lit("")).alias("gateway"),
            col("sender").isNull().alias("is_anonymous"),
            when(from_turbine, col("deviceId")).alias("deviceId"),
            when(has_gateway_temperature, clamp("temperature", max_temperature)).alias(
                "any_temperature"
            ),
            when(has_air_temperature, col("temperature")).alias("air_temperature"),
            "label",
        )
    )
    lagged = with_previous(
        events,
        {f"last_{name}": name for name in FEATURE_COLUMNS},
        ["gateway", "is_anonymous"],
        LOG_ORDER,
    )
    latest_features = (
        coalesce(name, f"last_{name}").alias(name) for name in FEATURE_COLUMNS
    )
    return lagged.filter(all_not_null("deviceId")).select(
        *LOG_ORDER, "deviceId", "label", *latest_features
    )


def _count_alerts(examples: DataFrame, steps_per_degree: int) -> DataFrame:
    """Count labelled messages (`n`) and alerts (`n_alerts`) per `feature` and `temperature` bin, including null."""
    return (
        examples.filter(all_not_null("label"))
        .unpivot("label", FEATURE_COLUMNS, "feature", "exact")
        .groupBy(
            "feature",
            (rint(steps_per_degree * col("exact")) / steps_per_degree).alias(
                "temperature"
            ),
        )
        .agg(
            count("*").cast("double").alias("n"),
            count_if("label").cast("double").alias("n_alerts"),
        )
    )


def _summarize_features(counts: DataFrame) -> DataFrame:
    """Compute each feature's `merit`, temperature bin count (`n_steps`) and alert probability if null (`if_unknown`).

    `merit` is an unnormalized ROC AUC: it counts (alert, non-alert) pairs where the alert has the higher temperature.
    """
    n_negatives = col("n") - col("n_alerts")
    negatives_below = (
        F.sum(n_negatives).over(Window.partitionBy("feature").orderBy("temperature"))
        - n_negatives / 2
    )
    is_missing = col("temperature").isNull().cast("int")
    # Smooth with one pseudo-observation at the base rate so the probability is defined when no temperature is missing.
    base_rate = F.sum("n_alerts") / F.sum("n")
    fallback_rate = (F.sum(is_missing * col("n_alerts")) + base_rate) / (
        F.sum(is_missing * col("n")) + 1
    )
    return (
        counts.withColumn("quiet_below", negatives_below)
        .groupBy("feature")
        .agg(
            F.sum(col("n_alerts") * col("quiet_below")).alias("merit"),
            count("temperature").alias("n_steps"),
            fallback_rate.alias("if_unknown"),
        )
    )


def score_alerts(
    messages: DataFrame,
    cutoff: datetime.datetime,
    air_range: tuple[float, float] = AIR_TEMPERATURE_RANGE,
    max_temperature: float = MAX_TEMPERATURE,
    steps_per_degree: int = STEPS_PER_DEGREE,
) -> DataFrame:
    """Return turbine messages logged at or after `cutoff` with their `label` and predicted alert probability.

    The probability comes from an isotonic regression on the feature that best ranks the training alerts, so no
    threshold is hard-coded. Without training data, it defaults to 0.5.

    `air_range` is the range of plausible air temperatures. Temperatures are clamped to +/-`max_temperature` and
    grouped into `steps_per_degree` bins per degree. None of these settings drops rows from the result.
    """
    features = materialize(
        build_turbine_features(messages, air_range, max_temperature), "alert_features"
    )
    is_train = col("logged_at") < lit(cutoff)
    counts = materialize(
        _count_alerts(features.filter(is_train), steps_per_degree), "alert_counts"
    )
    best = _summarize_features(counts).orderBy(desc("merit"), "feature").first()

    to_score = features.filter(~is_train)
    score = lit(best.if_unknown if best else 0.5)
    if best and best.n_steps:
        bins = counts.filter(
            (col("feature") == best.feature) & all_not_null("temperature")
        )
        regression = IsotonicRegression(
            featuresCol="temperature", labelCol="rate", weightCol="n"
        )
        model = regression.fit(bins.withColumn("rate", col("n_alerts") / col("n")))
        to_score = model.transform(
            to_score.withColumn("temperature", coalesce(best.feature, lit(0.0)))
        )
        score = when(
            all_not_null(best.feature), least("prediction", lit(1.0))
        ).otherwise(score)
    return to_score.select(*MESSAGE_KEY, "deviceId", "label", score.alias("score"))
