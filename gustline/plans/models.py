"""Queries that train a model on the earlier part of an archive and score the later part."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gustline.models import (
    anomalies,
    equipment_alerts,
    regimes,
    rotor_speed,
    wear,
    wind_forecast,
)
from gustline.sources.inputs import Inputs, read_fleet, read_table, stream_table
from gustline.storage.lake import Lake
from gustline.storage.specs import TURBINE_ANOMALIES
from gustline.streaming.anomalies import start_anomaly_watch, write_baselines

HISTORY_CUTOFF = datetime(2025, 7, 3, tzinfo=UTC)
MESSAGE_CUTOFF = datetime(2025, 7, 11, tzinfo=UTC)


def rpm_from_wind_model(
    spark: SparkSession, inputs: Inputs, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Return each turbine's predicted and actual rotor speed per minute."""
    return rotor_speed.predict_rpm(
        rotor_speed.build_minute_examples(*read_fleet(spark, inputs)), cutoff
    )


def windspeed_forecast(
    spark: SparkSession, inputs: Inputs, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Return each station's forecast and actual wind speed per minute."""
    return wind_forecast.forecast_wind(
        read_table(spark, inputs, "weather_history"), cutoff
    )


def turbine_anomaly_scores(
    spark: SparkSession, inputs: Inputs, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Score each turbine reading by its deviation from that turbine's baseline."""
    return anomalies.compute_anomaly_scores(
        read_table(spark, inputs, "turbine_history"), cutoff
    )


def equipment_alert_model(
    spark: SparkSession, inputs: Inputs, cutoff: datetime = MESSAGE_CUTOFF
) -> DataFrame:
    """Predict the probability of an equipment alert for each turbine message."""
    return equipment_alerts.score_alerts(
        read_table(spark, inputs, "kafka_messages"), cutoff
    )


def weather_regimes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign each valid weather reading to one of four weather regimes."""
    return regimes.assign_regimes(read_table(spark, inputs, "weather_history"))


def turbine_change_points(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect change points where a turbine's rotor speed shows a sustained drop relative to wind speed."""
    return wear.detect_sustained_drops(
        wear.compute_hourly_ratios(*read_fleet(spark, inputs))
    )


def stream_turbine_anomalies(
    spark: SparkSession, inputs: Inputs, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Detect anomalies in readings streamed from `cutoff` onward, using baselines built from earlier data."""
    lake = Lake.temporary(spark, "anomalies")
    is_before_cutoff = col("timestamp") < lit(cutoff)
    write_baselines(
        read_table(spark, inputs, "turbine_history").filter(is_before_cutoff), lake
    )
    start_anomaly_watch(
        stream_table(spark, inputs, "turbine_history").filter(~is_before_cutoff), lake
    ).awaitTermination()
    return lake.read(TURBINE_ANOMALIES).drop("date")
