"""Tests for model accuracy on held-out days, data leakage, and robustness to edge cases and missing data."""

import datetime
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, replace, when

from gustline.models import equipment_alerts, regimes, rotor_speed, wear, wind_forecast
from gustline.plans import models
from gustline.plans.expected import expand_fragments
from gustline.plans.models import HISTORY_CUTOFF, MESSAGE_CUTOFF
from gustline.sources.inputs import read_fleet, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    time_at,
    collect_rows,
    run_sql,
    turbine_row,
)

LONG_AGO = datetime.datetime(1960, 1, 1, tzinfo=datetime.UTC)

WINDSPEED_BY_MINUTE_SQL = """
    SELECT deviceId, date_trunc('minute', timestamp) AS minute_start, windspeed
    FROM $weather WHERE isfinite(windspeed) AND windspeed >= 0"""


def mean_absolute_error(predicted, actual):
    return np.abs(predicted - actual).mean()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_rotor_speed_prediction_is_finite_for_every_holdout_minute(spark, data_dir):
    statement = f"""
        WITH winds AS (
            SELECT site_id, minute_start, avg(windspeed) AS windspeed
            FROM ({WINDSPEED_BY_MINUTE_SQL}) JOIN devices USING (deviceId) GROUP BY ALL
        ), speeds AS (
            SELECT t.deviceId, site_id, date_trunc('minute', timestamp) AS minute_start, avg(rpm) AS rpm
            FROM $turbines t JOIN devices USING (deviceId) WHERE isfinite(rpm) AND rpm >= 0 GROUP BY ALL
        )
        SELECT deviceId, minute_start, windspeed, rpm
        FROM speeds JOIN winds USING (site_id, minute_start) WHERE minute_start >= '2025-07-03'"""
    result = models.rpm_from_wind_model(spark, data_dir)
    assert_matches_sql(
        result.drop("predicted_rpm"), expand_fragments(statement), data_dir
    )
    assert all(np.isfinite(row[-1]) for row in collect_rows(result))


def test_rotor_speed_model_beats_linear_baseline(spark, fleet_dir):
    examples = rotor_speed.build_minute_examples(*read_fleet(spark, fleet_dir))
    train = examples.where(col("minute_start") < HISTORY_CUTOFF).toPandas()
    holdout = rotor_speed.predict_rpm(examples, HISTORY_CUTOFF).toPandas()
    linear_baseline = np.polyval(
        np.polyfit(train.windspeed, train.rpm, 1), holdout.windspeed
    )
    assert mean_absolute_error(
        holdout.predicted_rpm, holdout.rpm
    ) < 0.9 * mean_absolute_error(linear_baseline, holdout.rpm)


def test_rotor_speed_model_ignores_holdout_labels_and_returns_null_without_history(
    spark, fleet_dir
):
    examples = rotor_speed.build_minute_examples(*read_fleet(spark, fleet_dir))
    masked = examples.withColumn(
        "rpm", when(col("minute_start") < HISTORY_CUTOFF, col("rpm")).otherwise(1.0)
    )
    assert_same_rows(
        *(
            rotor_speed.predict_rpm(df, HISTORY_CUTOFF).drop("rpm")
            for df in (masked, examples)
        )
    )
    assert {
        row[-1] for row in collect_rows(rotor_speed.predict_rpm(examples, LONG_AGO))
    } == {None}


def test_forecast_covers_every_holdout_minute_with_lagged_value(spark, data_dir):
    statement = f"""
        WITH minutes AS (SELECT deviceId, minute_start, avg(windspeed) AS wind FROM ({WINDSPEED_BY_MINUTE_SQL}) GROUP BY ALL)
        SELECT a.deviceId, a.minute_start, b.wind AS previous, a.wind AS actual
        FROM minutes a JOIN minutes b ON a.deviceId = b.deviceId AND a.minute_start = b.minute_start + INTERVAL 1 MINUTE
        WHERE a.minute_start >= '2025-07-03'"""
    result = models.windspeed_forecast(spark, data_dir)
    assert_matches_sql(result.drop("forecast"), expand_fragments(statement), data_dir)
    assert all(0 <= row[-1] < np.inf for row in collect_rows(result))


def test_forecast_beats_persistence_baseline(spark, fleet_dir):
    result = models.windspeed_forecast(spark, fleet_dir).toPandas()
    assert mean_absolute_error(
        result.forecast, result.actual
    ) < 0.95 * mean_absolute_error(result.previous, result.actual)


def test_forecast_has_no_lookahead_and_falls_back_to_persistence_without_history(
    spark, fleet_dir
):
    weather = read_table(spark, fleet_dir, "weather_history")
    forecasts = wind_forecast.forecast_wind(weather, HISTORY_CUTOFF).drop("actual")
    change_time = sorted(row[1] for row in collect_rows(forecasts))[40].replace(
        tzinfo=datetime.UTC
    )
    perturbed_weather = weather.withColumn(
        "windspeed",
        col("windspeed") * when(col("timestamp") >= change_time, 3).otherwise(1),
    )
    at_or_before_change = col("minute_start") <= change_time
    perturbed_forecasts = wind_forecast.forecast_wind(
        perturbed_weather, HISTORY_CUTOFF
    ).drop("actual")
    assert_same_rows(
        perturbed_forecasts.where(at_or_before_change),
        forecasts.where(at_or_before_change),
    )
    assert (
        wind_forecast.forecast_wind(weather, LONG_AGO)
        .where("forecast != previous")
        .isEmpty()
    )


def test_alert_model_predicts_probability_for_every_holdout_turbine_message(
    spark, data_dir
):
    statement = """SELECT partition_id, msg_offset, deviceId, equipmentAlert AS label
        FROM $kafka WHERE starts_with(deviceId, 'WindTurbine-') AND logged_at >= '2025-07-11'"""
    result = models.equipment_alert_model(spark, data_dir)
    assert_matches_sql(result.drop("score"), expand_fragments(statement), data_dir)
    assert all(0 <= row[-1] <= 1 for row in collect_rows(result))


def test_alert_model_matches_last_temperature_baseline_auc_and_is_calibrated(
    spark, fleet_dir
):
    statement = """
        SELECT partition_id, msg_offset,
            coalesce(last_value(if(isfinite(temperature) AND sender NOTNULL, temperature, NULL) IGNORE NULLS)
                OVER (PARTITION BY sender ORDER BY logged_at, partition_id, msg_offset), -1e9) AS baseline
        FROM $kafka"""
    columns, rows = run_sql(expand_fragments(statement), fleet_dir)
    labelled = models.equipment_alert_model(spark, fleet_dir).dropna().toPandas()
    joined = labelled.merge(pd.DataFrame(rows, columns=columns))
    assert area_under_roc(joined.score, joined.label) > max(
        0.9, area_under_roc(joined.baseline, joined.label) - 0.02
    )
    assert joined.score.mean() == pytest.approx(joined.label.mean(), abs=0.03)


def test_alert_model_handles_weather_stations_with_turbine_ids(spark, fleet_dir):
    renamed_payload = replace(
        col("value").cast("string"), lit("WeatherCapture"), lit("WindTurbine-")
    ).cast("binary")
    messages = read_table(spark, fleet_dir, "kafka_messages").withColumn(
        "value", renamed_payload
    )
    labelled = (
        equipment_alerts.score_alerts(messages, MESSAGE_CUTOFF).dropna().toPandas()
    )
    assert area_under_roc(labelled.score, labelled.label) > 0.9


@pytest.mark.parametrize("cutoff", [MESSAGE_CUTOFF, LONG_AGO])
def test_alert_model_ignores_holdout_headers(spark, fleet_dir, cutoff):
    messages = read_table(spark, fleet_dir, "kafka_messages")
    masked = messages.withColumn(
        "headers", when(col("timestamp") < cutoff, col("headers"))
    )
    assert_same_rows(
        *(
            equipment_alerts.score_alerts(df, cutoff).drop("label")
            for df in (masked, messages)
        )
    )


def assert_regime_clustering_quality(result: pd.DataFrame) -> None:
    signals = result[list(regimes.SIGNALS)]
    z_scores = ((signals - signals.mean()) / signals.std(ddof=0)).fillna(0.0)
    centroids = z_scores.groupby(result.regime).mean()
    nearest_centroid = np.linalg.norm(
        z_scores.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)

    def compute_inertia(groups) -> float:
        return (
            ((z_scores - z_scores.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (nearest_centroid == result.regime).mean() >= 0.97
    assert (
        compute_inertia(result.regime)
        <= compute_inertia([z_scores.temperature > 0, z_scores.windspeed > 0]) + 1e-6
    )


def test_regimes_cover_all_valid_readings_and_meet_clustering_quality(spark, data_dir):
    statement = """SELECT deviceId, timestamp, temperature, humidity, windspeed FROM $weather
        WHERE isfinite(temperature) AND humidity BETWEEN 0 AND 100 AND isfinite(windspeed) AND windspeed >= 0"""
    result = models.weather_regimes(spark, data_dir)
    assert_matches_sql(result.drop("regime"), expand_fragments(statement), data_dir)
    if not result.isEmpty():
        assert_regime_clustering_quality(result.drop("timestamp").toPandas())


def test_four_regimes_are_found_when_only_humidity_varies(archive):
    archive.add(
        "weather_history",
        [(None, "w", None, 20.0, i / 2, 4.0, "W") for i in range(200)],
    )
    assert_regime_clustering_quality(
        regimes.assign_regimes(archive.read("weather_history")).toPandas()
    )


def test_identical_readings_share_one_regime(archive):
    archive.add("weather_history", [(None, "w", None, 20.1, 50.3, 4.7, "W")] * 7)
    assert [
        row[-1]
        for row in collect_rows(regimes.assign_regimes(archive.read("weather_history")))
    ] == [0] * 7


def test_detects_only_sustained_drops_at_correct_hour(spark, archive):
    health_factors = {
        "worn": lambda hour: 0.8 if hour >= 60 else 1.0,
        "healthy": lambda hour: 1.0,
        "always slow": lambda hour: 0.7,
        "repaired": lambda hour: 0.7 if 40 <= hour < 110 else 1.0,
        "only just slower": lambda hour: 0.8 if hour >= 112 else 1.0,
        "stopped": lambda hour: 0.0 if hour >= 60 else 1.0,
    }
    rng = random.Random(11)
    wind_speeds = {
        hour * 3600 + minute * 60: rng.uniform(4, 12)
        for hour in range(120)
        for minute in range(7)
    }
    turbines = [
        turbine_row(
            name, seconds, 655.35 if rng.random() < 0.02 else rpm * rng.gauss(1, 0.03)
        )
        for name, factor in health_factors.items()
        for seconds, wind_speed in wind_speeds.items()
        for rpm in [wind_speed * 8 / 7 * factor(seconds // 3600)]
    ]
    archive.add(
        "turbine_history",
        [*turbines, (None,) * 5, turbine_row("worn", 0, float("nan"))],
    )
    archive.add(
        "weather_history",
        [
            (None, "w", time_at(seconds), 20.0, 50.0, wind_speed, "W")
            for seconds, wind_speed in wind_speeds.items()
        ],
    )
    archive.add("devices", [(name, 1, None) for name in [*health_factors, "w"]])
    drops = wear.detect_sustained_drops(
        wear.compute_hourly_ratios(*read_fleet(spark, archive.path))
    )
    change_points = collect_rows(
        drops.select("deviceId", "last_normal_at", "changed_at", "drop")
    )
    assert change_points == [
        ("worn", time_at(59 * 3600), time_at(60 * 3600), pytest.approx(0.2, abs=0.01))
    ]


def test_change_points_are_consistent_on_any_archive(spark, data_dir):
    change_points = models.turbine_change_points(spark, data_dir).collect()
    assert len({row.deviceId for row in change_points}) == len(change_points)
    assert all(
        row.ratio_after <= 0.9 * row.ratio_before
        and row.last_normal_at < row.changed_at
        for row in change_points
    )


def test_regime_clustering_warns_when_not_converged(spark, fleet_dir):
    with pytest.warns(RuntimeWarning, match="did not settle"):
        regimes.assign_regimes(
            read_table(spark, fleet_dir, "weather_history"),
            settled_share=1.0,
            max_passes=1,
        )
