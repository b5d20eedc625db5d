"""Queries on stored readings: turbines, weather, key-value signals and raw sensor samples."""

from pyspark.sql import DataFrame, SparkSession

from gustline.analytics import signals, sites, turbines, weather
from gustline.operators import encode, reshape
from gustline.sources.inputs import Inputs, read_fleet, read_table


def derive_signals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Derive the turbine signals that gateways compute from their sensor samples."""
    return encode.derive_signals(read_table(spark, inputs, "sensor_samples"))


def encode_messages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Re-encode the turbine and weather histories as device messages."""
    fleet = read_fleet(spark, inputs)
    return encode.encode_messages(fleet.turbines, fleet.weather)


def key_value_to_wide(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Pivot key-value rows back into typed readings."""
    return reshape.to_wide(read_table(spark, inputs, "signal_history"))


def signal_daily_stats(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute daily statistics per device and signal."""
    return signals.daily_signal_statistics(read_table(spark, inputs, "signal_history"))


def weather_alerts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Add an alert flag to each weather reading."""
    return weather.flag_alerts(read_table(spark, inputs, "weather_history"))


def weather_hourly(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate weather readings per station and hour."""
    return weather.hourly_summary(read_table(spark, inputs, "weather_history"))


def wind_rose(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each station's wind distribution by direction and speed band."""
    return weather.wind_rose(read_table(spark, inputs, "weather_history"))


def weather_completeness(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure the daily completeness of each station's readings."""
    return weather.daily_completeness(read_table(spark, inputs, "weather_history"))


def heat_episodes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect high-temperature episodes at each station."""
    return weather.heat_episodes(read_table(spark, inputs, "weather_history"))


def smoothed_temperature(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Smooth each station's temperature over its full history."""
    return weather.smoothed_temperature(read_table(spark, inputs, "weather_history"))


def windowed_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count turbine rows per device and ten-second window in batch mode."""
    return turbines.window_counts(read_table(spark, inputs, "turbine_history"))


def rolling_rpm(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Add rotor speed statistics over a trailing five-minute window to each turbine reading."""
    return turbines.rolling_rpm(read_table(spark, inputs, "turbine_history"))


def stuck_sensors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect periods in which the reported rotor speed does not change."""
    return turbines.stuck_sensors(read_table(spark, inputs, "turbine_history"))


def resample_turbine(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resample rotor speeds at ten-second intervals."""
    return turbines.resample_rpm(read_table(spark, inputs, "turbine_history"))


def sample_per_turbine(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return a deterministic sample of twenty readings per turbine."""
    return turbines.sample_per_device(read_table(spark, inputs, "turbine_history"))


def clipped_rpm_baseline(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each turbine's baseline rotor speed, excluding outliers."""
    return turbines.baseline_rpm(read_table(spark, inputs, "turbine_history"))


def device_roll_call(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile the device registry with the devices that report data."""
    return sites.device_status(*read_fleet(spark, inputs))


def turbine_weather_asof(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """As-of join each turbine reading to the latest weather reading at its site."""
    return sites.with_latest_weather(*read_fleet(spark, inputs))


def site_daily_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the daily report per site, with site and fleet totals."""
    return sites.daily_report(*read_fleet(spark, inputs))


def rpm_wind_curve(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize rotor speed by wind speed for each turbine model."""
    return sites.rpm_wind_curve(*read_fleet(spark, inputs))


def underperforming_turbines(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the three turbines per site with the lowest rotor speed relative to wind speed."""
    return sites.slowest_turbines(*read_fleet(spark, inputs))
