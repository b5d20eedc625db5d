"""Specs for all lake tables: bronze for raw data, silver for validated or reshaped readings, gold for statistics."""

from dataclasses import replace

from gustline.schemas import (
    HUB_ENVELOPE,
    KAFKA_ENVELOPE,
    MESSAGE_KEY_DDL,
    READING_FIELDS,
    TURBINE_SIGNALS,
    WEATHER_SIGNALS,
    reading_ddl,
)
from gustline.storage.definition import TableSpec

_TURBINE = f"date date, {reading_ddl(('timestamp', 'deviceId', *TURBINE_SIGNALS))}"
_WEATHER = f"date date, {reading_ddl(('deviceId', 'timestamp', *WEATHER_SIGNALS))}"
_WINDOW = "window_start timestamp, window_end timestamp"
_WINDOW_COUNT = f"deviceId string, {_WINDOW}, n bigint"
# Partition column holding the number of hours since the Unix epoch.
_HOUR = "hour bigint"

# Per-device tables are sharded so that a batch rewrites only the shards it updates. Use roughly one shard
# per 10,000 devices. The shard count is part of the table definition and cannot be changed later.
DEVICE_SHARDS = 64


def with_shards(spec: TableSpec, num_shards: int) -> TableSpec:
    """Return a copy of the spec partitioned into `num_shards` shards."""
    return replace(
        spec,
        columns=f"{spec.columns}, shard_of_{num_shards} int",
        partition=f"shard_of_{num_shards}",
    )


IOT_RAW = TableSpec("bronze", "iot_raw", f"{KAFKA_ENVELOPE}, date date")
TURBINE_RAW = TableSpec("bronze", "turbine_raw", _TURBINE)
WEATHER_RAW = TableSpec("bronze", "weather_raw", _WEATHER)
# The same two tables, with extra columns identifying each row's batched message and its position in that message.
BATCHED_TURBINE_RAW = replace(
    TURBINE_RAW, columns=f"{MESSAGE_KEY_DDL}, position int, {_TURBINE}"
)
BATCHED_WEATHER_RAW = replace(
    WEATHER_RAW, columns=f"{MESSAGE_KEY_DDL}, position int, {_WEATHER}"
)
QUARANTINE = TableSpec(
    "bronze", "quarantine", f"{HUB_ENVELOPE}, reason string, date date"
)

DEVICES = TableSpec(
    "silver", "devices", "deviceId string, site_id bigint, model string", partition=None
)
TURBINE_CLEAN = TableSpec(
    "silver",
    "turbine_clean",
    "deviceId string, timestamp timestamp, date date, rpm double, angle double, n_copies bigint",
)
TURBINE_REJECTED = TableSpec(
    "silver", "turbine_rejected", f"{_TURBINE}, reason string", partition=None
)
TURBINE_LATE = TableSpec(
    "silver",
    "turbine_late",
    f"{reading_ddl(('timestamp', 'deviceId', *TURBINE_SIGNALS))}, {_WINDOW}, watermark timestamp",
    partition=None,
)
SIGNAL_ROWS = TableSpec(
    "silver",
    "signals",
    "deviceType string, deviceId string, timestamp timestamp, key string, value string, date date",
)
UNIQUE_READINGS = TableSpec(
    "silver",
    "unique_readings",
    f"sender string, {reading_ddl(READING_FIELDS)}, digest binary, date date",
)
LATEST_SIGNALS = TableSpec(
    "silver",
    "latest_signals",
    "deviceId string, key string, timestamp timestamp, value string",
    partition=None,
)
TURBINE_POINTS = TableSpec(
    "silver",
    "turbine_points",
    f"{reading_ddl(('deviceId', 'timestamp', 'rpm'))}, {_HOUR}",
    "hour",
)
WEATHER_POINTS = TableSpec(
    "silver",
    "weather_points",
    f"{reading_ddl(('deviceId', 'timestamp', 'temperature', 'windspeed'))}, {_HOUR}",
    "hour",
)
PARTIAL_SESSIONS = TableSpec(
    "silver",
    "session_pieces",
    "deviceId string, started_at timestamp, ended_at timestamp, n bigint, date date",
)
_FLAG = f"deviceId string, alert string, logged_at timestamp, {MESSAGE_KEY_DDL}, raised boolean"
ALERT_FLAGS = TableSpec("silver", "alert_flags", f"{_FLAG}, date date")
ALERT_STATES = TableSpec("silver", "alert_states", _FLAG, partition=None)
RAISED_ALERTS = TableSpec(
    "silver",
    "raised_alerts",
    f"{MESSAGE_KEY_DDL}, alert string, date date, enqueued_at timestamp, sender string, {reading_ddl(READING_FIELDS)}",
)
ALERT_EVIDENCE = TableSpec(
    "silver",
    "alert_evidence",
    f"{MESSAGE_KEY_DDL}, logged_at timestamp, sender string, deviceId string, "
    "is_alert boolean, temperature double, date date",
)

DEVICE_COUNTS = TableSpec(
    "gold", "device_counts", "deviceId string, n bigint", partition=None
)
PARTIAL_WINDOW_COUNTS = TableSpec(
    "gold", "window_count_parts", f"{_WINDOW_COUNT}, date date"
)
CLOSED_WINDOW_COUNTS = TableSpec(
    "gold", "closed_window_counts", f"{_WINDOW_COUNT}, date date"
)
ON_TIME_COUNTS = TableSpec("gold", "on_time_counts", f"{_WINDOW_COUNT}, date date")
OPEN_WINDOWS = TableSpec(
    "gold", "open_windows", f"{_WINDOW_COUNT}, newest timestamp", partition=None
)
TURBINE_HOURLY = TableSpec(
    "gold",
    "turbine_hourly",
    "deviceId string, hour_start timestamp, n bigint, n_rpm bigint, min_rpm double, avg_rpm double, "
    f"max_rpm double, avg_angle double, sum_rpm double, n_angle bigint, sum_angle double, {_HOUR}",
    "hour",
)
TURBINE_SITE_HOURLY = TableSpec(
    "gold",
    "turbine_site_hourly",
    "deviceId string, hour_start timestamp, site_id bigint, n_points bigint, avg_rpm double, "
    f"n_weather bigint, avg_temperature double, avg_windspeed double, {_HOUR}",
    "hour",
)
TURBINE_BASELINES = TableSpec(
    "gold",
    "turbine_habits",
    "deviceId string, n_train bigint, mean_rpm double, mean_angle double, sd_rpm double, sd_angle double, r double",
    partition=None,
)
TURBINE_ANOMALIES = TableSpec(
    "gold",
    "turbine_anomalies",
    f"{reading_ddl(('deviceId', 'timestamp', *TURBINE_SIGNALS))}, score double, date date",
)
PARTIAL_WIND_STATS = TableSpec(
    "gold",
    "wind_parts",
    "deviceId string, minute_start timestamp, n bigint, sum_windspeed double, gust double, date date",
)
LATENCY_BY_MINUTE = TableSpec(
    "gold",
    "latency_by_minute",
    "minute_start timestamp, n bigint, n_measured bigint, n_slow bigint, "
    "max_device_latency_ms bigint, max_ingest_latency_ms bigint, date date",
)
ALERT_TRANSITIONS = TableSpec(
    "gold",
    "alert_transitions",
    f"{MESSAGE_KEY_DDL}, alert string, deviceId string, timestamp timestamp, raised boolean, date date",
)
ALERT_VERDICTS = TableSpec(
    "gold",
    "alert_verdicts",
    f"{MESSAGE_KEY_DDL}, sender string, deviceId string, n_weather bigint, max_temperature double, "
    "confirmed boolean, logged_at timestamp, date date",
)
