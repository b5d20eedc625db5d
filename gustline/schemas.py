"""Schemas for device payloads and input tables."""

from collections.abc import Iterable, Mapping

# Both device types share one wide payload schema; fields that a device does not send are null.
READING_TYPES = {
    "timestamp": "timestamp",
    "deviceId": "string",
    "temperature": "double",
    "humidity": "double",
    "windspeed": "double",
    "winddirection": "string",
    "rpm": "double",
    "angle": "double",
}
READING_FIELDS = tuple(READING_TYPES)
WEATHER_SIGNALS = ("temperature", "humidity", "windspeed", "winddirection")
TURBINE_SIGNALS = ("rpm", "angle")
SIGNALS = WEATHER_SIGNALS + TURBINE_SIGNALS

# Partition and offset uniquely identify a message in the hub's log.
MESSAGE_KEY = ("partition_id", "msg_offset")
MESSAGE_KEY_DDL = "partition_id bigint, msg_offset bigint"

HEADERS_TYPE = "array<struct<key: string, value: binary>>"
BATCH_ENVELOPE = f"{MESSAGE_KEY_DDL}, timestamp timestamp, sender string, value binary"
KAFKA_ENVELOPE = f"{BATCH_ENVELOPE}, headers {HEADERS_TYPE}"
HUB_ENVELOPE = f"{MESSAGE_KEY_DDL}, enqueued_at timestamp, sender string, body binary"
# Live event-hub messages also have the properties that the device set; archived ones do not.
LIVE_HUB_ENVELOPE = f"{HUB_ENVELOPE}, properties map<string, string>"

_TURBINE_HISTORY = (
    "date date, timestamp timestamp, deviceid string, rpm double, angle double"
)

INPUT_TABLES = {
    "kafka_messages": KAFKA_ENVELOPE,
    "hub_events": HUB_ENVELOPE,
    "batched_messages": BATCH_ENVELOPE,
    "turbine_history": _TURBINE_HISTORY,
    "turbine_arrivals": f"arrived_at timestamp, {_TURBINE_HISTORY}",
    "weather_history": (
        "date date, deviceid string, timestamp timestamp, "
        "temperature double, humidity double, windspeed double, winddirection string"
    ),
    "signal_history": "devicetype string, deviceid string, timestamp timestamp, key string, value string",
    "sensor_samples": (
        "site_id bigint, message_no bigint, sampled_at timestamp, "
        "temperature double, humidity double, winddirection string"
    ),
    "devices": "deviceid string, site_id bigint, model string",
}


def reading_ddl(
    fields: Iterable[str], field_types: Mapping[str, str] = READING_TYPES
) -> str:
    """Build the DDL schema string for the given payload fields, preserving their order."""
    return ", ".join(f"{field} {field_types[field]}" for field in fields)
