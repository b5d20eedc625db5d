"""Route messages by their temperature field or by matching them against device schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from gustline.functions.columns import all_not_null
from gustline.functions.numbers import is_finite
from gustline.functions.payloads import is_json_object
from gustline.functions.signals import TURBINE_TYPE, WEATHER_TYPE
from gustline.functions.times import utc_date
from gustline.operators.decode import with_reading
from gustline.schemas import (
    MESSAGE_KEY,
    READING_TYPES,
    TURBINE_SIGNALS,
    WEATHER_SIGNALS,
)


def is_turbine_row() -> Column:
    """Check for a missing temperature, which only stations report. This heuristic also matches malformed messages."""
    return col("temperature").isNull()


def type_by_temperature() -> Column:
    """Infer the device type using the `is_turbine_row` heuristic."""
    return when(is_turbine_row(), TURBINE_TYPE).otherwise(WEATHER_TYPE)


def turbine_rows(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return readings without a temperature, selecting `keep` followed by the turbine table's columns."""
    turbines = readings.filter(is_turbine_row())
    return turbines.select(*keep, "date", "timestamp", "deviceId", *TURBINE_SIGNALS)


def weather_rows(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return readings with a temperature, selecting `keep` followed by the weather table's columns."""
    weather = readings.filter(~is_turbine_row())
    return weather.select(*keep, "date", "deviceId", "timestamp", *WEATHER_SIGNALS)


@dataclass(frozen=True)
class DeviceSchema:
    """A device type, the `signals` it requires besides timestamp and device ID, and its bronze table.

    `optional` signals are stored when present. `types` gives the SQL type of each signal that is not built in.
    """

    name: str
    signals: Sequence[str]
    table: str
    optional: Sequence[str] = ()
    types: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if (
            untyped := {*self.signals, *self.optional}
            - READING_TYPES.keys()
            - self.types.keys()
        ):
            raise ValueError(
                f"the schema {self.name} needs types for {', '.join(sorted(untyped))}"
            )

    @property
    def field_types(self) -> dict[str, str]:
        """The SQL type of each stored field."""
        all_types = {**self.types, **READING_TYPES}
        return {
            name: all_types[name]
            for name in ("timestamp", "deviceId", *self.signals, *self.optional)
        }

    def matches(self) -> Column:
        """Check that the timestamp, device ID and required signals are non-null and, if floating-point, finite."""
        required = (
            (name, dtype)
            for name, dtype in self.field_types.items()
            if name not in self.optional
        )
        checks = (
            is_finite(name) if dtype in ("double", "float") else all_not_null(name)
            for name, dtype in required
        )
        return reduce(and_, checks)


# In order of precedence.
DEVICE_SCHEMAS = (
    DeviceSchema(WEATHER_TYPE, WEATHER_SIGNALS, "weather_raw"),
    DeviceSchema(TURBINE_TYPE, TURBINE_SIGNALS, "turbine_raw"),
)


def type_by_schema(schemas: Sequence[DeviceSchema] = DEVICE_SCHEMAS) -> Column:
    """Return the name of the first schema that a reading matches, or null if none does."""
    return coalesce(*(when(schema.matches(), schema.name) for schema in schemas))


def to_quarantine_rows(readings: DataFrame, reason: Column) -> DataFrame:
    """Convert messages to the quarantine table's schema, with the raw payload, reason and arrival date."""
    return readings.select(
        *MESSAGE_KEY,
        col("logged_at").alias("enqueued_at"),
        "sender",
        col("payload").alias("body"),
        reason.alias("reason"),
        utc_date("logged_at").alias("date"),
    )


def find_messages_without_device_id(messages: DataFrame) -> DataFrame:
    """Return messages without a device ID as quarantine rows with the reason `empty`, `not_object` or `no_device`."""
    reason = (
        when(coalesce(octet_length("payload"), lit(0)) == 0, "empty")
        .when(is_json_object("payload"), "no_device")
        .otherwise("not_object")
    )
    return to_quarantine_rows(
        with_reading(messages, ["deviceId"]).filter(col("deviceId").isNull()), reason
    )
