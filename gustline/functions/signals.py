"""Domain rules for the fleet: device naming, the alert threshold, valid ranges and turbine physics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    create_map,
    isnan,
    lit,
    pmod,
    try_element_at,
    when,
)

from gustline.functions.columns import as_column

# Device types and their device ID prefixes.
TURBINE_TYPE = "turbine_v1"
WEATHER_TYPE = "atmospheric_v1"
TURBINE_PREFIX = "WindTurbine-"
STATION_PREFIX = "WeatherCapture"

# Number of turbines that a gateway polls in round-robin order.
TURBINES_PER_SITE = 10

# Temperature in degrees Celsius above which a device raises an alert.
ALERT_TEMPERATURE = 30

# Seconds between a weather station's messages.
STATION_INTERVAL = 3

# Rotor constants: ratio of blade tip speed to wind speed, and metres that a tip travels per revolution.
TIP_SPEED_RATIO = 6
ROTOR_CIRCUMFERENCE = 315

# Degrees added to the blade angle for each wind direction.
ANGLE_OFFSETS = {"NW": -1, "W": 0, "SW": 1}


def is_turbine(device_id: Column | str) -> Column:
    """Check whether a device ID has the turbine prefix (case- and whitespace-sensitive)."""
    return as_column(device_id).startswith(TURBINE_PREFIX)


def is_station(device_id: Column | str) -> Column:
    """Check whether a device ID has the weather station prefix (case- and whitespace-sensitive)."""
    return as_column(device_id).startswith(STATION_PREFIX)


def infer_device_type(device_id: Column | str) -> Column:
    """Infer the device type from the device ID prefix; return null for an unknown prefix."""
    return when(is_turbine(device_id), TURBINE_TYPE).when(
        is_station(device_id), WEATHER_TYPE
    )


def exceeds_alert_temperature(temperature: Column | str) -> Column:
    """Check whether the alert threshold is exceeded, excluding NaN because Spark orders it above every number."""
    temperature = as_column(temperature)
    return (temperature > ALERT_TEMPERATURE) & ~isnan(temperature)


def is_valid_speed(speed: Column | str) -> Column:
    """Check that a wind or rotor speed is finite and non-negative; sensors report errors as negative values or NaN."""
    speed = as_column(speed)
    return (speed >= 0) & (speed < float("inf"))


def is_valid_angle(angle: Column | str) -> Column:
    """Check that a blade angle is between -360 and 360 degrees."""
    return as_column(angle).between(-360, 360)


def is_valid_humidity(humidity: Column | str) -> Column:
    """Check that humidity is between 0 and 100 percent."""
    return as_column(humidity).between(0, 100)


def speed_or_null(speed: Column | str) -> Column:
    """Replace invalid speeds with null so that aggregates ignore them."""
    return when(is_valid_speed(speed), as_column(speed))


def expected_rpm(wind_speed: Column | str, units_per_metre: int = 1) -> Column:
    """Compute the rotor RPM of a healthy turbine at `wind_speed / units_per_metre` metres per second."""
    metres_per_minute = 60 * as_column(wind_speed) / units_per_metre
    return metres_per_minute * TIP_SPEED_RATIO / ROTOR_CIRCUMFERENCE


def angle_offset(direction: Column | str) -> Column:
    """Look up the blade angle offset for a wind direction; return null if none is defined."""
    offsets = create_map(
        *(lit(item) for entry in ANGLE_OFFSETS.items() for item in entry)
    )
    return try_element_at(offsets, as_column(direction))


def round_robin_turbine(message_no: Column | str) -> Column:
    """Derive the turbine ID from a message number, following the gateway's round-robin polling order."""
    return concat(
        lit(TURBINE_PREFIX), pmod(message_no, lit(TURBINES_PER_SITE)).cast("string")
    )
