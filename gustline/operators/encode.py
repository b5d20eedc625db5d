"""Device-side encoding: derive signals from sensor samples and serialize readings as messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from gustline.functions.headers import WEATHER_ALERT
from gustline.functions.payloads import to_payload
from gustline.functions.signals import (
    angle_offset,
    expected_rpm,
    exceeds_alert_temperature,
    round_robin_turbine,
)
from gustline.functions.times import period_start
from gustline.schemas import TURBINE_SIGNALS, WEATHER_SIGNALS

# A gateway without an anemometer reports one tenth of the humidity as the wind speed.
HUMIDITY_PER_WINDSPEED = 10


def derive_signals(samples: DataFrame) -> DataFrame:
    """Derive the wind speed, rotor speed and blade angle a gateway reports for each raw sample, without validation."""
    windspeed = col("humidity") / HUMIDITY_PER_WINDSPEED
    return samples.select(
        "site_id",
        "message_no",
        "sampled_at",
        "winddirection",
        round_robin_turbine("message_no").alias("deviceId"),
        windspeed.alias("windspeed"),
        expected_rpm("humidity", HUMIDITY_PER_WINDSPEED).alias("rpm"),
        (windspeed + angle_offset("winddirection")).alias("angle"),
    )


def weather_alert() -> Column:
    """Return the alert flag that a station attaches to a reading; never null."""
    return coalesce(exceeds_alert_temperature("temperature"), lit(False))


def encode_messages(turbines: DataFrame, weather: DataFrame) -> DataFrame:
    """Serialize stored readings as device messages that can be replayed through ingestion."""

    def encode(
        df: DataFrame, kind: str, signals: tuple[str, ...], alert: Column
    ) -> DataFrame:
        return df.select(
            lit(kind).alias("kind"),
            "deviceId",
            period_start("timestamp", 1).alias("timestamp"),
            to_payload(signals).alias("value"),
            alert.cast("string").alias(WEATHER_ALERT),
        )

    turbine_messages = encode(turbines, "turbine", TURBINE_SIGNALS, lit(None))
    return turbine_messages.unionByName(
        encode(weather, "weather", WEATHER_SIGNALS, weather_alert())
    )
