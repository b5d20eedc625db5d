"""Convert between wide readings and key-value (long) format with one signal per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gustline.functions.columns import all_not_null
from gustline.functions.numbers import normalize_double_text, parse_number
from gustline.functions.signals import infer_device_type
from gustline.schemas import READING_TYPES, SIGNALS


def to_key_value(readings: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null signal. Values share a column, so numbers are cast losslessly to strings."""
    stringified = readings.select(
        infer_device_type("deviceId").alias("deviceType"),
        "deviceId",
        "timestamp",
        *(col(signal).cast("string") for signal in SIGNALS),
    )
    unpivoted = stringified.unpivot(
        ["deviceType", "deviceId", "timestamp"], list(SIGNALS), "key", "value"
    )
    is_number = col("key").isin(
        [signal for signal in SIGNALS if READING_TYPES[signal] == "double"]
    )
    value = when(is_number, normalize_double_text("value")).otherwise(col("value"))
    return unpivoted.filter(all_not_null("value")).withColumn("value", value)


def to_wide(signals: DataFrame) -> DataFrame:
    """Pivot to one typed reading per device and timestamp. Conflicts take the maximum; invalid values become null."""
    valid_df = signals.filter(all_not_null("deviceId", "timestamp")).filter(
        col("key").isin(*SIGNALS)
    )
    typed_value = {"double": parse_number("value"), "string": col("value")}
    columns = (
        F.max(when(col("key") == name, typed_value[READING_TYPES[name]])).alias(name)
        for name in SIGNALS
    )
    return valid_df.groupBy("deviceId", "timestamp").agg(*columns)
