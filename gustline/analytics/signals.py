"""Reports on key-value signal rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from gustline.functions.numbers import parse_number
from gustline.functions.times import utc_date


def daily_signal_statistics(signals: DataFrame) -> DataFrame:
    """Compute counts and numeric min, mean and max per device, key and day. Keys need not be known in advance."""
    return (
        signals.withColumn("number", parse_number("value"))
        .groupBy("deviceId", "key", utc_date("timestamp").alias("date"))
        .agg(
            count("*").alias("n"),
            count("number").alias("n_numeric"),
            F.min("number").alias("min_value"),
            avg("number").alias("avg_value"),
            F.max("number").alias("max_value"),
        )
    )
