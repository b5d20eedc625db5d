"""Reports on alert flags, which are sent in message headers and are not stored in the bronze tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from gustline.functions.columns import all_not_null
from gustline.functions.headers import EQUIPMENT_ALERT, WEATHER_ALERT, header_flag
from gustline.functions.numbers import is_finite
from gustline.functions.payloads import may_contain
from gustline.functions.signals import exceeds_alert_temperature
from gustline.functions.times import utc_date
from gustline.operators.decode import with_reading


def audit_weather_flags(messages: DataFrame) -> DataFrame:
    """Count, per device, how often the weather flag matches the alert rule applied to the reported temperature."""
    expected = exceeds_alert_temperature("temperature")
    actual = col("flag")
    candidates = messages.filter(may_contain("value", "temperature")).withColumn(
        "flag", header_flag(WEATHER_ALERT)
    )
    return (
        with_reading(candidates, ["deviceId", "temperature"])
        .filter(is_finite("temperature"))
        .groupBy("deviceId")
        .agg(
            count("*").alias("n"),
            count_if(actual == expected).alias("n_agree"),
            count_if(expected & ~actual).alias("n_missed"),
            count_if(~expected & actual).alias("n_spurious"),
            count_if(actual.isNull()).alias("n_no_flag"),
        )
    )


def daily_equipment_alerts(messages: DataFrame) -> DataFrame:
    """Count reports and equipment alerts per device and day, deduplicating messages by device and timestamp."""
    flagged = messages.withColumn("flag", header_flag(EQUIPMENT_ALERT)).filter(
        all_not_null("flag")
    )
    reports = (
        with_reading(flagged, ["timestamp", "deviceId"])
        .filter(all_not_null("timestamp", "deviceId"))
        .groupBy("deviceId", "timestamp")
        .agg(bool_or("flag").alias("is_alert"))
    )
    alert_time = when(col("is_alert"), col("timestamp"))
    return reports.groupBy("deviceId", utc_date("timestamp").alias("date")).agg(
        count("*").alias("n_reports"),
        count(alert_time).alias("n_alerts"),
        (count(alert_time) / count("*")).alias("alert_share"),
        F.min(alert_time).alias("first_alert"),
        F.max(alert_time).alias("last_alert"),
    )
