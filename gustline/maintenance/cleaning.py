"""Validate data and store valid and rejected records separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from gustline.functions.signals import is_valid_angle, is_valid_speed, is_turbine
from gustline.functions.times import utc_date
from gustline.operators.route import find_messages_without_device_id
from gustline.schemas import MESSAGE_KEY
from gustline.storage.lake import Lake
from gustline.storage.merge import overwrite, upsert
from gustline.storage.specs import QUARANTINE, TURBINE_CLEAN, TURBINE_REJECTED


def rejection_reason() -> Column:
    """Return the name of the first check that a turbine row fails, or null for a valid row."""
    checks = {
        "not_a_turbine": is_turbine("deviceId"),
        "no_timestamp": col("timestamp").isNotNull(),
        "bad_rpm": is_valid_speed("rpm"),
        "bad_angle": is_valid_angle("angle"),
    }
    return coalesce(
        *(when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items())
    )


def get_valid_readings(turbines: DataFrame) -> DataFrame:
    """Deduplicate valid readings by device and timestamp, keeping the highest rpm and counting the source rows."""
    return (
        turbines.filter(rejection_reason().isNull())
        .groupBy("deviceId", "timestamp")
        .agg(
            F.max(struct("rpm", "angle")).alias("signals"), count("*").alias("n_copies")
        )
        .select(
            "deviceId",
            "timestamp",
            utc_date("timestamp").alias("date"),
            "signals.*",
            "n_copies",
        )
    )


def clean_turbines(turbines: DataFrame, lake: Lake) -> None:
    """Rebuild `turbine_clean` and `turbine_rejected`, which together account for every input row."""
    rejected = turbines.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )
    overwrite(lake.create(TURBINE_REJECTED), rejected)
    overwrite(lake.create(TURBINE_CLEAN), get_valid_readings(turbines))


def quarantine_missing_device_ids(messages: DataFrame, lake: Lake) -> None:
    """Upsert messages without a device ID into `quarantine` by message key, preserving their raw bytes."""
    upsert(
        lake.create(QUARANTINE), find_messages_without_device_id(messages), MESSAGE_KEY
    )
