"""Streaming anomaly detection for turbine readings, using baselines fitted periodically by a batch job."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.times import utc_date
from gustline.models.anomalies import fit_baselines, score_readings
from gustline.storage.lake import Lake
from gustline.storage.merge import overwrite
from gustline.storage.specs import TURBINE_ANOMALIES, TURBINE_BASELINES
from gustline.streaming.runner import start_foreach_batch


def write_baselines(turbines: DataFrame, lake: Lake) -> None:
    """Overwrite `turbine_habits` with baselines fitted to the given readings."""
    overwrite(lake.create(TURBINE_BASELINES), fit_baselines(turbines))


def start_anomaly_watch(
    turbines: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append readings that deviate from their turbine's baseline to `turbine_anomalies`.

    The baselines table must already exist. Updates made while the job runs apply from the next micro-batch.
    """
    baselines = lake.open(TURBINE_BASELINES)
    anomalies = lake.create(TURBINE_ANOMALIES)

    def process_batch(batch: DataFrame, label: str) -> None:
        baselines.register()
        anomalous = (
            score_readings(batch, baselines.read())
            .filter("anomalous")
            .withColumn("date", utc_date("timestamp"))
        )
        anomalies.append(anomalies.clustered(anomalous), label)

    readings = turbines.select("deviceId", "timestamp", "rpm", "angle")
    return start_foreach_batch(
        readings, process_batch, lake, anomalies.spec.name, every
    )
