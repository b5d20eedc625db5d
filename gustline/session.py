"""Spark session setup for the CLI.

These settings do not affect results; every function also works with a caller-provided session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this encoding stores the statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Payloads can reach 256 KB, so a batch of the default size could take 1 GB.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Recording the Python call site of every expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "gustline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; configure master, memory and catalog through `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
