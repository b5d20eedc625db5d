"""Queries that stream archived messages through an ingestion job and return its output tables."""

import datetime
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from gustline import routes
from gustline.maintenance.replay import replay_sources
from gustline.schemas import MESSAGE_KEY, READING_FIELDS
from gustline.sources.inputs import Inputs, read_table, stream_in_batches
from gustline.storage import specs
from gustline.storage.definition import TableSpec
from gustline.storage.files import BATCH_BYTES
from gustline.storage.lake import Lake
from gustline.streaming import flows, ingest
from gustline.streaming.counts import running_counts, start_device_counts
from gustline.streaming.runner import await_all


def stacked(
    lake: Lake,
    tables: Iterable[TableSpec] = (specs.TURBINE_RAW, specs.WEATHER_RAW),
    columns: str = "*",
) -> DataFrame:
    """Union catalog tables, adding the table name as `target` and filling missing columns with nulls."""
    statements = (
        f"SELECT '{spec.name}' AS target, {columns} FROM {lake.table_name(spec)}"
        for spec in tables
    )
    dfs = map(lake.spark.sql, statements)
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _ingest_to_bronze(spark: SparkSession, inputs: Inputs, source: str) -> DataFrame:
    lake = Lake.temporary(spark, "bronze")
    ingest.start_bronze_ingest(
        stream_in_batches(spark, inputs, source), lake
    ).awaitTermination()
    return stacked(lake).select("target", "date", *READING_FIELDS)


def hub_ingest_to_bronze(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Ingest the event-hub messages and return both bronze tables. For live data, use `gustline stream bronze`."""
    return _ingest_to_bronze(spark, inputs, "hub_events")


def kafka_ingest_to_bronze(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Ingest the Kafka messages and return both bronze tables. For live data, use `gustline stream bronze`."""
    return _ingest_to_bronze(spark, inputs, "kafka_messages")


def batched_ingest_to_bronze(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Explode and ingest the batched messages and return both bronze tables."""
    lake = Lake.temporary(spark, "batched")
    ingest.start_batched_ingest(
        stream_in_batches(spark, inputs, "batched_messages"), lake
    ).awaitTermination()
    bronze_df = stacked(lake, (specs.BATCHED_TURBINE_RAW, specs.BATCHED_WEATHER_RAW))
    return bronze_df.select(*MESSAGE_KEY, "position", "target", "date", *READING_FIELDS)


def schema_routed_ingest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Route the Kafka messages by schema and return the device and quarantine tables."""
    lake = Lake.temporary(spark, "routed")
    ingest.start_routed_ingest(
        stream_in_batches(spark, inputs, "kafka_messages"), lake
    ).awaitTermination()
    routed_df = stacked(lake, routes.build_schema_route().tables)
    return routed_df.select(*MESSAGE_KEY, "target", "deviceType", *READING_FIELDS)


def shared_bronze_ingest(
    spark: SparkSession, inputs: Inputs, date: datetime.date = datetime.date(2025, 7, 9)
) -> DataFrame:
    """Ingest three routes concurrently, run a streaming count, replay `date` and return both bronze tables."""
    lake = Lake.temporary(spark, "shared")
    source_routes = {
        "hub_events": routes.BY_TEMPERATURE,
        "kafka_messages": routes.build_schema_route(),
        "batched_messages": routes.BATCHED,
    }
    streams = {name: stream_in_batches(spark, inputs, name) for name in source_routes}
    await_all(
        [
            ingest.start_fan_out(streams[name], route, lake, name, every=None)
            for name, route in source_routes.items()
        ]
    )
    start_device_counts(
        lake.open(specs.TURBINE_RAW).follow(BATCH_BYTES), lake
    ).awaitTermination()
    replay_sources(
        [
            (read_table(spark, inputs, name), route)
            for name, route in source_routes.items()
        ],
        lake,
        date,
    )
    return stacked(lake).select("target", "date", *READING_FIELDS)


def raw_landing_split(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count rows per date in the landing table and in the bronze tables that a second stream derives from it."""
    lake = Lake.temporary(spark, "landing")
    flows.run_landing_and_split(
        stream_in_batches(spark, inputs, "kafka_messages"), lake
    )
    combined_df = stacked(lake, (specs.IOT_RAW, specs.TURBINE_RAW, specs.WEATHER_RAW))
    return combined_df.groupBy("target", "date").agg(count("*").alias("n"))


def hub_to_live_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return running counts per device, streamed from the turbine table during event-hub ingestion."""
    lake = Lake.temporary(spark, "live_counts")
    flows.run_live_counts(stream_in_batches(spark, inputs, "hub_events"), lake)
    return running_counts(lake)


def stream_decoded_bodies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview the event-hub stream with message bodies decoded as text."""
    lake = Lake.temporary(spark, "preview")
    ingest.start_hub_preview(
        stream_in_batches(spark, inputs, "hub_events"), lake
    ).awaitTermination()
    return spark.table(f"{lake.database}.hub_preview")


def kafka_envelope_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview the Kafka stream with payloads as text and the enqueued time decoded."""
    lake = Lake.temporary(spark, "preview")
    ingest.start_kafka_preview(
        stream_in_batches(spark, inputs, "kafka_messages"), lake
    ).awaitTermination()
    return spark.table(f"{lake.database}.kafka_preview")
