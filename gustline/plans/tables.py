"""Queries that write archived rows to tables, run table maintenance and read the results through the catalog."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_catalog

from gustline.maintenance.backfill import READING_KEY, merge_uploads
from gustline.maintenance.cleaning import clean_turbines, quarantine_missing_device_ids
from gustline.maintenance.loading import load_histories
from gustline.maintenance.migration import migrate
from gustline.operators.joins import join_summary
from gustline.plans.ingest import stacked
from gustline.schemas import READING_FIELDS
from gustline.sources.inputs import Inputs, read_table, stream_in_batches
from gustline.storage import specs
from gustline.storage.definition import Storage, TableSpec
from gustline.storage.lake import Lake
from gustline.storage.table import Table
from gustline.streaming.ingest import start_bronze_ingest


def _write_and_register(lake: Lake, spec: TableSpec, df: DataFrame) -> Table:
    """Write date-partitioned Parquet to the lake with the standard Spark writer and register it as a table."""
    df.write.partitionBy("date").parquet(lake.path(spec.layer, spec.name))
    return lake.open(spec)


def bronze_date_scan(
    spark: SparkSession,
    inputs: Inputs,
    first: datetime.date = datetime.date(2025, 6, 28),
    last: datetime.date = datetime.date(2025, 7, 2),
) -> DataFrame:
    """A range of dates of the registered weather table, by SQL that opens no file of any other date."""
    table = _write_and_register(
        Lake.temporary(spark, "scan"),
        specs.WEATHER_RAW,
        read_table(spark, inputs, "weather_history"),
    )
    return spark.sql(
        f"SELECT {', '.join(table.schema.names)} FROM {table.name} WHERE date BETWEEN :first AND :last",
        args={"first": first, "last": last},
    )


def bronze_catalog(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Register the turbine and weather histories and report their catalog, table names, dates and row counts."""
    lake = Lake.temporary(spark, "catalog")
    _write_and_register(
        lake, specs.TURBINE_RAW, read_table(spark, inputs, "turbine_history")
    )
    _write_and_register(
        lake, specs.WEATHER_RAW, read_table(spark, inputs, "weather_history")
    )
    return (
        stacked(lake)
        .groupBy(col("target").alias("table_name"), "date")
        .agg(count("*").alias("n"), F.max("timestamp").alias("last_timestamp"))
        .select(current_catalog().alias("catalog"), "*")
    )


def bronze_format_migration(
    spark: SparkSession,
    inputs: Inputs,
    old_format: str = "parquet",
    new_format: str = "orc",
) -> DataFrame:
    """Migrate both bronze tables to `new_format`, ingest more data and return each row with its file format."""
    lake = Lake.temporary(spark, "migration", Storage(old_format))
    load_histories(inputs, lake)
    for spec in (specs.TURBINE_RAW, specs.WEATHER_RAW):
        migrate(lake, spec.name, new_format)
    start_bronze_ingest(
        stream_in_batches(spark, inputs, "hub_events"), lake
    ).awaitTermination()
    bronze_df = stacked(
        lake, columns="substring_index(_metadata.file_name, '.', -1) AS format, *"
    )
    return bronze_df.select("target", "format", "date", *READING_FIELDS)


def quarantined_messages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Quarantine event-hub messages that have no device ID and return the quarantine table."""
    lake = Lake.temporary(spark, "quarantine")
    quarantine_missing_device_ids(read_table(spark, inputs, "hub_events"), lake)
    return lake.read(specs.QUARANTINE).drop("date")


def clean_turbine_readings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Validate the turbine history and return the cleaned table."""
    lake = Lake.temporary(spark, "clean")
    clean_turbines(read_table(spark, inputs, "turbine_history"), lake)
    return lake.read(specs.TURBINE_CLEAN)


def backfill_merge(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Upsert batched uploads into the turbine table and return its rows marked `kept`, `replaced` or `inserted`."""
    table = _write_and_register(
        Lake.temporary(spark, "backfill"),
        specs.TURBINE_RAW,
        read_table(spark, inputs, "turbine_history"),
    )
    changes_df = merge_uploads(table, read_table(spark, inputs, "batched_messages"))
    labeled_df = join_summary(table.read(), changes_df, READING_KEY, "left").fillna(
        {"change": "kept"}
    )
    return labeled_df.select(*table.schema.names, "change")
