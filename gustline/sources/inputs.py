"""Read the tables in `INPUT_TABLES` by name, from either an archive or a lake."""

import datetime
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gustline.schemas import INPUT_TABLES
from gustline.sources.archive import PAYLOAD_SPELLING, read_archived, stream_archived
from gustline.storage import specs
from gustline.storage.files import BATCH_BYTES
from gustline.storage.lake import Lake
from gustline.storage.table import Table

# Maps each input to its lake table. The landing table stores messages from whichever source feeds the lake.
LAKE_TABLES = {
    "kafka_messages": specs.IOT_RAW,
    "hub_events": specs.IOT_RAW,
    "batched_messages": specs.IOT_RAW,
    "turbine_history": specs.TURBINE_RAW,
    "weather_history": specs.WEATHER_RAW,
    "signal_history": specs.SIGNAL_ROWS,
    "devices": specs.DEVICES,
}


@dataclass(frozen=True)
class LakeInputs:
    """Input tables backed by a lake. `first` and `last` are inclusive partition date bounds for batch reads."""

    lake: Lake
    first: datetime.date | None = None
    last: datetime.date | None = None

    def read(self, name: str) -> DataFrame:
        df = self._table(name).read()
        if "date" in df.columns:
            df = df.filter(col("date") >= self.first) if self.first else df
            df = df.filter(col("date") <= self.last) if self.last else df
        return _select_input_columns(df, name)

    def stream(self, name: str, batch_bytes: int | None = None) -> DataFrame:
        if self.first or self.last:
            raise ValueError(
                "a streaming query takes a whole table and no range of dates"
            )
        return _select_input_columns(self._table(name).stream_once(batch_bytes), name)

    def _table(self, name: str) -> Table:
        if name not in LAKE_TABLES:
            raise ValueError(f"{name} exists only in archives")
        return self.lake.find(LAKE_TABLES[name].name)


# An archive directory path or a lake.
Inputs = str | LakeInputs


def _select_input_columns(df: DataFrame, name: str) -> DataFrame:
    if name == "hub_events":
        df = df.withColumnsRenamed({"timestamp": "enqueued_at", "value": "body"})
    columns = (
        PAYLOAD_SPELLING.get(column, column)
        for column in StructType.fromDDL(INPUT_TABLES[name]).names
    )
    # Streaming reads do not include the partition column.
    return df.select([column for column in columns if column in df.columns])


def read_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return (
        inputs.read(name)
        if isinstance(inputs, LakeInputs)
        else read_archived(spark, inputs, name)
    )


def stream_table(
    spark: SparkSession, inputs: Inputs, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream an input table. Without `batch_bytes`, all pending files form one micro-batch (safe for any job)."""
    if isinstance(inputs, LakeInputs):
        return inputs.stream(name, batch_bytes)
    return stream_archived(spark, inputs, name, batch_bytes)


def stream_in_batches(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Stream an input table in size-limited micro-batches, for jobs that do not depend on arrival order."""
    return stream_table(spark, inputs, name, BATCH_BYTES)


class Fleet(NamedTuple):
    """Input tables for site-level reports."""

    turbines: DataFrame
    weather: DataFrame
    devices: DataFrame


def read_fleet(spark: SparkSession, inputs: Inputs) -> Fleet:
    """Read the turbine history, weather history and device registry."""
    return Fleet(
        *(
            read_table(spark, inputs, name)
            for name in ("turbine_history", "weather_history", "devices")
        )
    )
