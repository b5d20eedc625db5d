"""Streaming ingestion of hub messages into the bronze tables.

Each job subscribes once and parses each payload once, regardless of how many tables it writes. Every table tracks its
last committed micro-batch, so after a failure between writes the batch is retried only for the remaining tables.
The jobs accept both the Kafka and event-hub envelopes.

Sources that write to the same lake each need a unique `name`, which determines the checkpoint location. A micro-batch
adds one file per date partition, or several for large batches. With `compact_after`, a job also compacts a partition
between micro-batches once it has accumulated that many small files.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gustline import routes
from gustline.maintenance.compaction import (
    ROWS_PER_FILE,
    compact_fragmented_partitions,
    repartition_for_write,
)
from gustline.operators.decode import decode_envelope, decode_bodies
from gustline.operators.route import DEVICE_SCHEMAS, DeviceSchema
from gustline.storage.definition import TableSpec
from gustline.storage.lake import Lake
from gustline.storage.layout import Partition
from gustline.storage.merge import cached, get_affected_partitions
from gustline.streaming.runner import (
    run_concurrently,
    start_appending,
    start_foreach_batch,
)

# Callback that receives a table name and the number of files a micro-batch added to each date partition.
WriteListener = Callable[[str, Mapping[Partition, int]], None]


def start_fan_out(
    messages: DataFrame,
    route: routes.Route,
    lake: Lake,
    name: str,
    every: str | None,
    compact_after: int = 0,
    rows_per_file: int = ROWS_PER_FILE,
    on_write: WriteListener | None = None,
) -> StreamingQuery:
    """Append one stream to all tables of a route."""
    tables = {spec: lake.create(spec) for spec in route.tables}

    def write_table(spec: TableSpec, batch: DataFrame, label: str) -> None:
        table = tables[spec]
        df = route.tables[spec](batch)
        # Compaction is based on row counts, so when it is enabled files must be sized by rows rather than bytes.
        repartitioned = (
            repartition_for_write(table, df, rows_per_file)
            if compact_after
            else table.clustered(df)
        )
        files_added = table.append(repartitioned, label, rows_per_file)
        if on_write:
            on_write(spec.name, files_added)
        if compact_after:
            compact_fragmented_partitions(
                table, get_affected_partitions(table, df), compact_after, rows_per_file
            )

    def process_batch(batch: DataFrame, label: str) -> None:
        if len(tables) == 1 and not compact_after:
            write_table(*tables, batch, label)
            return
        with cached(batch):
            # Materialize the cache first, otherwise each concurrent write could read the source again.
            batch.write.format("noop").mode("overwrite").save()
            run_concurrently(
                lake.spark,
                [partial(write_table, spec, batch, label) for spec in tables],
            )

    return start_foreach_batch(route.decode(messages), process_batch, lake, name, every)


def start_bronze_ingest(
    messages: DataFrame,
    lake: Lake,
    every: str | None = None,
    name: str = "bronze_ingest",
    compact_after: int = 0,
) -> StreamingQuery:
    """Route messages with a temperature to `weather_raw` and all others to `turbine_raw`.

    No message is dropped: malformed messages are stored as turbine rows of nulls.
    """
    return start_fan_out(
        messages, routes.BY_TEMPERATURE, lake, name, every, compact_after
    )


def start_batched_ingest(
    batches: DataFrame,
    lake: Lake,
    every: str | None = None,
    name: str = "batched_ingest",
    compact_after: int = 0,
) -> StreamingQuery:
    """Unpack batched and single messages and split them into weather and turbine rows.

    Each row records its source message and its position within that message.
    """
    return start_fan_out(batches, routes.BATCHED, lake, name, every, compact_after)


def start_routed_ingest(
    messages: DataFrame,
    lake: Lake,
    every: str | None = None,
    name: str = "routed_ingest",
    compact_after: int = 0,
    schemas: Sequence[DeviceSchema] = DEVICE_SCHEMAS,
) -> StreamingQuery:
    """Route each message to the table of its first matching schema, or to `quarantine` with its raw bytes.

    Supports schema evolution: schemas and signals can be added on restart. Tables gain the new columns and the
    stream resumes from its checkpoint.
    """
    return start_fan_out(
        messages, routes.build_schema_route(schemas), lake, name, every, compact_after
    )


def start_raw_landing(
    messages: DataFrame,
    lake: Lake,
    every: str | None = None,
    name: str = "iot_raw",
    compact_after: int = 0,
) -> StreamingQuery:
    """Land raw messages in `iot_raw`, partitioned by arrival date, for replays and downstream streams.

    The table uses the Kafka envelope schema, with event-hub message properties stored as `headers`.
    """
    return start_fan_out(messages, routes.LANDING, lake, name, every, compact_after)


def start_self_compacting_ingest(
    messages: DataFrame,
    lake: Lake,
    every: str | None = None,
    name: str = "self_compacting_ingest",
    rows_per_file: int = 100_000,
    on_write: WriteListener | None = None,
) -> StreamingQuery:
    """Write `iot_raw` and both bronze tables from one read, keeping each partition below twice its minimum file count.

    If the lake's storage is not `followable`, the small files compacted by this run are also deleted.
    """
    return start_fan_out(
        messages,
        routes.LANDING_AND_SPLIT,
        lake,
        name,
        every,
        2,
        rows_per_file,
        on_write,
    )


def start_preview(
    stream: DataFrame, lake: Lake, name: str, every: str | None = None
) -> StreamingQuery:
    """Expose any append-mode stream as a table that can be queried with SQL while the stream runs.

    The executors write the rows, whereas Spark's memory sink would collect them all on the driver.
    """
    spec = TableSpec(
        "preview", name, stream.schema.toNullable().toDDL(), partition=None
    )
    return start_appending(stream, lake, spec, every)


def start_hub_preview(
    events: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Write event-hub messages to `hub_preview`, with bodies decoded as text."""
    return start_preview(decode_bodies(events), lake, "hub_preview", every)


def start_kafka_preview(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Write Kafka messages to `kafka_preview`, with payloads as text and the enqueued time decoded."""
    return start_preview(decode_envelope(messages), lake, "kafka_preview", every)
