"""Pipelines of two chained streams, where the downstream reads tables written by the upstream. All calls block."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.times import HOUR
from gustline.storage.definition import TableSpec
from gustline.storage.files import BATCH_BYTES
from gustline.storage.lake import Lake
from gustline.storage.specs import IOT_RAW, TURBINE_RAW, WEATHER_RAW
from gustline.streaming.counts import start_device_counts
from gustline.streaming.ingest import start_bronze_ingest, start_raw_landing
from gustline.streaming.layers import start_silver_and_gold
from gustline.streaming.runner import await_all, await_first_data

# A job takes its input streams, a lake and the trigger interval.
Job = Callable[..., StreamingQuery]

# A long-running pipeline times out if its source produces no data within this many seconds of startup.
FIRST_DATA_SECONDS = HOUR

# Interval between downstream runs while a one-off pipeline processes a backlog.
CATCH_UP_SECONDS = 30


def _run_chained_streams(
    messages: DataFrame,
    lake: Lake,
    upstream_job: Job,
    intermediate_specs: Sequence[TableSpec],
    downstream_job: Job,
    every: str | None,
) -> None:
    """Run `upstream_job` on the messages while `downstream_job` streams from the intermediate tables it writes."""

    def start_downstream() -> StreamingQuery:
        queries.append(
            downstream_job(
                *(lake.open(spec).follow(BATCH_BYTES) for spec in intermediate_specs),
                lake,
                every
            )
        )
        return queries[-1]

    upstream_query = upstream_job(messages, lake, every)
    queries = [upstream_query]
    try:
        if every:
            start_downstream()
            await_first_data(upstream_query, FIRST_DATA_SECONDS)
            await_all(queries)
        else:
            while not upstream_query.awaitTermination(CATCH_UP_SECONDS):
                start_downstream().awaitTermination()
            start_downstream().awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_live_counts(messages: DataFrame, lake: Lake, every: str | None = None) -> None:
    """Ingest into bronze while a second stream counts the stored turbine rows by device."""
    _run_chained_streams(
        messages, lake, start_bronze_ingest, [TURBINE_RAW], start_device_counts, every
    )


def run_landing_and_split(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> None:
    """Land messages in `iot_raw` while a second stream builds the bronze tables from that table alone."""
    _run_chained_streams(
        messages, lake, start_raw_landing, [IOT_RAW], start_bronze_ingest, every
    )


def run_messages_to_gold(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> None:
    """Ingest into bronze while a second stream builds silver points and gold hourly aggregates with site weather."""
    _run_chained_streams(
        messages,
        lake,
        start_bronze_ingest,
        [TURBINE_RAW, WEATHER_RAW],
        start_silver_and_gold,
        every,
    )
