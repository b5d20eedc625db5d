"""Helpers for starting and awaiting streaming queries."""

import logging
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gustline.storage.definition import TableSpec
from gustline.storage.lake import Lake

_log = logging.getLogger(__name__)

# Called with a micro-batch and a transaction ID that is unique to that batch and stable across retries.
BatchHandler = Callable[[DataFrame, str], None]

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries started in this context, unless the session sets a provider."""
    with _settings_lock:
        unset_keys = [
            key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _query_name(lake: Lake, name: str) -> str:
    return f"{lake.database}.{name}"


def _start_query(
    writer: DataStreamWriter, lake: Lake, name: str, trigger_interval: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(lake.spark):
        return (
            writer.queryName(_query_name(lake, name))
            .option("checkpointLocation", lake.checkpoint(name))
            .start()
        )


def start_foreach_batch(
    df: DataFrame,
    handler: BatchHandler,
    lake: Lake,
    name: str,
    trigger_interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handler`. `name` determines the checkpoint location."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it survives restarts and changes with a new checkpoint.
        query_id = {query.name: query.id for query in lake.spark.streams.active}[
            _query_name(lake, name)
        ]
        start_time = time.monotonic()
        handler(batch_df, f"{query_id}-{batch_id}")
        _log.info(
            "%s stored batch %d in %.1f s",
            name,
            batch_id,
            time.monotonic() - start_time,
        )

    return _start_query(
        df.writeStream.outputMode(mode).foreachBatch(process_batch),
        lake,
        name,
        trigger_interval,
    )


def start_appending(
    df: DataFrame, lake: Lake, spec: TableSpec, trigger_interval: str | None
) -> StreamingQuery:
    """Append a stateless stream to a table, clustering each micro-batch to limit the number of output files."""
    table = lake.create(spec)
    return start_foreach_batch(
        df,
        lambda batch_df, txn_id: table.append(table.clustered(batch_df), txn_id),
        lake,
        spec.name,
        trigger_interval,
    )


def run_concurrently(spark: SparkSession, steps: Sequence[Callable[[], None]]) -> None:
    """Run micro-batch steps concurrently, in jobs cancelled with the query. Raise errors only after all finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()


def await_first_data(query: StreamingQuery, timeout: float) -> None:
    """Block until the query has processed rows or terminated. Raise its error if it fails, or `TimeoutError`."""
    deadline = time.monotonic() + timeout
    while not any(progress.numInputRows for progress in query.recentProgress):
        if query.awaitTermination(0.1):
            return
        if time.monotonic() > deadline:
            raise TimeoutError(f"{query.name} stored no rows within {timeout} seconds")


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
