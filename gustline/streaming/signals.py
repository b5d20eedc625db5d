"""Streaming queries that unpivot readings, deduplicate them and track the latest signal values."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.columns import all_not_null
from gustline.functions.payloads import payload_digest
from gustline.functions.times import utc_date
from gustline.operators.decode import with_reading
from gustline.operators.reshape import to_key_value
from gustline.schemas import READING_FIELDS
from gustline.storage import specs
from gustline.storage.lake import Lake
from gustline.storage.merge import append_new, upsert_max_by
from gustline.streaming.runner import start_appending, start_foreach_batch


def start_key_value(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append one row per signal of each message to `signals`, which downstream queries can read as a stream."""
    signals_df = to_key_value(with_reading(messages)).withColumn(
        "date", utc_date("timestamp")
    )
    return start_appending(signals_df, lake, specs.SIGNAL_ROWS, every)


def start_unique_readings(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated readings to `unique_readings`, regardless of how often or how late they are resent.

    Duplicates share a sender and payload, and therefore a timestamp, so each batch is checked against the digests
    already in the target table around its time range. A state store would eventually have to evict messages,
    and would route all duplicates of a message through one task.
    """
    table = lake.create(specs.UNIQUE_READINGS)
    readings_df = (
        with_reading(messages)
        .filter(all_not_null("deviceId", "timestamp"))
        .select(
            "sender", *READING_FIELDS, payload_digest("payload").alias("digest"), "date"
        )
    )

    def append_batch(batch_df: DataFrame, txn_id: str) -> None:
        append_new(
            table, batch_df.distinct(), ["sender", "digest"], "timestamp", txn_id
        )

    return start_foreach_batch(readings_df, append_batch, lake, table.spec.name, every)


def start_latest_signals(
    signals: DataFrame,
    lake: Lake,
    every: str | None = None,
    shards: int = specs.DEVICE_SHARDS,
) -> StreamingQuery:
    """Upsert the latest value per device and key into `latest_signals`. Late rows never overwrite newer ones."""
    table = lake.create(specs.with_shards(specs.LATEST_SIGNALS, shards))
    key_cols = ["deviceId", "key"]
    order_cols = ["timestamp", "value"]
    valid_df = signals.select(*key_cols, *order_cols).filter(
        all_not_null(*key_cols, *order_cols)
    )

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        upsert_max_by(table, batch_df, key_cols, order_cols, shards)

    return start_foreach_batch(valid_df, upsert_batch, lake, table.spec.name, every)
