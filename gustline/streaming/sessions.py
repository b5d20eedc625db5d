"""Gap-based sessionization of device messages.

Spark's session windows route all of a device's messages through one task and cannot update a stored result.
Instead, each micro-batch appends partial sessions, split at midnight, without reading existing data.
Partial sessions are merged on read, so arbitrarily late readings are supported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.columns import all_not_null
from gustline.functions.times import MINUTE, period_number, plus_seconds, utc_date
from gustline.operators.decode import with_reading
from gustline.operators.runs import RunRule, merge_within_slices, merge_across_slices
from gustline.storage.lake import Lake
from gustline.storage.specs import PARTIAL_SESSIONS
from gustline.streaming.runner import start_foreach_batch

# An inactivity gap longer than this ends a session.
SESSION_GAP_SECONDS = MINUTE

_SESSION_RULE = RunRule({"n": F.sum}, max_gap=SESSION_GAP_SECONDS)


def _merge_partial_sessions(partials_df: DataFrame) -> DataFrame:
    return merge_within_slices(partials_df, "date", _SESSION_RULE)


def start_sessions(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append partial sessions to `session_pieces`, which `device_sessions` can read at any time."""
    table = lake.create(PARTIAL_SESSIONS)

    def append_batch(batch_df: DataFrame, txn_id: str) -> None:
        # A bucket of SESSION_GAP_SECONDS cannot span two sessions, so pre-aggregate to at most 1440 rows per device-day.
        partials_df = batch_df.groupBy(
            "deviceId", "date", period_number("timestamp", SESSION_GAP_SECONDS)
        ).agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            count("*").alias("n"),
        )
        table.append(table.clustered(_merge_partial_sessions(partials_df)), txn_id)

    readings_df = with_reading(messages, ["timestamp", "deviceId"]).filter(
        all_not_null("deviceId", "timestamp")
    )
    return start_foreach_batch(
        readings_df.select("deviceId", "timestamp", "date"),
        append_batch,
        lake,
        table.spec.name,
        every,
    )


def device_sessions(lake: Lake) -> DataFrame:
    """Return all sessions, including open ones: `deviceId`, `started_at`, `ended_at` and message count `n`."""
    near_midnight = utc_date(
        plus_seconds("started_at", -SESSION_GAP_SECONDS)
    ) != utc_date(plus_seconds("ended_at", SESSION_GAP_SECONDS))
    return merge_across_slices(
        _merge_partial_sessions(lake.read(PARTIAL_SESSIONS)),
        "date",
        near_midnight,
        _SESSION_RULE,
    )
