"""Streaming jobs that process alert flags from Kafka message headers or event-hub message properties."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.columns import all_not_null
from gustline.functions.headers import EQUIPMENT_ALERT, WEATHER_ALERT, header_flag
from gustline.functions.numbers import finite_or_null
from gustline.functions.payloads import may_contain
from gustline.functions.signals import ALERT_TEMPERATURE, is_station
from gustline.functions.times import plus_seconds, utc_date
from gustline.operators.decode import (
    LOG_ORDER,
    normalize_envelope,
    with_headers,
    with_log_slices,
    with_reading,
)
from gustline.operators.sequences import SLICE, with_previous
from gustline.operators.trailing import with_trailing_stats
from gustline.schemas import MESSAGE_KEY
from gustline.storage import specs
from gustline.storage.lake import Lake
from gustline.storage.merge import (
    cached,
    device_shard,
    upsert_max_by,
    get_affected_partitions,
)
from gustline.storage.table import Table
from gustline.streaming.runner import start_appending, start_foreach_batch

# A weather reading counts toward an alert if it was logged at most this many seconds before or after it.
CONFIRMATION_WINDOW_SECONDS = 3

_ALERTS = [WEATHER_ALERT, EQUIPMENT_ALERT]
_ALERT_KEY = ["deviceId", "alert"]


def _with_flags(messages: DataFrame) -> DataFrame:
    return (
        with_headers(messages)
        .withColumns({name: header_flag(name) for name in _ALERTS})
        .drop("headers")
    )


def start_raised_alerts(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append each flag that is exactly `true`, with its reading, to `raised_alerts`, partitioned by arrival date."""
    raised_alerts = array_compact(array(*(when(col(name), name) for name in _ALERTS)))
    alerts = with_reading(
        _with_flags(messages).withColumn("alert", explode(raised_alerts))
    )
    stream = alerts.withColumns(
        {"enqueued_at": col("logged_at"), "date": utc_date("logged_at")}
    )
    return start_appending(stream, lake, specs.RAISED_ALERTS, every)


def _log_position(time_col: str = "logged_at") -> Column:
    """Return a message's log position as a struct that sorts in log order."""
    return struct(col(time_col).alias("logged_at"), *MESSAGE_KEY)


def _detect_transitions(flags: DataFrame, initial_states: DataFrame) -> DataFrame:
    """Return flags that differ from their key's previous flag. The first is compared to `start` (default false)."""
    sliced = with_log_slices(flags).select(SLICE, *_ALERT_KEY, *LOG_ORDER, "raised")
    return (
        with_previous(sliced, {"before": "raised"}, _ALERT_KEY, LOG_ORDER)
        .filter(~col("before").eqNullSafe(col("raised")))
        .join(initial_states.select(*_ALERT_KEY, "start"), _ALERT_KEY, "left")
        .filter(col("raised") != coalesce("before", "start", lit(False)))
        .withColumns({"timestamp": col("logged_at"), "date": utc_date("logged_at")})
    )


def _recompute_transitions(
    transitions: Table, flags: Table, key_bounds: DataFrame, label: str
) -> None:
    """Recompute each key's transitions from its stored flags, starting at log position `since`.

    The state before that position is the inverse of the next stored transition or, if there is none, the key's
    latest state `start`. This avoids scanning earlier date partitions.
    """
    key_bounds = key_bounds.select(*_ALERT_KEY, "since", "start")
    min_ts = timestamp_micros(
        lit(key_bounds.agg(F.min(unix_micros("since.logged_at"))).first()[0])
    )
    recent_flags = flags.read().filter(
        (col("date") >= utc_date(min_ts)) & (col("logged_at") >= min_ts)
    )
    next_states = (
        transitions.read()
        .filter(col("date") >= utc_date(min_ts))
        .join(key_bounds, _ALERT_KEY)
        .filter(_log_position("timestamp") >= col("since"))
        .groupBy(_ALERT_KEY)
        .agg(min_by("raised", _log_position("timestamp")).alias("next"))
    )
    initial_states = key_bounds.join(next_states, _ALERT_KEY, "left").withColumn(
        "start", coalesce(~col("next"), "start")
    )

    with cached(
        recent_flags.join(key_bounds, _ALERT_KEY).filter(
            _log_position() >= col("since")
        )
    ) as affected:

        def replace_transitions(existing: DataFrame) -> DataFrame:
            is_unaffected = col("since").isNull() | (
                _log_position("timestamp") < col("since")
            )
            unaffected = (
                existing.join(key_bounds, _ALERT_KEY, "left")
                .filter(is_unaffected)
                .select(existing.columns)
            )
            return transitions.clustered(
                unaffected.union(
                    _detect_transitions(affected, initial_states).select(
                        existing.columns
                    )
                )
            )

        transitions.rewrite(
            replace_transitions, get_affected_partitions(transitions, affected), label
        )


def start_alert_transitions(
    messages: DataFrame,
    lake: Lake,
    every: str | None = None,
    shards: int = specs.DEVICE_SHARDS,
) -> StreamingQuery:
    """Maintain `alert_transitions`: the messages that raise or clear a device's alert, evaluated in log order.

    `alert_states` stores each device's latest flag and log position, because per-key streaming state would send
    all messages for a hot key to one task. An in-order micro-batch appends its transitions. If a batch contains an
    out-of-order message, its devices' transitions are recomputed from `alert_flags` from that point on, which may
    retract a transition. The result is therefore independent of arrival order and batch boundaries.
    """
    transitions = lake.create(specs.ALERT_TRANSITIONS)
    flags = lake.create(specs.ALERT_FLAGS)
    states = lake.create(specs.with_shards(specs.ALERT_STATES, shards))

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            flags.append(flags.clustered(batch), label)
            affected_shards = get_affected_partitions(
                states, batch.select(device_shard(shards).alias(states.spec.partition))
            )
            stored_states = states.read(affected_shards).select(
                *_ALERT_KEY,
                col("raised").alias("start"),
                _log_position().alias("until"),
            )
            min_positions = batch.groupBy(_ALERT_KEY).agg(
                F.min(_log_position()).alias("since")
            )
            with cached(
                min_positions.join(stored_states, _ALERT_KEY, "left")
            ) as key_bounds:
                if key_bounds.filter(col("since") < col("until")).count():
                    _recompute_transitions(transitions, flags, key_bounds, label)
                else:
                    transitions.append(
                        transitions.clustered(_detect_transitions(batch, key_bounds)),
                        label,
                    )
            # Update the states last: until the transitions are written, a retried batch needs the previous states.
            upsert_max_by(states, batch, _ALERT_KEY, [*LOG_ORDER, "raised"], shards)

    device_messages = with_reading(_with_flags(messages), ["deviceId"]).filter(
        all_not_null("deviceId")
    )
    non_null_flags = device_messages.unpivot(
        [*LOG_ORDER, "deviceId"], _ALERTS, "alert", "raised"
    ).filter(all_not_null("raised"))
    stream = non_null_flags.withColumn("date", utc_date("logged_at"))
    return start_foreach_batch(
        stream, process_batch, lake, transitions.spec.name, every
    )


def _extract_evidence(messages: DataFrame) -> DataFrame:
    """Extract equipment alerts, and station temperatures with a known gateway, in the `alert_evidence` schema."""
    is_weather = is_station("deviceId") & all_not_null("sender")
    flagged = with_headers(messages).withColumn(
        "is_alert", header_flag(EQUIPMENT_ALERT).eqNullSafe(True)
    )
    candidates = normalize_envelope(flagged).filter(
        may_contain("payload", "temperature") | col("is_alert")
    )
    return (
        with_reading(candidates, ["deviceId", "temperature"])
        .select(
            *LOG_ORDER,
            "sender",
            "deviceId",
            "is_alert",
            when(is_weather, finite_or_null("temperature")).alias("temperature"),
            utc_date("logged_at").alias("date"),
        )
        .filter(col("is_alert") | all_not_null("temperature"))
    )


def _is_near_batch_period(batch: DataFrame, seconds: int) -> Column:
    """Build a predicate for rows logged within `seconds` of the batch's time range, with date partition pruning."""
    bounds = batch.agg(
        F.min(unix_micros("logged_at")), F.max(unix_micros("logged_at"))
    ).first()
    min_ts, max_ts = (timestamp_micros(lit(micros).cast("bigint")) for micros in bounds)
    min_ts = plus_seconds(min_ts, -seconds)
    max_ts = plus_seconds(max_ts, seconds)
    return col("date").between(utc_date(min_ts), utc_date(max_ts)) & col(
        "logged_at"
    ).between(min_ts, max_ts)


def _compute_verdicts(batch: DataFrame, existing: DataFrame, reach: int) -> DataFrame:
    """Compute the reading count and max temperature around new alerts, and existing alerts with new weather readings.

    Each alert is shifted to the end of its window, which makes this a trailing aggregate over each gateway's
    distinct timestamps and avoids joining alerts to individual weather messages.
    """
    evidence = batch.withColumn("is_fresh", lit(True)).unionByName(
        existing.withColumn("is_fresh", lit(False))
    )
    alerts = evidence.filter("is_alert").withColumn(
        "at", plus_seconds("logged_at", reach)
    )
    weather = evidence.filter(all_not_null("temperature")).withColumn(
        "at", col("logged_at")
    )
    per_timestamp = (
        weather.select("sender", "at", "temperature", "is_fresh")
        .unionByName(
            alerts.select("sender", "at", "is_alert"), allowMissingColumns=True
        )
        .groupBy("sender", "at")
        .agg(
            count("temperature").alias("n"),
            *(
                F.max(name).alias(name)
                for name in ("temperature", "is_fresh", "is_alert")
            ),
        )
    )
    aggregations = {
        "n_weather": ("sum", "n"),
        "max_temperature": ("max", "temperature"),
        "has_news": ("max", "is_fresh"),
    }
    window_stats = with_trailing_stats(
        per_timestamp, ["sender"], "at", 2 * reach, aggregations
    ).filter("is_alert")
    return (
        alerts.join(
            window_stats.select("sender", "at", *aggregations), ["sender", "at"], "left"
        )
        .filter(col("is_fresh") | col("has_news"))
        .fillna({"n_weather": 0})
        .withColumn("confirmed", col("max_temperature") > ALERT_TEMPERATURE)
    )


def start_alert_confirmation(
    messages: DataFrame,
    lake: Lake,
    every: str | None = None,
    reach: int = CONFIRMATION_WINDOW_SECONDS,
) -> StreamingQuery:
    """Record in `alert_verdicts` whether a gateway reported a high temperature around each of its equipment alerts.

    A verdict is appended immediately, and again if matching weather readings arrive in a later batch. A stream-stream
    join would delay the latest alerts and compare each alert with all of its gateway's weather readings.
    """
    evidence = lake.create(specs.ALERT_EVIDENCE)
    verdicts = lake.create(specs.ALERT_VERDICTS)

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            existing = evidence.read().filter(_is_near_batch_period(batch, 2 * reach))
            verdicts.append(
                verdicts.clustered(_compute_verdicts(batch, existing, reach)), label
            )
            # Append the evidence last so that a retried batch does not count its own rows twice.
            evidence.append(evidence.clustered(batch), label)

    return start_foreach_batch(
        _extract_evidence(messages), process_batch, lake, verdicts.spec.name, every
    )


def alert_confirmations(lake: Lake) -> DataFrame:
    """Return the latest verdict for each alert. Weather data is append-only, so the latest values are the maximums."""
    latest = (
        F.max(name).alias(name)
        for name in ("n_weather", "max_temperature", "confirmed")
    )
    return (
        lake.read(specs.ALERT_VERDICTS)
        .groupBy(*MESSAGE_KEY, "sender", "deviceId")
        .agg(*latest)
    )
