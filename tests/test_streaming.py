"""Tests for streaming jobs across restarts, replayed micro-batches and failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, lit

from gustline.maintenance.compaction import get_file_stats
from gustline.operators.route import DeviceSchema
from gustline.plans import expected
from gustline.plans.ingest import stacked
from gustline.sources.inputs import stream_table
from gustline.storage import specs
from gustline.storage.definition import Storage
from gustline.storage.table import Table
from gustline.streaming import (
    alerts,
    anomalies,
    counts,
    flows,
    ingest,
    sessions,
    signals,
    statistics,
)
from gustline.streaming.runner import await_all, await_first_data
from gustline.streaming.views import register_views
from tests.awkward import awkward_tables
from tests.support import (
    DAY,
    assert_same_rows,
    time_at,
    inject_failure,
    create_df,
    with_new_catalog,
    kafka_message,
    payload,
    collect_rows,
    run_sql,
    turbine_row,
)

STATEMENTS = expected.load_statements()


def make_table_reader(*tables):
    return lambda lake: stacked(lake, tables)


# Maps each reference query name to (job start function, source table, output reader).
JOBS = {
    "hub_ingest_to_bronze": (ingest.start_bronze_ingest, "hub_events", stacked),
    "batched_ingest_to_bronze": (
        ingest.start_batched_ingest,
        "batched_messages",
        stacked,
    ),
    "schema_routed_ingest": (
        ingest.start_routed_ingest,
        "kafka_messages",
        make_table_reader(specs.TURBINE_RAW, specs.WEATHER_RAW, specs.QUARANTINE),
    ),
    "stream_decoded_bodies": (
        ingest.start_hub_preview,
        "hub_events",
        lambda lake: lake.find("hub_preview").read(),
    ),
    "stream_key_value": (
        signals.start_key_value,
        "kafka_messages",
        make_table_reader(specs.SIGNAL_ROWS),
    ),
    "stream_dedupe_resends": (
        signals.start_unique_readings,
        "hub_events",
        make_table_reader(specs.UNIQUE_READINGS),
    ),
    "stream_latest_signals": (
        signals.start_latest_signals,
        "signal_history",
        make_table_reader(specs.LATEST_SIGNALS),
    ),
    "stream_device_counts": (
        counts.start_device_counts,
        "turbine_history",
        counts.running_counts,
    ),
    "stream_windowed_counts": (
        counts.start_window_counts,
        "turbine_history",
        counts.running_window_counts,
    ),
    "stream_turbine_hourly": (
        statistics.start_turbine_hourly,
        "turbine_history",
        make_table_reader(specs.TURBINE_HOURLY),
    ),
    "stream_sliding_wind": (
        statistics.start_sliding_wind,
        "weather_history",
        statistics.sliding_wind,
    ),
    "stream_latency_monitor": (
        statistics.start_latency_monitor,
        "kafka_messages",
        make_table_reader(specs.LATENCY_BY_MINUTE),
    ),
    "stream_device_sessions": (
        sessions.start_sessions,
        "hub_events",
        sessions.device_sessions,
    ),
    "stream_alert_transitions": (
        alerts.start_alert_transitions,
        "kafka_messages",
        make_table_reader(specs.ALERT_TRANSITIONS),
    ),
    "stream_alert_confirmation": (
        alerts.start_alert_confirmation,
        "kafka_messages",
        alerts.alert_confirmations,
    ),
}


def assert_matches_reference_query(result_df, query_name, archive):
    columns, rows = run_sql(STATEMENTS[query_name], archive.path)
    assert_same_rows(result_df.select(columns), rows)


def delete_last_checkpoint_commit(lake):
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    last_commit = max(
        Path(lake.root).glob("checkpoints/*/commits/[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def count_input_rows(query):
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def wait_until(condition, timeout_seconds=60):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_bronze_ingest_reads_each_message_once_for_both_tables(lake, archive):
    rows = awkward_tables()["kafka_messages"]
    for batch in (rows[:500], rows[500:]):
        archive.add("kafka_messages", batch)
        assert count_input_rows(
            ingest.start_bronze_ingest(archive.stream("kafka_messages"), lake)
        ) == len(batch)


def test_partial_aggregates_support_views_and_start_date_filter(spark, lake, archive):
    for _ in range(2):
        archive.add("turbine_history", [turbine_row("t", -1), turbine_row("t", 1)])
        archive.add(
            "weather_history",
            [(None, "w", time_at(second), 20.0, 50.0, 4.0, "W") for second in (-1, 61)],
        )
        counts.start_window_counts(
            archive.stream("turbine_history"), lake
        ).awaitTermination()
        statistics.start_sliding_wind(
            archive.stream("weather_history"), lake
        ).awaitTermination()
    register_views(lake)
    assert_same_rows(
        spark.sql("SELECT window_start, n FROM window_counts"),
        [(time_at(-10), 2), (time_at(0), 2)],
    )
    assert_same_rows(
        counts.running_window_counts(lake, time_at(0).date()).select(
            "window_start", "n"
        ),
        [(time_at(0), 2)],
    )
    recent_wind_df = statistics.sliding_wind(lake, since=time_at(0).date())
    assert_same_rows(
        recent_wind_df.select("window_start", "n"), [(time_at(0), 2), (time_at(60), 2)]
    )


def test_two_sources_can_write_to_same_lake(lake, archive):
    sources = ("kafka_messages", "hub_events")
    for source in sources:
        archive.add(source, awkward_tables()[source])
    await_all(
        [
            ingest.start_bronze_ingest(archive.stream(source), lake, name=source)
            for source in sources
        ]
    )
    assert stacked(lake).count() == sum(
        len(awkward_tables()[source]) for source in sources
    )


def test_routed_ingest_accepts_custom_device_schemas(lake, archive):
    payloads = [payload("h", 0, humidity=40.0), payload("t", 0, rpm=1.0, angle=2.0)]
    archive.add(
        "kafka_messages",
        [kafka_message(offset, 0, value) for offset, value in enumerate(payloads)],
    )
    schemas = [DeviceSchema("hygrometer_v1", ("humidity",), "humidity_raw")]
    ingest.start_routed_ingest(
        archive.stream("kafka_messages"), lake, schemas=schemas
    ).awaitTermination()
    assert collect_rows(
        lake.find("humidity_raw").read().select("deviceType", "humidity")
    ) == [("hygrometer_v1", 40.0)]
    assert collect_rows(lake.read(specs.QUARANTINE).select("body", "reason")) == [
        (payloads[1], "no_schema")
    ]


def test_ingest_compaction_reduces_file_count_and_preserves_rows_for_downstream_streams(
    lake, archive
):
    lake = replace(lake, storage=Storage(grace_seconds=0))
    for offset in range(6):
        archive.add(
            "kafka_messages", [kafka_message(offset, 0, payload("t", offset, rpm=1.0))]
        )
    file_per_batch_df = stream_table(
        lake.spark, archive.path, "kafka_messages", batch_bytes=1
    )
    ingest.start_bronze_ingest(
        file_per_batch_df, lake, compact_after=2
    ).awaitTermination()
    delete_last_checkpoint_commit(lake)
    ingest.start_bronze_ingest(
        file_per_batch_df, lake, compact_after=2
    ).awaitTermination()
    table = lake.open(specs.TURBINE_RAW)
    assert collect_rows(get_file_stats(table)) == [(time_at(0).date(), 6, 1, 6)]
    counts.start_device_counts(table.follow(), lake).awaitTermination()
    assert collect_rows(counts.running_counts(lake)) == [("t", 6)]


def test_live_counts_can_be_queried_while_flow_runs(spark, lake, archive):
    with ThreadPoolExecutor(1) as pool:
        flow_future = pool.submit(
            flows.run_live_counts,
            archive.stream("kafka_messages"),
            lake,
            "100 milliseconds",
        )
        try:
            wait_until(lambda: len(spark.streams.active) == 2)
            for n in (1, 2):
                archive.add(
                    "kafka_messages", [kafka_message(n, 0, payload("t", n, rpm=1.0))]
                )
                wait_until(
                    lambda n=n: collect_rows(counts.running_counts(lake)) == [("t", n)]
                )
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        flow_future.result(60)


def test_preview_can_be_queried_by_name_while_running(spark, lake, archive):
    query = ingest.start_kafka_preview(
        archive.stream("kafka_messages"), lake, every="100 milliseconds"
    )
    statement = f"SELECT value FROM {lake.database}.kafka_preview"
    for n in (1, 2):
        archive.add("kafka_messages", [kafka_message(n, 0, b"hello")])
        wait_until(lambda n=n: collect_rows(spark.sql(statement)) == [("hello",)] * n)
    assert query.isActive


def test_await_first_data_raises_on_timeout_or_query_failure(lake, archive):
    idle_query = ingest.start_hub_preview(
        archive.stream("hub_events"), lake, every="100 milliseconds"
    )
    with pytest.raises(TimeoutError):
        await_first_data(idle_query, 0.5)

    archive.add("kafka_messages", [kafka_message(0, 0, b"")])
    failing_df = archive.stream("kafka_messages").select(
        (lit(1) / col("msg_offset")).alias("quotient")
    )
    with pytest.raises(StreamingQueryException, match="DIVIDE_BY_ZERO"):
        await_first_data(
            ingest.start_preview(failing_df, lake, "broken", every="100 milliseconds"),
            60,
        )


def test_alert_states_survive_restarts_and_transitions_are_emitted_exactly_once(
    lake, archive
):
    rows = sorted(
        awkward_tables()["kafka_messages"], key=lambda row: (row[2], row[0], row[1])
    )

    def run_job():
        alerts.start_alert_transitions(
            archive.stream("kafka_messages"), lake
        ).awaitTermination()

    archive.add("kafka_messages", rows[:400])
    run_job()
    delete_last_checkpoint_commit(lake)
    run_job()
    archive.add("kafka_messages", rows[400:800])
    with inject_failure(Table, "rewrite"), pytest.raises(
        StreamingQueryException, match="staged"
    ):
        run_job()
    archive.add("kafka_messages", rows[800:])
    run_job()
    assert_matches_reference_query(
        lake.read(specs.ALERT_TRANSITIONS), "stream_alert_transitions", archive
    )


@pytest.mark.parametrize(
    "late, expected",
    [
        ((DAY, b"false"), [(0, True), (DAY, False), (2 * DAY, True)]),
        ((-DAY, b"true"), [(-DAY, True)]),
    ],
)
def test_out_of_order_alert_flag_adds_or_retracts_transitions(
    lake, archive, late, expected
):
    for batch in ([(0, b"true"), (2 * DAY, b"true")], [late]):
        messages = [
            kafka_message(offset, offset, payload("t", 0), weatherAlert=flag)
            for offset, flag in batch
        ]
        archive.add("kafka_messages", messages)
        alerts.start_alert_transitions(
            archive.stream("kafka_messages"), lake
        ).awaitTermination()
    assert_same_rows(
        lake.read(specs.ALERT_TRANSITIONS).select("msg_offset", "raised"), expected
    )
    assert collect_rows(
        lake.read(specs.ALERT_STATES).select("msg_offset", "raised")
    ) == [(2 * DAY, True)]


def test_hub_message_properties_are_used_as_headers(lake, archive):
    archive.add("hub_events", [kafka_message(0, 0, payload("t", 0, rpm=1.0))[:-1]])
    properties = expr("map('equipmentAlert', 'true', 'weatherAlert', 'True')")
    events_df = archive.stream("hub_events").withColumn("properties", properties)
    jobs = (
        alerts.start_raised_alerts,
        alerts.start_alert_transitions,
        alerts.start_alert_confirmation,
    )
    await_all(
        [start_job(events_df, lake) for start_job in (*jobs, ingest.start_raw_landing)]
    )
    assert collect_rows(lake.read(specs.RAISED_ALERTS).select("alert", "rpm")) == [
        ("equipmentAlert", 1.0)
    ]
    assert collect_rows(
        lake.read(specs.ALERT_TRANSITIONS).select("alert", "raised")
    ) == [("equipmentAlert", True)]
    assert alerts.alert_confirmations(lake).count() == 1
    assert collect_rows(lake.read(specs.IOT_RAW).select("headers.value")) == [
        ([b"true", b"True"],)
    ]


def test_weather_in_later_batch_updates_alert_confirmation_across_midnight(
    lake, archive
):
    batches = [
        [kafka_message(0, -5, payload("WeatherCapture", 0, temperature=25.0))],
        [kafka_message(1, -2, None, equipmentAlert=b"true")],
        [kafka_message(2, 1, payload("WeatherCapture", 0, temperature=31.0))],
        [kafka_message(3, 1.001, payload("WeatherCapture", 0, temperature=50.0))],
    ]
    confirmations = []
    for batch in batches:
        archive.add("kafka_messages", batch)
        alerts.start_alert_confirmation(
            archive.stream("kafka_messages"), lake
        ).awaitTermination()
        confirmations.append(
            collect_rows(
                alerts.alert_confirmations(lake).select(
                    "n_weather", "max_temperature", "confirmed"
                )
            )
        )
    assert confirmations == [
        [],
        [(1, 25.0, False)],
        [(2, 31.0, True)],
        [(2, 31.0, True)],
    ]


def test_anomaly_detection_requires_baselines_and_reloads_them_while_running(
    spark, lake, archive
):
    def update_baselines(baseline_rpm):
        history_rows = [
            turbine_row("t", -n, baseline_rpm + n % 2, 7.0 + n % 3) for n in range(12)
        ]
        anomalies.write_baselines(
            create_df(spark, history_rows, specs.TURBINE_RAW.columns),
            with_new_catalog(lake),
        )

    with pytest.raises(FileNotFoundError, match="turbine_habits"):
        anomalies.start_anomaly_watch(archive.stream("turbine_history"), lake)
    update_baselines(8.0)
    anomalies.start_anomaly_watch(
        archive.stream("turbine_history"), lake, every="100 milliseconds"
    )
    for n in (1, 2):
        archive.add(
            "turbine_history",
            [
                turbine_row("t", n, 8.0),
                turbine_row("t", n, 20.0),
                turbine_row("new", n),
            ],
        )
        wait_until(lambda n=n: lake.read(specs.TURBINE_ANOMALIES).count() == n)
        update_baselines(20.0)
    assert_same_rows(
        lake.read(specs.TURBINE_ANOMALIES).select("timestamp", "rpm"),
        [(time_at(1), 20.0), (time_at(2), 8.0)],
    )


def test_closed_window_is_appended_once_and_evicted_from_state(lake, archive):
    for seconds in ([1, 2, 11, 70], [3, 12, 200]):
        archive.add("turbine_history", [turbine_row("t", second) for second in seconds])
        query = counts.start_closed_window_counts(
            archive.stream("turbine_history"), lake
        )
        query.awaitTermination()
        delete_last_checkpoint_commit(lake)
    counts.start_closed_window_counts(
        archive.stream("turbine_history"), lake
    ).awaitTermination()
    closed_windows_df = lake.read(specs.CLOSED_WINDOW_COUNTS).select(
        "window_start", "n"
    )
    assert_same_rows(
        closed_windows_df, [(time_at(0), 2), (time_at(10), 2), (time_at(70), 1)]
    )
    assert (
        lake.spark.read.format("statestore")
        .load(lake.checkpoint("closed_window_counts"))
        .count()
        == 1
    )


@pytest.mark.parametrize("broken_step", [("append", 1), ("rewrite", 0)])
def test_late_rows_are_diverted_once_and_future_timestamps_do_not_advance_watermark(
    lake, archive, broken_step
):
    def run_job():
        counts.start_counts_with_late_rows(
            archive.stream("turbine_history"), lake
        ).awaitTermination()

    far_future = 200 * 365 * DAY
    archive.add(
        "turbine_history",
        [turbine_row("t", second) for second in (1, 2, 11, 70, None, far_future)],
    )
    run_job()
    archive.add(
        "turbine_history", [turbine_row("t", second) for second in (3, 12, 200)]
    )
    with inject_failure(Table, *broken_step), pytest.raises(
        StreamingQueryException, match="staged"
    ):
        run_job()
    run_job()
    delete_last_checkpoint_commit(lake)
    run_job()
    expected_late_rows = [
        (None, "t", 8.0, 7.0, None, None, None),
        (time_at(3), "t", 8.0, 7.0, time_at(0), time_at(10), time_at(10)),
    ]
    assert_same_rows(lake.read(specs.TURBINE_LATE), expected_late_rows)
    assert_same_rows(
        counts.counted_and_late(lake).select(
            "window_start", "n_counted", "n_diverted", "is_open"
        ),
        [
            (None, 0, 1, False),
            (time_at(0), 2, 1, False),
            (time_at(10), 2, 0, False),
            (time_at(70), 1, 0, False),
            (time_at(200), 1, 0, True),
            (time_at(far_future), 1, 0, True),
        ],
    )
