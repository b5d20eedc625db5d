"""Check Spark's event log for skew: no task may read the bulk of a hot key's rows or of one message's duplicates."""

import json
import multiprocessing
from collections import Counter
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor

import pytest

from gustline.plans.registry import get_named_queries
from gustline.session import build_session
from tests.support import (
    DAY,
    Archive,
    encode_amqp_timestamp,
    time_at,
    kafka_message,
    payload,
    turbine_row,
)

HOT_KEY_ROWS = 60_000

QUERIES = [
    "clipped_rpm_baseline",
    "equipment_alert_model",
    "heat_episodes",
    "offset_gaps",
    "out_of_order_readings",
    "resample_turbine",
    "rolling_rpm",
    "rpm_from_wind_model",
    "rpm_wind_curve",
    "sample_per_turbine",
    "sender_clock_offsets",
    "smoothed_temperature",
    "stream_alert_confirmation",
    "stream_alert_transitions",
    "stream_dedupe_resends",
    "stream_device_sessions",
    "stream_turbine_anomalies",
    "stuck_sensors",
    "turbine_anomaly_scores",
    "turbine_weather_asof",
    "underperforming_turbines",
    "weather_completeness",
]

# Simulate a cluster-scale workload: disable automatic broadcast joins and lower the AQE thresholds to kilobytes.
SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.shuffle.compress": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def write_skewed_data(archive: Archive) -> None:
    """Write one site whose turbine and weather station each have HOT_KEY_ROWS distinct rows plus as many duplicates."""
    seconds = [*range(-7 * DAY, -7 * DAY + 15 * HOT_KEY_ROWS, 15), *[0] * HOT_KEY_ROWS]
    messages = [
        kafka_message(
            50 * index,
            second,
            payload("WindTurbine-0", second, rpm=8.0),
            **{
                "equipmentAlert": b"true",
                "iothub-enqueuedtime": encode_amqp_timestamp(time_at(second * 1.001)),
            },
        )
        for index, second in enumerate(seconds)
    ]
    tables = {
        "kafka_messages": messages,
        "hub_events": [message[:-1] for message in messages],
        "turbine_history": [
            turbine_row("WindTurbine-0", second, rpm=8 + second / 1e7)
            for second in seconds
        ],
        "weather_history": [
            (None, "WeatherCapture", time_at(second), 31.0, 50.0, 7.0, "W")
            for second in seconds
        ],
    }
    for name, rows in tables.items():
        for part in range(8):
            archive.add(name, rows[part::8])
    archive.add("devices", [("WindTurbine-0", 0, "Q2"), ("WeatherCapture", 0, None)])


def run_logged(archive_folder: str, log_folder: str) -> None:
    path_conf = {
        "spark.eventLog.dir": log_folder,
        "spark.sql.warehouse.dir": f"{archive_folder}/warehouse",
    }
    spark = build_session("gustline-skew", SPARK_CONF | path_conf)
    spark.sparkContext.setLogLevel("OFF")

    def run_query(name: str) -> None:
        spark.sparkContext.setLocalProperty("query", name)
        get_named_queries()[name](spark, archive_folder).write.format("noop").mode(
            "overwrite"
        ).save()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_query, QUERIES))
    spark.stop()


@pytest.fixture(scope="module")
def most_rows_in_a_task(spark, tmp_path_factory):
    """Return each query's maximum shuffle records read by one task. Event logging requires a separate process."""
    archive = Archive(spark, tmp_path_factory.mktemp("skewed"))
    log_folder = tmp_path_factory.mktemp("events")
    write_skewed_data(archive)
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(run_logged, archive.path, str(log_folder)).result()
    query_by_stage, max_rows = {}, Counter()
    with next(log_folder.glob("local-*")).open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerStageSubmitted":
                query_by_stage[event["Stage Info"]["Stage ID"]] = event[
                    "Properties"
                ].get("query")
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                name = query_by_stage[event["Stage ID"]]
                max_rows[name] = max(
                    max_rows[name],
                    event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"],
                )
    return max_rows


@pytest.mark.parametrize("name", QUERIES)
def test_hot_key_rows_are_distributed_across_tasks(most_rows_in_a_task, name):
    assert 0 < most_rows_in_a_task[name] < 0.75 * HOT_KEY_ROWS
