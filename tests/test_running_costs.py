"""Test streaming I/O per micro-batch, and that no rows are lost however a backlog is split into batches."""

import os
import time
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from gustline import cli
from gustline.maintenance.compaction import get_file_stats
from gustline.storage import merge, specs
from gustline.storage.files import FileSystem
from gustline.storage.lake import Lake
from gustline.storage.table import Table
from gustline.streaming import alerts, counts, ingest, sessions, signals, statistics
from tests.support import (
    DAY,
    assert_same_rows,
    time_at,
    get_data_file_mtimes,
    kafka_message,
    payload,
    collect_rows,
    turbine_row,
)

# Maps each input table to a function that builds a row from a device ID and a time in seconds.
ROW_FACTORIES = {
    "turbine_history": turbine_row,
    "signal_history": lambda device, second: (
        None,
        device,
        time_at(second),
        "rpm",
        "8",
    ),
    "hub_events": lambda device, second: kafka_message(
        second, second, payload(device, second)
    )[:-1],
    "kafka_messages": lambda device, second: kafka_message(
        second,
        second,
        payload(device, second),
        weatherAlert=b"true" if second % 3 else b"false",
    ),
}


def test_month_old_file_added_before_restart_is_ingested(lake, archive):
    for index in range(3):
        archive.add("kafka_messages", [ROW_FACTORIES["kafka_messages"]("t", index)])
        mtime = time.time() - 30 * DAY * index
        os.utime(
            Path(archive.path, "kafka_messages.parquet", f"{index}.parquet"),
            (mtime, mtime),
        )
        ingest.start_bronze_ingest(
            archive.stream("kafka_messages"), lake
        ).awaitTermination()
    assert lake.read(specs.TURBINE_RAW).count() == 3


@pytest.mark.parametrize(
    "job, table, spec",
    [
        ("closed-window-counts", "turbine_history", specs.CLOSED_WINDOW_COUNTS),
        ("counts-with-late-rows", "turbine_history", specs.ON_TIME_COUNTS),
        ("alert-transitions", "kafka_messages", specs.ALERT_TRANSITIONS),
    ],
)
def test_output_is_unchanged_when_backlog_exceeds_batch_size(
    spark, archive, monkeypatch, job, table, spec
):
    for part in range(2):
        archive.add(
            table, [ROW_FACTORIES[table]("t", second) for second in range(part, 600, 2)]
        )
    results = []
    for batch_bytes in (cli.BATCH_BYTES, 1):
        monkeypatch.setattr(cli, "BATCH_BYTES", batch_bytes)
        lake = Lake.temporary(spark, "backlog")
        source_args = [
            "--source",
            "archive",
            "--archive",
            archive.path,
            "--table",
            table,
        ]
        cli.main(
            [
                "stream",
                job,
                *source_args,
                "--root",
                lake.root,
                "--database",
                lake.database,
            ],
            spark,
        )
        results.append(collect_rows(lake.read(spec)))
    assert results[0]
    assert_same_rows(*results)


def test_batch_adds_one_file_per_small_partition_and_moves_only_directories(
    lake, archive
):
    for batch in (1, 2):
        for _ in range(4):
            archive.add(
                "kafka_messages",
                [ROW_FACTORIES["kafka_messages"]("t", day * DAY) for day in range(3)],
            )
        with mock.patch.object(
            FileSystem, "move", autospec=True, side_effect=FileSystem.move
        ) as move_spy:
            for start in (ingest.start_bronze_ingest, ingest.start_raw_landing):
                start(archive.stream("kafka_messages"), lake).awaitTermination()
        assert not [
            call
            for call in move_spy.call_args_list
            if call.args[1].endswith(".parquet")
        ]
        for spec in (specs.TURBINE_RAW, specs.IOT_RAW):
            assert (
                collect_rows(get_file_stats(lake.open(spec)).select("n", "n_files"))
                == [(4 * batch, batch)] * 3
            )


def test_large_partition_is_written_by_multiple_tasks(spark, lake, archive):
    for part in range(4):
        archive.add(
            "kafka_messages",
            [
                ROW_FACTORIES["kafka_messages"]("t", second)
                for second in range(part, 8000, 4)
            ],
        )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    try:
        ingest.start_bronze_ingest(
            archive.stream("kafka_messages"), lake
        ).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert get_file_stats(lake.open(specs.TURBINE_RAW)).first().largest_file <= 4000


def test_table_stream_processes_backlog_in_bounded_batches(lake, archive):
    archive.add("turbine_history", [turbine_row("t", day * DAY) for day in range(3)])
    table = lake.create(specs.TURBINE_RAW)
    table.append(archive.read("turbine_history"))
    query = counts.start_device_counts(table.follow(batch_bytes=1), lake)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]


@pytest.mark.parametrize(
    "start, table",
    [
        (statistics.start_turbine_hourly, "turbine_history"),
        (signals.start_latest_signals, "signal_history"),
        (sessions.start_sessions, "hub_events"),
        (signals.start_unique_readings, "hub_events"),
    ],
)
def test_small_batch_with_late_row_has_bounded_io_on_large_table(
    lake, archive, start, table
):
    archive.add(
        table, [ROW_FACTORIES[table](f"t{n % 2000}", 8 * n) for n in range(10_000)]
    )
    start(archive.stream(table), lake).awaitTermination()
    before = get_data_file_mtimes(lake.root)
    reads = []
    original_read = Table.read
    archive.add(
        table,
        [
            ROW_FACTORIES[table](f"t{second % 2}", second)
            for second in (100, *range(80_001, 80_010))
        ],
    )

    def record_read(*args):
        reads.append(original_read(*args))
        return reads[-1]

    with (
        mock.patch.object(Table, "read", record_read),
        mock.patch.object(
            merge, "join_null_safe", wraps=merge.join_null_safe
        ) as join_spy,
    ):
        start(archive.stream(table), lake).awaitTermination()
    scans = [join_spy.call_args_list[0].args[0]] if join_spy.called else reads
    n_written = sum(
        pq.read_metadata(file).num_rows
        for file in get_data_file_mtimes(lake.root).keys() - before.keys()
    )
    assert sum(scan.count() for scan in scans) < 600 and 0 < n_written < 600


def test_late_flags_do_not_read_earlier_transition_partitions(lake, archive):
    def process_flags(*flags):
        messages = [
            kafka_message(n, n, payload(device, n), weatherAlert=flag)
            for device, n, flag in flags
        ]
        archive.add("kafka_messages", messages)
        alerts.start_alert_transitions(
            archive.stream("kafka_messages"), lake
        ).awaitTermination()

    process_flags(
        ("ended", 0, b"true"),
        ("steady", 1, b"true"),
        ("ended", DAY + 8, b"false"),
        ("steady", DAY + 9, b"true"),
    )
    table = lake.open(specs.ALERT_TRANSITIONS)
    # Corrupt the first date partition's file so that any attempt to read it fails.
    (file,) = get_data_file_mtimes(table.layout.current(str(time_at(0).date())))
    file.write_bytes(b"unreadable")
    process_flags(
        ("ended", DAY, b"true"),
        ("ended", DAY + 1, b"false"),
        ("steady", DAY + 2, b"false"),
    )
    stored_df = table.read([time_at(DAY).date()]).select(
        "deviceId", "msg_offset", "raised"
    )
    assert_same_rows(
        stored_df,
        [
            ("ended", DAY + 1, False),
            ("steady", DAY + 2, False),
            ("steady", DAY + 9, True),
        ],
    )
