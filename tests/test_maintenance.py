"""Tests for table compaction, replay, backfill and cleaning."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import nullcontext

import pytest

from gustline.maintenance.backfill import merge_uploads
from gustline.maintenance.cleaning import clean_turbines, quarantine_missing_device_ids
from gustline.maintenance.compaction import compact, get_file_stats
from gustline.maintenance.replay import replay_date
from gustline.sources.inputs import read_table
from gustline.storage import specs
from gustline.storage.files import FileSystem
from gustline.storage.layout import Layout
from gustline.storage.lock import ConcurrentWriteError
from gustline.storage.table import Table
from gustline.streaming.ingest import start_bronze_ingest
from tests.support import (
    DAY,
    assert_same_rows,
    time_at,
    inject_failure,
    create_df,
    kafka_message,
    payload,
    collect_rows,
    turbine_row,
)


def test_compaction_preserves_rows_and_bounds_file_size_and_count(
    spark, lake, awkward_dir
):
    table = lake.create(specs.TURBINE_RAW)
    history = read_table(spark, awkward_dir, "turbine_history")
    duplicates = create_df(
        spark, [turbine_row("stuck", 40 * DAY)] * 2500, specs.TURBINE_RAW.columns
    )
    for df in (history, duplicates, history):
        table.append(df.repartition(3))
    before = collect_rows(table.read())
    compact(table, rows_per_file=100)
    assert_same_rows(table.read(), before)
    for _, n_rows, n_files, max_file_rows in collect_rows(get_file_stats(table)):
        min_files = math.ceil(n_rows / 100)
        assert max_file_rows <= 100 and min_files <= n_files <= 2 * min_files - 1


def test_compaction_rewrites_only_selected_partition(spark, lake):
    table = lake.create(specs.TURBINE_RAW)
    for _ in range(3):
        table.append(
            create_df(
                spark,
                [turbine_row("a", 0), turbine_row("a", DAY)],
                specs.TURBINE_RAW.columns,
            )
        )
    compact(table, [time_at(0).date()])
    assert_same_rows(
        get_file_stats(table),
        [(time_at(0).date(), 3, 1, 3), (time_at(DAY).date(), 3, 3, 1)],
    )


def test_compaction_rewrites_entire_unpartitioned_table(spark, lake):
    table = lake.create(specs.DEVICE_COUNTS)
    for n in range(3):
        table.append(create_df(spark, [("a", n)], specs.DEVICE_COUNTS.columns))
    compact(table)
    assert collect_rows(get_file_stats(table)) == [("all", 3, 1, 3)]


def test_replay_ingests_late_data_for_target_date_only(lake, archive):
    on_time_payloads = [
        payload("t", 5, rpm=1.0),
        payload("t", -DAY, rpm=2.0),
        payload("withdrawn", 5, temperature=20.0),
        None,
    ]
    archive.add(
        "kafka_messages",
        [
            kafka_message(offset, 9, value)
            for offset, value in enumerate(on_time_payloads)
        ],
    )
    start_bronze_ingest(archive.stream("kafka_messages"), lake).awaitTermination()
    non_utc_payload = (
        b'{"timestamp":"2025-07-08T23:00:07-01:00","deviceId":"t","rpm":4}'
    )
    late_payloads = [
        payload("t", 6, rpm=3.0),
        non_utc_payload,
        payload("t", -DAY, rpm=9.0),
    ]
    archive.add(
        "kafka_messages",
        [
            kafka_message(offset, 3 * DAY, value)
            for offset, value in enumerate(late_payloads, 10)
        ],
    )
    other_partition_version = lake.open(specs.TURBINE_RAW).layout.current("2025-07-08")
    expected = [
        turbine_row("t", seconds, rpm, None)
        for seconds, rpm in [(5, 1.0), (-DAY, 2.0), (6, 3.0), (7, 4.0)]
    ]

    for _ in range(2):
        replay_date(
            archive.read("kafka_messages").filter("msg_offset != 2"),
            lake,
            time_at(0).date(),
        )
        assert_same_rows(lake.read(specs.TURBINE_RAW), [*expected, (None,) * 5])
        assert lake.read(specs.WEATHER_RAW).isEmpty()
    assert (
        lake.open(specs.TURBINE_RAW).layout.current("2025-07-08")
        == other_partition_version
    )


@pytest.mark.parametrize(
    "broken_step",
    [(FileSystem, "move", 0), (Layout, "next", 1), (Table, "_publish", 1)],
)
def test_interrupted_merge_can_be_retried_and_preserves_other_partitions(
    spark, lake, archive, broken_step
):
    table = lake.create(specs.TURBINE_RAW)
    unchanged_rows = [turbine_row("a", 1), turbine_row("a", DAY), turbine_row(None, 0)]
    wrong_partition_row = (None, *turbine_row("a", 0)[1:])
    table.append(
        create_df(
            spark,
            [
                *unchanged_rows,
                turbine_row("a", 0),
                turbine_row("a", 0),
                wrong_partition_row,
            ],
            specs.TURBINE_RAW.columns,
        )
    )
    other_partition_version = table.layout.current("2025-07-10")
    batch = (
        b"["
        + b",".join(
            [payload("a", 0, rpm=1.0), payload("a", 0, rpm=2.0), payload("b", 2 * DAY)]
        )
        + b"]"
    )
    archive.add("batched_messages", [kafka_message(0, 0, batch)[:-1]])

    with inject_failure(*broken_step), pytest.raises(OSError, match="staged"):
        merge_uploads(table, archive.read("batched_messages"))
    for _ in range(2):
        merge_uploads(lake.open(specs.TURBINE_RAW), archive.read("batched_messages"))
        assert_same_rows(
            table.read(),
            [
                *unchanged_rows,
                turbine_row("a", 0, 2.0, None),
                turbine_row("b", 2 * DAY, None, None),
            ],
        )
    assert table.layout.current("2025-07-10") == other_partition_version


@pytest.mark.parametrize(
    "moment",
    [(Table, "lock"), (Layout, "next")],
    ids=["before the check", "before the switch"],
)
@pytest.mark.parametrize("job", ["compact", "replay", "backfill"])
def test_rewrite_preserves_concurrently_appended_row(
    spark, lake, archive, monkeypatch, job, moment
):
    archive.add(
        "batched_messages", [kafka_message(0, 0, payload("t", 0, rpm=1.0))[:-1]]
    )
    start_bronze_ingest(archive.stream("batched_messages"), lake).awaitTermination()
    table = lake.open(specs.TURBINE_RAW)
    concurrent_writer = lake.open(specs.TURBINE_RAW)
    messages = archive.read("batched_messages")
    rewrites = {
        "compact": lambda: compact(table),
        "replay": lambda: replay_date(messages, lake, time_at(0).date()),
        "backfill": lambda: merge_uploads(table, messages),
    }

    def inject_concurrent_append(*args):
        monkeypatch.undo()
        append_futures.append(
            pool.submit(
                concurrent_writer.append,
                create_df(spark, [turbine_row("new", 1)], specs.TURBINE_RAW.columns),
            )
        )
        wait(append_futures, timeout=None if moment[1] == "lock" else 1)
        return getattr(*moment)(*args)

    append_futures = []
    monkeypatch.setattr(*moment, inject_concurrent_append)
    with ThreadPoolExecutor(1) as pool, (
        pytest.raises(ConcurrentWriteError) if moment[1] == "lock" else nullcontext()
    ):
        rewrites[job]()
    append_futures[0].result()
    assert_same_rows(
        lake.open(specs.TURBINE_RAW).read().select("deviceId"), [("t",), ("new",)]
    )


def test_clean_and_rejected_row_counts_sum_to_input_count(spark, lake, awkward_dir):
    history = read_table(spark, awkward_dir, "turbine_history")
    for _ in range(2):
        clean_turbines(history, lake)
    reasons = Counter(
        row.reason
        for row in lake.read(specs.TURBINE_REJECTED).select("reason").collect()
    )
    n_valid = sum(
        row.n_copies
        for row in lake.read(specs.TURBINE_CLEAN).select("n_copies").collect()
    )
    assert set(reasons) == {"not_a_turbine", "no_timestamp", "bad_rpm", "bad_angle"}
    assert reasons.total() + n_valid == history.count()


def test_quarantine_is_idempotent(lake, archive):
    # Synthetic malformed payloads.
    reasons = {None: "empty", b"\xff{": "not_object", b"{}": "no_device"}
    values = [*reasons, payload("", 0)]
    archive.add(
        "kafka_messages",
        [kafka_message(offset, 0, value) for offset, value in enumerate(values)],
    )
    for _ in range(2):
        quarantine_missing_device_ids(archive.read("kafka_messages"), lake)
    assert_same_rows(
        lake.read(specs.QUARANTINE).select("body", "reason"), reasons.items()
    )
