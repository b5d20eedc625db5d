"""Test table registration, idempotent writes, and recovery from a failure at each write step."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from gustline.storage.definition import Storage
from gustline.storage.files import FileSystem
from gustline.storage.lake import Lake
from gustline.storage.layout import Layout
from gustline.storage.lock import ConcurrentWriteError
from gustline.storage.merge import overwrite
from gustline.storage.scratch import materialize, scratch_folder
from gustline.storage.specs import DEVICE_COUNTS, TURBINE_RAW
from tests.support import (
    DAY,
    assert_same_rows,
    time_at,
    get_data_file_mtimes,
    inject_failure,
    create_df,
    with_new_catalog,
    turbine_row,
)

ROWS = [turbine_row("a", 0), turbine_row("b", DAY), turbine_row("c", None)]
FIRST_DAY = time_at(0).date()


@pytest.fixture
def rows(spark):
    return create_df(spark, ROWS, TURBINE_RAW.columns)


@pytest.fixture
def table(lake, rows):
    table = lake.create(TURBINE_RAW)
    table.append(rows)
    return table


def test_new_table_is_queryable_before_first_write(spark, lake):
    assert spark.sql(f"SELECT * FROM {lake.create(TURBINE_RAW).name}").isEmpty()


def test_missing_table_directory_raises(lake):
    with pytest.raises(FileNotFoundError, match="turbine_raw"):
        lake.open(TURBINE_RAW)
    with pytest.raises(FileNotFoundError, match="turbine_raw"):
        lake.find("turbine_raw")


def test_registration_is_idempotent(spark, lake, table):
    lake.open(TURBINE_RAW)
    assert_same_rows(lake.create(TURBINE_RAW).read(), ROWS)
    assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"


def test_create_rejects_conflicting_table_name_or_location(
    spark, lake, table, tmp_path
):
    with pytest.raises(ValueError, match="belongs to another table"):
        Lake(spark, str(tmp_path / "elsewhere"), lake.database).create(TURBINE_RAW)
    with pytest.raises(ValueError, match="another definition"):
        lake.create(replace(TURBINE_RAW, columns="date date, rpm string"))
    assert_same_rows(table.read(), ROWS)


def test_root_path_supports_special_characters(lake, rows, tmp_path):
    special_chars_lake = replace(lake, root=str(tmp_path / "it's 100% Süd, hourly"))
    table = special_chars_lake.create(TURBINE_RAW)
    table.append(rows)
    table.rewrite(lambda df: df.union(df), [None])
    assert_same_rows(special_chars_lake.open(TURBINE_RAW).read(), [*ROWS, ROWS[2]])


def test_append_with_same_label_is_idempotent(lake, table, rows):
    table.append(rows, "batch-1")
    lake.open(TURBINE_RAW).append(rows, "batch-1")
    assert_same_rows(table.read(), ROWS * 2)


def test_multi_file_append_moves_all_files(spark, table):
    columns = [
        lit(FIRST_DAY),
        lit(None).cast("timestamp"),
        lit("many"),
        lit(1.0),
        lit(2.0),
    ]
    table.append(
        spark.range(50, numPartitions=50).select(columns).toDF(*table.schema.names)
    )
    assert (
        table.read([FIRST_DAY]).count()
        == table.layout.count_files(str(FIRST_DAY))
        == 51
    )


@pytest.mark.parametrize(
    "broken_step", [("move", 0), ("merge", 0), ("merge", 1), ("merge", 2)]
)
def test_retry_completes_append_after_failure_at_any_step(
    lake, table, rows, broken_step
):
    with inject_failure(FileSystem, *broken_step), pytest.raises(
        OSError, match="staged"
    ):
        table.append(rows, "batch-1")
    lake.open(TURBINE_RAW).append(rows, "batch-1")
    assert_same_rows(table.read(), ROWS * 2)


def test_rewrite_preserves_old_files_and_is_visible_from_new_catalog(lake, table):
    original_mtimes = get_data_file_mtimes(table.path)
    table.rewrite(
        lambda df: df.filter("deviceId = 'a'").withColumn("rpm", lit(1.0)),
        [FIRST_DAY, None],
    )
    expected = [turbine_row("a", 0, rpm=1.0), ROWS[1]]
    assert_same_rows(table.read(), expected)
    assert_same_rows(with_new_catalog(lake).find("turbine_raw").read(), expected)
    assert original_mtimes.items() <= get_data_file_mtimes(table.path).items()


def test_rewrite_failure_before_commit_leaves_table_unchanged(lake, table, rows):
    with inject_failure(FileSystem, "move"), pytest.raises(OSError, match="staged"):
        overwrite(table, rows.limit(0))
    assert_same_rows(table.read(), ROWS)
    assert_same_rows(with_new_catalog(lake).open(TURBINE_RAW).read(), ROWS)


@pytest.mark.parametrize("dates_done", [0, 1, 2])
def test_retry_completes_partial_rewrite_exactly_once(lake, table, dates_done):
    def duplicate_rows(df):
        return df.union(df)

    with inject_failure(Layout, "next", after=dates_done), pytest.raises(
        OSError, match="staged"
    ):
        table.rewrite(duplicate_rows, label="batch-1")
    assert_same_rows(table.read(), ROWS)
    assert_same_rows(
        with_new_catalog(lake).open(TURBINE_RAW).read(), [*ROWS, *ROWS[:dates_done]]
    )
    for _ in range(2):
        lake.open(TURBINE_RAW).rewrite(duplicate_rows, label="batch-1")
        assert_same_rows(table.read(), ROWS * 2)


def test_rewrite_reads_changes_committed_through_another_catalog(lake, table):
    with_new_catalog(lake).open(TURBINE_RAW).rewrite(lambda df: df.union(df))
    table.rewrite(lambda df: df)
    assert_same_rows(table.read(), ROWS * 2)


def test_superseded_directories_can_be_deleted(lake, table, rows):
    for _ in range(2):
        table.rewrite(lambda df: df, [FIRST_DAY])
    superseded_dirs = table.layout.superseded()
    assert len(superseded_dirs) == 2
    for path in superseded_dirs:
        shutil.rmtree(path.removeprefix("file:"))
    reopened_table = with_new_catalog(lake).open(TURBINE_RAW)
    reopened_table.append(rows)
    assert_same_rows(reopened_table.read(), ROWS * 2)
    assert reopened_table.layout.superseded() == []


def test_rewrite_detects_concurrent_append(lake, table, rows):
    def transform_with_concurrent_append(df):
        lake.open(TURBINE_RAW).append(rows)
        return df.limit(1)

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(transform_with_concurrent_append)
    assert_same_rows(table.read(), ROWS * 2)
    assert not get_data_file_mtimes(f"{table.home}/_staging")


def test_rewrite_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="outside"):
        overwrite(table, rows, [FIRST_DAY])


def test_retry_of_interrupted_rewrite_conflicts_with_later_append(lake, table, rows):
    with inject_failure(Layout, "next"), pytest.raises(OSError, match="staged"):
        table.rewrite(lambda df: df, label="batch-1")
    table.append(rows)
    with pytest.raises(ConcurrentWriteError):
        lake.open(TURBINE_RAW).rewrite(lambda df: df, label="batch-1")
    assert_same_rows(table.read(), ROWS * 2)


def test_write_lock_is_exclusive(table):
    def hold_lock(_):
        with table.lock():
            holders.append(1)
            time.sleep(0.02)
            n_holders = len(holders)
            holders.pop()
        return n_holders

    holders = []
    with ThreadPoolExecutor(4) as pool:
        assert set(pool.map(hold_lock, range(12))) == {1}


def test_abandoned_lock_lease_expires(table, rows, monkeypatch):
    monkeypatch.setattr("gustline.storage.lock.LEASE_SECONDS", 3)
    abandoned_lock = table.lock().__enter__()
    table.append(rows)
    with pytest.raises(TimeoutError):
        abandoned_lock.renew()


@pytest.mark.parametrize("followable, files_left", [(True, 3), (False, 2)])
def test_run_deletes_only_its_own_superseded_files(
    spark, lake, monkeypatch, followable, files_left
):
    table = replace(
        lake, storage=Storage(followable=followable, grace_seconds=0)
    ).create(DEVICE_COUNTS)
    with monkeypatch.context() as patch:
        patch.setattr("gustline.storage.table._RUN", "earlier")
        table.append(create_df(spark, [("a", 0)], DEVICE_COUNTS.columns))
    prior_run_mtimes = get_data_file_mtimes(table.home)
    table.append(create_df(spark, [("a", 1)], DEVICE_COUNTS.columns))
    for n in range(2, 5):
        overwrite(table, create_df(spark, [("a", n)], DEVICE_COUNTS.columns))
    assert (
        prior_run_mtimes.items() <= get_data_file_mtimes(table.home).items()
        and len(get_data_file_mtimes(table.home)) == files_left
    )
    assert not list(Path(lake.root).glob("gold/*/_staging/*/*"))
    assert_same_rows(table.read(), [("a", 4)])


def test_short_run_schedules_superseded_files_for_deletion_at_exit(table, monkeypatch):
    scheduled_paths = []
    monkeypatch.setattr(
        FileSystem, "remove_at_exit", lambda _, path: scheduled_paths.append(path)
    )
    for _ in range(3):
        table.rewrite(lambda df: df, [FIRST_DAY])
    assert (
        scheduled_paths == table.layout.superseded()[1:] and len(scheduled_paths) == 2
    )


def test_non_followable_table_rejects_streaming_reads(lake):
    with pytest.raises(ValueError, match="follower"):
        replace(lake, storage=Storage(followable=False)).create(TURBINE_RAW).follow()


def test_scratch_space_uses_shared_checkpoint_directory(spark, rows):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(rows, "test")
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert_same_rows(materialized_df, ROWS)


def test_scratch_folder_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")
