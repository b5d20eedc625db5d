"""Tests for running named queries against lake tables."""

import datetime

import pytest
from pyspark.sql.functions import col

from gustline.maintenance.loading import load_archive
from gustline.plans import expected
from gustline.plans.registry import get_named_queries
from gustline.sources.inputs import LakeInputs, read_table, stream_table
from gustline.storage.lake import Lake
from gustline.storage.merge import overwrite
from gustline.storage.specs import TURBINE_RAW
from gustline.streaming.ingest import start_raw_landing
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    time_at,
    create_df,
    turbine_row,
)


@pytest.fixture(scope="module")
def filled_lake(spark, fleet_dir):
    """Return a lake with the archive loaded twice and the raw event hub messages ingested."""
    lake = Lake.temporary(spark, "inputs")
    for _ in range(2):
        load_archive(fleet_dir, lake)
    start_raw_landing(
        stream_table(spark, fleet_dir, "hub_events"), lake
    ).awaitTermination()
    return lake


@pytest.mark.parametrize(
    "name", ["site_daily_report", "ingest_quality_daily", "stream_turbine_hourly"]
)
def test_lake_query_results_match_source_archive(spark, filled_lake, fleet_dir, name):
    assert_matches_sql(
        get_named_queries()[name](spark, LakeInputs(filled_lake)),
        expected.load_statements()[name],
        fleet_dir,
    )


def test_date_range_filters_readings_but_not_device_registry(
    spark, filled_lake, fleet_dir
):
    start_date = datetime.date(2025, 6, 24)
    end_date = datetime.date(2025, 6, 26)
    inputs = LakeInputs(filled_lake, start_date, end_date)
    expected_weather = read_table(spark, fleet_dir, "weather_history").filter(
        col("date").between(start_date, end_date)
    )
    assert_same_rows(inputs.read("weather_history"), expected_weather)
    assert_same_rows(inputs.read("devices"), read_table(spark, fleet_dir, "devices"))
    with pytest.raises(ValueError, match="range of dates"):
        inputs.stream("weather_history")


def test_streaming_query_reads_current_table_snapshot(spark, lake):
    def query_device_counts():
        return get_named_queries()["stream_device_counts"](spark, LakeInputs(lake))

    table = lake.create(TURBINE_RAW)
    assert query_device_counts().isEmpty()
    table.append(
        create_df(
            spark,
            [turbine_row("old", 0), turbine_row("kept", None)],
            TURBINE_RAW.columns,
        )
    )
    overwrite(
        table,
        create_df(spark, [turbine_row("new", 0)] * 2, TURBINE_RAW.columns),
        [time_at(0).date()],
    )
    assert_same_rows(query_device_counts(), [("kept", 1), ("new", 2)])


def test_missing_input_error_includes_table_name(filled_lake):
    with pytest.raises(ValueError, match="sensor_samples"):
        LakeInputs(filled_lake).read("sensor_samples")
    with pytest.raises(FileNotFoundError, match="signals"):
        LakeInputs(filled_lake).read("signal_history")
