"""Test the physical plan properties that determine query cost on large tables."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, lit

from gustline.operators.joins import join_summary, prepare_for_skew_join
from gustline.plans import messages, readings, tables, traffic
from gustline.plans.registry import get_named_queries, discover_queries

REPORTS = discover_queries(messages, readings, traffic)


def get_query_plan(df, mode="simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, fleet_dir, name
):
    assert not re.findall(
        "Python|Pandas|Cartesian|NestedLoop",
        get_query_plan(REPORTS[name](spark, fleet_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "parse_telemetry",
        "split_weather",
        "key_value",
        "explode_batch",
        "message_latency",
    ],
)
def test_decoding_parses_once_and_does_not_shuffle(spark, fleet_dir, name):
    plan = get_query_plan(get_named_queries()[name](spark, fleet_dir))
    assert plan.count("from_json(") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "name, columns",
    [
        ("offset_gaps", "partition_id:bigint,msg_offset:bigint,timestamp:timestamp"),
        ("device_counts", "value:binary"),
        ("approx_active_devices", "timestamp:timestamp,value:binary"),
        ("stuck_sensors", "timestamp:timestamp,deviceid:string,rpm:double"),
    ],
)
def test_unused_columns_are_pruned(spark, fleet_dir, name, columns):
    plan = get_query_plan(get_named_queries()[name](spark, fleet_dir), "formatted")
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {columns}


@pytest.mark.parametrize(
    "name",
    ["out_of_order_readings", "offset_gaps", "rolling_rpm", "smoothed_temperature"],
)
def test_rows_and_aggregates_share_one_file_scan(spark, fleet_dir, name):
    result = get_named_queries()[name](spark, fleet_dir)
    result.collect()
    assert get_query_plan(result).split("== Initial Plan ==")[0].count("FileScan") == 1


@pytest.mark.parametrize(
    "name, n_fields", [("device_counts", 2), ("split_turbine", 5), ("split_weather", 6)]
)
def test_only_required_payload_fields_are_parsed(spark, fleet_dir, name, n_fields):
    assert (
        get_query_plan(get_named_queries()[name](spark, fleet_dir)).count(
            "StructField("
        )
        == n_fields
    )


def test_date_range_prunes_partitions(spark, fleet_dir):
    plan = get_query_plan(tables.bronze_date_scan(spark, fleet_dir), "formatted")
    assert re.search("PartitionFilters: .*>= 2025-06-28.*<= 2025-07-02", plan)


@pytest.mark.parametrize(
    "join",
    [
        join_summary,
        lambda df, summary, keys: df.join(prepare_for_skew_join(summary), keys),
    ],
)
def test_skew_join_splits_hot_key_when_summary_is_too_large_to_broadcast(spark, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000, numPartitions=8).select(
        least("id", lit(10_000)).alias("key"), "id"
    )
    joined_df = join(skewed_df, skewed_df.groupBy("key").count(), ["key"]).agg(
        count("*"), F.max("id")
    )
    assert joined_df.collect() == [(100_000, 99_999)]
    assert "skew=true" in get_query_plan(joined_df)
