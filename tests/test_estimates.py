"""Tests that compare sketch estimates and samples with exact results."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql.functions import col, format_string, timestamp_seconds

from gustline.analytics.traffic import active_devices
from gustline.analytics.turbines import sample_per_device
from gustline.plans import readings, traffic
from gustline.plans.expected import expand_fragments
from gustline.sources.inputs import read_table
from tests.support import assert_same_rows, collect_rows, run_sql


def query_exact_rows(statement, data_dir):
    return run_sql(expand_fragments(statement), data_dir)[1]


def test_latency_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    statement = """SELECT logged_at::DATE, list_sort(list(device_latency_ms))
        FROM $kafka WHERE device_latency_ms IS NOT NULL GROUP BY 1"""
    latencies = dict(query_exact_rows(statement, data_dir))
    result = collect_rows(traffic.approx_latency_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (date, len(values)) for date, values in latencies.items()
    )
    for date, n, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(latencies[date], estimate) + 1,
                bisect_right(latencies[date], estimate) + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.001 * n + 1 for rank in ranks)


def test_active_device_estimates_are_within_five_percent(spark, data_dir):
    statement = "SELECT logged_at::DATE, deviceId, timestamp FROM $kafka WHERE deviceId NOTNULL AND timestamp NOTNULL"
    reports = defaultdict(list)
    for date, device, time in query_exact_rows(statement, data_dir):
        reports[date].append((device, time))
    result = collect_rows(traffic.approx_active_devices(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (date, len(daily_reports)) for date, daily_reports in reports.items()
    )
    for date, _, *estimates in result:
        weekly_devices = {
            device
            for day, daily_reports in reports.items()
            if 0 <= (date - day).days < 7
            for device, _ in daily_reports
        }
        exact_counts = (
            len({device for device, _ in reports[date]}),
            len(set(reports[date])),
            len(weekly_devices),
        )
        for estimate, exact_count in zip(estimates, exact_counts, strict=True):
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_active_device_estimates_stay_accurate_at_high_cardinality(spark):
    messages = spark.range(300_000).select(
        timestamp_seconds(col("id")).alias("timestamp"),
        format_string('{"timestamp":"2025-07-09 00:00:00","deviceId":"d%d"}', "id")
        .cast("binary")
        .alias("value"),
    )
    *_, (_, n, n_devices, n_reports, n_weekly_devices) = sorted(
        collect_rows(active_devices(messages))
    )
    assert (
        max(
            abs(n_devices / n - 1),
            abs(n_reports / n - 1),
            abs(n_weekly_devices / 300_000 - 1),
        )
        < 0.02
    )


def test_sample_is_complete_ordered_and_unbiased(spark, data_dir):
    statement = """SELECT deviceId, timestamp, max(rpm) FROM $turbines
        WHERE deviceId NOTNULL AND timestamp NOTNULL AND isfinite(rpm) GROUP BY ALL"""
    points = defaultdict(dict)
    sampled_times = defaultdict(list)
    for device, time, rpm in query_exact_rows(statement, data_dir):
        points[device][time] = rpm
    for device, sample_number, time, rpm, n_points in sorted(
        collect_rows(readings.sample_per_turbine(spark, data_dir))
    ):
        sampled_times[device].append(time)
        assert (sample_number, rpm, n_points) == (
            len(sampled_times[device]),
            points[device][time],
            len(points[device]),
        )
    in_first_half = []
    for device, device_points in points.items():
        assert sampled_times[device] == sorted(set(sampled_times[device])) and len(
            sampled_times[device]
        ) == min(len(device_points), 20)
        if len(device_points) > 20:
            in_first_half += [
                time <= statistics.median_low(device_points)
                for time in sampled_times[device]
            ]
    if in_first_half:
        assert abs(statistics.mean(in_first_half) - 0.5) <= 0.03 + 2 / math.sqrt(
            len(in_first_half)
        )


def test_sample_ignores_row_order_and_duplicates(spark, awkward_dir):
    turbines = read_table(spark, awkward_dir, "turbine_history")
    assert_same_rows(
        sample_per_device(turbines.union(turbines).repartition(5)),
        sample_per_device(turbines),
    )
