"""Test the generic operators against plain Python, using small slices and size thresholds to exercise boundaries."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, nullif, when

from gustline.operators.clipping import compute_clipped_statistics
from gustline.operators.components import find_component_roots
from gustline.operators.joins import asof_join
from gustline.operators.medians import lower_median
from gustline.operators.runs import RunRule, find_runs
from gustline.operators.sequences import (
    SLICE,
    time_slice,
    with_balanced_slices,
    with_greatest_before,
    with_previous,
)
from gustline.operators.series import resample, smooth
from gustline.operators.trailing import with_trailing_stats
from tests.support import assert_same_rows, time_at, create_df


@pytest.fixture(scope="module")
def series():
    """Return time-ordered (seconds, value) points for each device, skewed towards one device."""
    rng = random.Random(3)
    points = defaultdict(list)
    for device, count in {"busy": 600, "quiet": 40, "single": 1}.items():
        seconds = -500.0
        for _ in range(count):
            seconds += rng.choice([0.25, 1, 2, 5, 10] * 6 + [30, 30.25, 700, 90_000])
            points[device].append((seconds, rng.choice([1.0, 1.0, 1.0, 2.0, 3.5])))
    return points


@pytest.fixture(scope="module")
def points(spark, series):
    rows = [
        (device, time_at(seconds), value)
        for device, readings in series.items()
        for seconds, value in readings
    ]
    return create_df(
        spark, rows, "deviceId string, timestamp timestamp, value double"
    ).repartition(3)


@pytest.mark.parametrize("slice_seconds", [1, 45, 10**9])
@pytest.mark.parametrize(
    "operator, pick",
    [(with_previous, lambda values: values[-1]), (with_greatest_before, max)],
)
def test_lookback_crosses_slices_and_skips_nulls(
    series, points, operator, pick, slice_seconds
):
    sparse_df = points.withColumn("value", nullif("value", lit(1.0)))
    sliced_df = sparse_df.withColumn(SLICE, time_slice("timestamp", slice_seconds))
    result = operator(sliced_df, {"found": "value"}, ["deviceId"], ["timestamp"])
    expected = []
    for device, readings in series.items():
        for index, (seconds, _) in enumerate(readings):
            previous_values = [value for _, value in readings[:index] if value != 1.0]
            expected.append(
                (
                    device,
                    time_at(seconds),
                    pick(previous_values) if previous_values else None,
                )
            )
    assert_same_rows(result.drop("value"), expected)


def test_balanced_slices_preserve_order_and_split_tied_timestamps(spark):
    instant = when(col("id").between(2000, 6000), 2000).otherwise(col("id"))
    df = spark.range(10_000).select(
        instant.alias("instant"), (-col("id")).alias("tiebreak")
    )
    slices = [
        row[-1]
        for row in sorted(
            with_balanced_slices(df, array("instant", "tiebreak"), 500).collect()
        )
    ]
    assert len(slices) == 10_000 and slices == sorted(slices)
    assert max(Counter(slices).values()) < 2 * 500


def test_balanced_slice_count_is_not_capped_by_sample_size(spark, monkeypatch):
    monkeypatch.setattr("gustline.operators.sequences.MAX_SAMPLE", 100)
    for n_rows in (100_000, 1_000_000, 20_000_000):
        slice_sizes = (
            with_balanced_slices(spark.range(n_rows), array("id"))
            .groupBy(SLICE)
            .count()
        )
        assert slice_sizes.agg(F.max("count")).first()[0] <= 10_000


@pytest.mark.parametrize("slice_seconds", [1, 45, 10**9])
def test_runs_are_independent_of_slice_size(series, points, slice_seconds):
    runs = find_runs(
        points, RunRule({}, level="value"), col("n_points") >= 3, slice_seconds
    )
    expected = []
    for device, readings in series.items():
        for value, run_points in groupby(readings, key=lambda point: point[1]):
            times = [time_at(seconds) for seconds, _ in run_points]
            expected += [(device, value, times[0], times[-1], len(times))] * (
                len(times) >= 3
            )
    assert_same_rows(runs, expected)


def test_filtered_out_run_still_separates_adjacent_runs(spark):
    rows = [("a", time_at(seconds), seconds != 2) for seconds in range(5)]
    levels_df = create_df(
        spark, rows, "deviceId string, timestamp timestamp, hot boolean"
    )
    runs = find_runs(levels_df, RunRule({}, max_gap=60, level="hot"), col("hot"))
    assert_same_rows(
        runs,
        [
            ("a", True, time_at(0), time_at(1), 2),
            ("a", True, time_at(3), time_at(4), 2),
        ],
    )


@pytest.mark.parametrize("seconds", [1, 30])
def test_trailing_statistics_use_inclusive_window_bounds(series, points, seconds):
    aggregations = {func: (func, "value") for func in ("count", "sum", "min", "max")}
    expected = []
    for device, readings in series.items():
        for window_end, value in readings:
            window = [v for t, v in readings if window_end - seconds <= t <= window_end]
            expected.append(
                (
                    device,
                    time_at(window_end),
                    value,
                    len(window),
                    sum(window),
                    min(window),
                    max(window),
                )
            )
    assert_same_rows(
        with_trailing_stats(points, ["deviceId"], "timestamp", seconds, aggregations),
        expected,
    )


@pytest.mark.parametrize("slice_seconds", [7, 600])
def test_asof_join_matches_latest_preferred_candidate_within_tolerance(
    spark, series, points, slice_seconds
):
    probes = [
        (device, seconds)
        for device in ("busy", "unknown", None)
        for seconds in [*range(-520, 2000, 5)] * 2
    ]
    df = create_df(
        spark,
        [*((d, time_at(s)) for d, s in probes), ("busy", None)],
        "deviceId string, asked timestamp",
    )
    candidates_df = points.union(points.withColumn("value", col("value") - 10))
    result = asof_join(
        df,
        candidates_df,
        "deviceId",
        "asked",
        "timestamp",
        30,
        [-col("value")],
        slice_seconds,
    )
    expected = [("busy", None, None, None)]
    for device, as_of in probes:
        matches = [
            (time_at(t), value)
            for t, value in series.get(device, [])
            if as_of - 30 <= t <= as_of
        ]
        expected.append(
            (device, time_at(as_of), *(matches[-1] if matches else (None, None)))
        )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("slice_seconds", [7, 600])
def test_resampling_interpolates_only_short_gaps(series, points, slice_seconds):
    expected = []
    for device, readings in series.items():
        expected += [
            (device, time_at(seconds), value, False)
            for seconds, value in readings
            if seconds % 4 == 0
        ]
        for (start, first), (end, last) in pairwise(readings):
            ticks = [
                t
                for t in range(int(start) - 1, int(end) + 1)
                if t % 4 == 0 and start < t < end <= start + 30
            ]
            expected += [
                (
                    device,
                    time_at(t),
                    first + (last - first) * (t - start) / (end - start),
                    True,
                )
                for t in ticks
            ]
    assert_same_rows(resample(points, "value", 4, 30, slice_seconds), expected)


@pytest.mark.parametrize("half_life", [1, 60, 50_000])
def test_smoothing_matches_sequential_ewma(series, points, half_life):
    expected = []
    for device, readings in series.items():
        previous_seconds, smoothed = readings[0]
        for seconds, value in readings:
            weight = 0.5 ** ((seconds - previous_seconds) / half_life)
            previous_seconds = seconds
            smoothed = weight * smoothed + (1 - weight) * value
            expected.append((device, time_at(seconds), value, smoothed))
    assert_same_rows(smooth(points, "value", half_life), expected)


@pytest.mark.parametrize("task_rows", [0, 10**6])
def test_lower_median_is_exact_regardless_of_iteration_count(spark, task_rows):
    rng = random.Random(5)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(301)
        ],
        "narrow": [8e11 + rng.randrange(10**6) for _ in range(400)],
        "ties": [1.0] * 50 + [2.0] * 50,
        "single": [-3.0],
        None: [0.0, 1e-12, -1e-12, 5.0],
    }
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    result = {
        key: (n, median)
        for key, n, median in lower_median(
            df, ["key"], "x", "median", task_rows
        ).collect()
    }
    assert result == {
        key: (len(values), statistics.median_low(values))
        for key, values in groups.items()
    }


@pytest.mark.parametrize("task_rows", [0, 100, 10**6])
def test_sigma_clipping_is_consistent_for_small_and_large_groups(spark, task_rows):
    rng = random.Random(7)
    groups = {
        "spiky": [rng.gauss(8, 1) for _ in range(300)] + [30.0, 655.35],
        "never settles": [1.0] * 150 + [100.0**power for power in range(1, 8)],
        "exactly on the limit": [0.1] * 9 + [0.7],
        "constant": [0.1] * 30,
    }
    expected = []
    for key, values in groups.items():
        inliers, passes = values, 0
        while passes < 4:
            mean, threshold = statistics.mean(
                inliers
            ), 3.0000000001 * statistics.pstdev(inliers)
            next_inliers = [
                value for value in inliers if abs(value - mean) <= threshold
            ]
            if len(next_inliers) == len(inliers):
                break
            inliers, passes = next_inliers, passes + 1
        expected.append(
            (
                key,
                len(values),
                len(inliers),
                statistics.mean(inliers),
                statistics.pstdev(inliers),
                passes,
            )
        )
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    assert_same_rows(
        compute_clipped_statistics(df, "key", "x", 3, 4, task_rows), expected
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(9).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(400, 450)),
        (600, 601),
        (601, 602),
        (602, 600),
        (7, 7),
    ]
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 400) for node in [*range(401, 450), 500]),
    ]
    roots = find_component_roots(
        create_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert_same_rows(roots, [*expected, (601, 600), (602, 600)])
