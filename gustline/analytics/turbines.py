"""Reports on the bronze turbine table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, xxhash64

from gustline.functions.numbers import is_finite
from gustline.functions.signals import is_valid_speed
from gustline.functions.times import MINUTE, period_start, plus_seconds
from gustline.operators.clipping import compute_clipped_statistics
from gustline.operators.runs import RunRule, find_runs
from gustline.operators.sequences import SLICE, time_slice, to_points, with_previous
from gustline.operators.series import resample
from gustline.operators.trailing import with_trailing_stats

COUNT_WINDOW_SECONDS = 10


def device_counts(df: DataFrame) -> DataFrame:
    """Count rows per device, sorted by device ID with nulls first. Streaming input requires complete output mode."""
    return df.groupBy("deviceId").agg(count("*").alias("n")).orderBy("deviceId")


def with_window(df: DataFrame, window_seconds: int) -> DataFrame:
    """Add `window_start` and `window_end` for the tumbling window that contains `timestamp`."""
    start = period_start("timestamp", window_seconds)
    return df.withColumns(
        {"window_start": start, "window_end": plus_seconds(start, window_seconds)}
    )


def window_counts(
    df: DataFrame, window_seconds: int = COUNT_WINDOW_SECONDS
) -> DataFrame:
    """Count rows per device and tumbling window, excluding rows with a null timestamp."""
    windowed = with_window(df.filter(col("timestamp").isNotNull()), window_seconds)
    return windowed.groupBy("deviceId", "window_start", "window_end").agg(
        count("*").alias("n")
    )


def _rpm_points(turbines: DataFrame) -> DataFrame:
    return to_points(turbines, "rpm", is_valid_speed("rpm"))


def rolling_rpm(turbines: DataFrame, window_seconds: int = 5 * MINUTE) -> DataFrame:
    """Return each reading with rotor speed statistics over a trailing window and the previous rotor speed."""
    sliced = _rpm_points(turbines).withColumn(SLICE, time_slice("timestamp"))
    points = with_previous(sliced, {"previous_rpm": "rpm"}, ["deviceId"], ["timestamp"])
    statistics = {
        "n_points": ("count", "rpm"),
        **{f"{agg}_rpm": (agg, "rpm") for agg in ("sum", "min", "max")},
    }
    return with_trailing_stats(
        points, ["deviceId"], "timestamp", window_seconds, statistics
    ).select(
        "deviceId",
        "timestamp",
        "rpm",
        "n_points",
        (col("sum_rpm") / col("n_points")).alias("avg_rpm"),
        "min_rpm",
        "max_rpm",
        "previous_rpm",
    )


def stuck_sensors(turbines: DataFrame, min_points: int = 5) -> DataFrame:
    """Find runs of identical nonzero rotor speeds, which indicate a stuck sensor."""
    is_stuck = (col("rpm") > 0) & (col("n_points") >= min_points)
    runs = find_runs(
        _rpm_points(turbines), RunRule(measures={}, level="rpm"), wanted=is_stuck
    )
    return runs.select("deviceId", "started_at", "ended_at", "rpm", "n_points")


def resample_rpm(
    turbines: DataFrame, step: int = 10, max_gap: int = MINUTE
) -> DataFrame:
    """Resample rotor speeds at intervals of `step` seconds; gaps longer than `max_gap` are not filled."""
    return resample(_rpm_points(turbines), "rpm", step, max_gap)


def sample_per_device(
    turbines: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a deterministic, hash-based sample of up to `sample_size` readings per device.

    Spark applies the rank limit in each task before the shuffle, so a high-volume device does not cause skew.
    """
    points = to_points(turbines, "rpm", is_finite("rpm"))
    window = Window.partitionBy("deviceId")
    hash_rank = row_number().over(
        window.orderBy(xxhash64(lit(seed), "deviceId", "timestamp"), "timestamp")
    )
    sampled = points.withColumn("draw", hash_rank).filter(col("draw") <= sample_size)
    totals = points.groupBy("deviceId").agg(count("rpm").alias("n_points"))
    numbered = sampled.withColumn(
        "pick", row_number().over(window.orderBy("timestamp"))
    )
    return numbered.join(totals, "deviceId").select(
        "deviceId", "pick", "timestamp", "rpm", "n_points"
    )


def baseline_rpm(
    turbines: DataFrame, sigmas: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each turbine's baseline rotor speed: the mean and standard deviation after sigma clipping outliers."""
    speeds = turbines.filter(col("deviceId").isNotNull() & is_valid_speed("rpm"))
    statistics = compute_clipped_statistics(
        speeds, "deviceId", "rpm", sigmas, max_iterations
    )
    return statistics.withColumnsRenamed(
        {"mean": "mean_rpm", "stddev": "stddev_rpm", "passes": "rounds"}
    )
