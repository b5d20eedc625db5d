"""Resampling and smoothing of irregular time series. Both take the output of `sequences.to_points`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from gustline.functions.numbers import floor_div
from gustline.functions.times import MICROS_PER_SECOND, seconds_between
from gustline.operators.sequences import (
    SLICE,
    SLICE_SECONDS,
    slice_window,
    time_slice,
    with_overlap,
)

_HALF_LIVES_PER_SLICE = 10

# 0.5 ** 1075 underflows to 0 in double precision, so slices further back than this have zero weight.
_SLICES_UNTIL_UNDERFLOW = 1075 // _HALF_LIVES_PER_SLICE + 2


def resample(
    points_df: DataFrame,
    value_col: str,
    step_seconds: int,
    max_gap_seconds: int,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Resample each device's `value_col` at multiples of `step_seconds`.

    Gaps of up to `max_gap_seconds` are linearly interpolated. Each point generates the grid timestamps in the
    interval (previous timestamp, current timestamp].
    """
    step_micros = step_seconds * MICROS_PER_SECOND
    current_ts = unix_micros("timestamp")
    prev_ts = col("_before")
    grid_ts = col("_tick") * step_micros
    window = slice_window("deviceId").orderBy("timestamp")
    segments_df = (
        with_overlap(points_df, "timestamp", max_gap_seconds, slice_seconds)
        .withColumns(
            {
                "_before": lag(current_ts).over(window),
                "_value_before": lag(value_col).over(window),
            }
        )
        .filter(col(SLICE) == time_slice("timestamp", slice_seconds))
    )
    start_ts = when(
        current_ts - prev_ts <= max_gap_seconds * MICROS_PER_SECOND, prev_ts
    ).otherwise(current_ts - 1)
    first_tick = floor_div(start_ts, step_micros) + 1
    last_tick = floor_div(current_ts, step_micros)
    grid_df = segments_df.filter(first_tick <= last_tick).withColumn(
        "_tick", explode(sequence(first_tick, last_tick))
    )
    interpolated = col("_value_before") + (col(value_col) - col("_value_before")) * (
        (grid_ts - prev_ts) / (current_ts - prev_ts)
    )
    return grid_df.select(
        "deviceId",
        timestamp_micros(grid_ts).alias("grid_time"),
        when(grid_ts == current_ts, col(value_col))
        .otherwise(interpolated)
        .alias(value_col),
        (grid_ts != current_ts).alias("interpolated"),
    )


def smooth(points_df: DataFrame, value_col: str, half_life: int) -> DataFrame:
    """Add `smoothed`, the exponential moving average of `value_col` with a half-life of `half_life` seconds.

    The recurrence `s[i] = w * s[i-1] + (1 - w) * x[i]` looks sequential, but unrolls to a sum. Each change in
    value adds a residual of `x[j-1] - x[j]`, which decays from the timestamp of point `j-1`:

        s[i] = x[i] + sum over j <= i of (x[j-1] - x[j]) * 0.5 ** ((t[i] - t[j-1]) / half_life)

    Residuals are scaled to the start of their time slice to keep the exponents small, then accumulated with a
    running sum. Each slice then adds the decayed totals carried over from earlier slices.
    """
    slice_seconds = half_life * _HALF_LIVES_PER_SLICE

    def growth_factor(timestamp: Column) -> Column:
        return F.pow(
            2.0,
            seconds_between(timestamp_seconds(col(SLICE) * slice_seconds), timestamp)
            / half_life,
        )

    window = slice_window("deviceId").orderBy("timestamp")
    residual = (lag(value_col).over(window) - col(value_col)) * growth_factor(
        lag("timestamp").over(window)
    )
    residuals_df = (
        points_df.withColumn(SLICE, time_slice("timestamp", slice_seconds))
        .withColumn("_step", coalesce(residual, lit(0.0)))
        .withColumn("_lag", F.sum("_step").over(window))
    )

    slice_stats_df = residuals_df.groupBy("deviceId", SLICE).agg(
        F.sum("_step").alias("_inner"),
        min_by(value_col, "timestamp").alias("_first"),
        max_by(value_col, "timestamp").alias("_last"),
        F.max("timestamp").alias("_last_at"),
    )
    device_window = Window.partitionBy("deviceId").orderBy(SLICE)
    boundary_residual = (
        lag("_last").over(device_window) - col("_first")
    ) * growth_factor(lag("_last_at").over(device_window))
    slice_total = struct(
        col(SLICE).alias("slice"), (col("_entry") + col("_inner")).alias("lag")
    )
    carryover = aggregate(
        "_past",
        col("_entry"),
        lambda acc, x: acc
        + x["lag"] * F.pow(0.5, (col(SLICE) - x["slice"]) * _HALF_LIVES_PER_SLICE),
    )
    carryover_df = (
        slice_stats_df.withColumn("_entry", coalesce(boundary_residual, lit(0.0)))
        .withColumn(
            "_past",
            collect_list(slice_total).over(
                device_window.rangeBetween(-_SLICES_UNTIL_UNDERFLOW, -1)
            ),
        )
        .select("deviceId", SLICE, carryover.alias("_inherited"))
    )

    smoothed = col(value_col) + (col("_inherited") + col("_lag")) / growth_factor(
        col("timestamp")
    )
    return residuals_df.join(carryover_df, [SLICE, "deviceId"]).select(
        *points_df.columns, smoothed.alias("smoothed")
    )
