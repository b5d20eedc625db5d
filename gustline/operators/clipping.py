"""Sigma clipping: iteratively remove each group's outliers and recompute its statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    stddev_pop,
    when,
)

from gustline.storage.scratch import materialize, materialize_and_measure

# A group is large if it exceeds both MAX_ROWS_PER_TASK and 1 / MAX_LARGE_GROUPS of all rows.
# This bounds the number of large groups, so their statistics can be broadcast.
MAX_ROWS_PER_TASK = 20_000
MAX_LARGE_GROUPS = 10_000

# Floating-point tolerance, so that a value exactly on the threshold is kept despite rounding errors.
_MARGIN = 1 + 1e-12


def _statistics() -> list[Column]:
    """Return aggregates of the kept values. Equal values get stddev 0, as partial merges can add rounding error."""
    stddev = when(F.min("_kept") < F.max("_kept"), stddev_pop("_kept")).otherwise(0.0)
    aggregates = {"n_kept": count, "mean": avg, "_min": F.min, "_max": F.max}
    return [
        stddev.alias("stddev"),
        *(aggregate("_kept").alias(name) for name, aggregate in aggregates.items()),
    ]


def _is_outlier(value_col: str, sigmas: float) -> Column:
    exceeds_threshold = F.abs(col(value_col) - col("mean")) > sigmas * _MARGIN * col(
        "stddev"
    )
    return exceeds_threshold & (col("stddev") > 0)


def _clip_small_groups(
    values: DataFrame, key: str, sigmas: float, max_passes: int
) -> DataFrame:
    """Clip groups that fit in one task, using a single shuffle and running all passes as windows in one stage."""
    window = Window.partitionBy(key)
    is_outlier = _is_outlier("_kept", sigmas)
    moments = {
        "mean": avg("_kept").over(window),
        "stddev": stddev_pop("_kept").over(window),
    }
    df = values.withColumn("_discarded_in", lit(0))
    for pass_number in range(1, max_passes + 1):
        df = df.withColumns(moments).select(
            key,
            when(~is_outlier, col("_kept")).alias("_kept"),
            when(is_outlier, pass_number)
            .otherwise(col("_discarded_in"))
            .alias("_discarded_in"),
        )
    return df.groupBy(key).agg(
        count("*").alias("n"), F.max("_discarded_in").alias("passes"), *_statistics()
    )


def _clip_large_groups(
    values: DataFrame, key: str, sigmas: float, max_passes: int
) -> DataFrame:
    """Clip the few large groups with one aggregation per pass, keeping their values distributed across tasks.

    Clipping only narrows the range of the kept values, so filtering on that range reproduces all earlier passes.
    """
    values = materialize(values, "large_groups")
    has_outliers = _is_outlier("_min", sigmas) | _is_outlier("_max", sigmas)
    is_inlier = col("_kept").between(col("_min"), col("_max")) & ~_is_outlier(
        "_kept", sigmas
    )
    passes = (col("passes") + has_outliers.cast("int")).alias("passes")
    stats = values.groupBy(key).agg(
        count("*").alias("n"), lit(0).alias("passes"), *_statistics()
    )
    for _ in range(max_passes):
        stats, n_unconverged = materialize_and_measure(
            stats, "clipping", count_if(has_outliers)
        )
        if not n_unconverged:
            break
        stats = (
            values.join(broadcast(stats), key)
            .filter(is_inlier)
            .groupBy(key, "n", passes)
            .agg(*_statistics())
        )
    return stats


def compute_clipped_statistics(
    df: DataFrame,
    key: str,
    value_col: str,
    sigmas: float,
    max_passes: int,
    max_task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return `n`, the post-clipping `n_kept`, `mean` and `stddev`, and `passes` for each non-null key.

    Each pass permanently removes values more than `sigmas` population standard deviations from the mean of the
    remaining values. `passes` counts only the passes that removed a value.
    """
    values = df.select(key, col(value_col).alias("_kept"))
    sizes = values.groupBy(key).count()
    threshold = greatest(
        lit(max_task_rows), sizes.select(F.sum("count")).scalar() / MAX_LARGE_GROUPS
    )
    hot_keys, n_hot_keys = materialize_and_measure(
        sizes.filter(col("count") > threshold), "large_keys", count("*")
    )
    if n_hot_keys:
        small_stats = _clip_small_groups(
            values.join(broadcast(hot_keys), key, "left_anti"), key, sigmas, max_passes
        )
        large_stats = _clip_large_groups(
            values.join(broadcast(hot_keys), key, "left_semi"), key, sigmas, max_passes
        )
        stats = small_stats.unionByName(large_stats)
    else:
        stats = _clip_small_groups(values, key, sigmas, max_passes)
    return stats.select(key, "n", "n_kept", "mean", "stddev", "passes")
