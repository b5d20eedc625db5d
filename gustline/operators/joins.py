"""Null-safe, skew-aware and as-of join helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, last, min_by, struct

from gustline.functions.columns import all_not_null
from gustline.functions.times import plus_seconds
from gustline.operators.sequences import (
    SLICE,
    SLICE_SECONDS,
    slice_window,
    time_slice,
    with_overlap,
)
from gustline.storage.scratch import materialize


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on identically named keys, using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def prepare_for_skew_join(summary: DataFrame) -> DataFrame:
    """Prepare an aggregate with one row per key for a join with a skewed DataFrame.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join, but an
    aggregate is already partitioned by its key. Rebalancing it first restores that shuffle.
    """
    return summary.hint("rebalance")


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a much smaller aggregate, materializing the aggregate first.

    This has the same effect as `prepare_for_skew_join` and also gives Spark the aggregate's actual size. If it is
    small enough, Spark broadcasts it and avoids shuffling `rows`.
    """
    return rows.join(materialize(summary, "summary"), list(keys), how)


def asof_join(
    rows: DataFrame,
    candidates: DataFrame,
    key: str,
    time_col: str,
    candidate_time_col: str,
    tolerance: int,
    tie_breakers: Sequence[Column],
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Join each row to its key's latest candidate at or before the row's time, within `tolerance` seconds.

    Among candidates with the same timestamp, the lowest by `tie_breakers` is used. Unmatched rows get nulls.

    To avoid a range join, both sides are deduplicated by key and timestamp and sorted together within each slice.
    The matches are then equi-joined back to the rows, which lets Spark split a heavily skewed timestamp.
    """
    candidate_cols = [name for name in candidates.columns if name != key]
    ranking = struct(
        *(column.alias(f"_rank{i}") for i, column in enumerate(tie_breakers))
    )
    best_candidates = (
        candidates.filter(all_not_null(key, candidate_time_col))
        .groupBy(key, col(candidate_time_col).alias(time_col))
        .agg(min_by(struct(*candidate_cols), ranking).alias("_candidate"))
    )
    row_times = (
        rows.select(key, time_col).filter(all_not_null(key, time_col)).distinct()
    )
    timeline = with_overlap(
        best_candidates, time_col, tolerance, slice_seconds
    ).unionByName(
        row_times.withColumn(SLICE, time_slice(time_col, slice_seconds)),
        allowMissingColumns=True,
    )
    is_left_row = col("_candidate").isNull()
    running_window = (
        slice_window(key)
        .orderBy(time_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        timeline.withColumn(
            "_match", last("_candidate", ignorenulls=True).over(running_window)
        )
        .filter(
            is_left_row
            & (
                col(time_col)
                <= plus_seconds(col("_match")[candidate_time_col], tolerance)
            )
        )
        .select(key, time_col, "_match.*")
    )
    return rows.join(matches, [key, time_col], "left").select(
        *rows.columns, *candidate_cols
    )
