"""Skew-resistant window operations over each key's preceding rows.

A window partitioned by device sends all rows of a hot device to a single task. These operators partition by device
and slice, a contiguous range of the sort order. State from earlier slices comes from a second window over one
summary row per slice, so that window's size depends on the number of slices rather than the number of rows.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    greatest,
    last,
    lead,
    lit,
    sequence,
    sort_array,
    when,
)

from gustline.functions.columns import all_not_null
from gustline.functions.numbers import floor_div
from gustline.functions.times import MINUTE, period_number, plus_seconds

SLICE = "_slice"
SLICE_SECONDS = 10 * MINUTE

# A balanced slice holds up to about max(SLICE_ROWS, 2 * sqrt(total rows)) rows. Each key has one summary row per
# slice, so this keeps both windows small: at most two million rows per partition for a trillion input rows.
SLICE_ROWS = 10_000

# Bursts are detected by sampling this many sort keys per slice, up to MAX_SAMPLE in total.
_SAMPLES_PER_SLICE = 24
MAX_SAMPLE = 240_000


def _as_non_nullable(slice_number: Column) -> Column:
    """Make a join key non-nullable. Otherwise Spark adds a null filter to one side, which prevents shuffle reuse."""
    return coalesce(slice_number, lit(0))


def time_slice(time_col: Column | str, seconds: int = SLICE_SECONDS) -> Column:
    """Return the number of the slice that contains a timestamp."""
    return _as_non_nullable(period_number(time_col, seconds))


def _with_rank(
    df: DataFrame, sort_key: Column, boundaries: Sequence[Sequence[int]]
) -> DataFrame:
    """Add `_rank`, the number of sorted `boundaries` at or before the row's sort key, using binary search."""
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<array<bigint>>")
    ranked = df.withColumns({"_place": sort_key, "_rank": lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        next_rank = col("_rank") + 2**bit
        reaches_boundary = get(boundary_array, next_rank - 1) <= col("_place")
        ranked = ranked.withColumn(
            "_rank", when(reaches_boundary, next_rank).otherwise(col("_rank"))
        )
    return ranked.drop("_place")


def with_balanced_slices(
    rows: DataFrame, sort_key: Column, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add `SLICE` by splitting `sort_key`, an array of a time and tie-breaking integers, into small ranges.

    The time span is split into equal periods, whose number grows with the row count. Bursts found by sampling are
    split further, even within one timestamp. Sampling only determines the boundaries; every row is kept. This
    triggers a count and, unless the input is small, one scan of the `sort_key` columns, which should be cheap to read.
    """
    n_rows = rows.count()
    n_slices = n_rows // max(slice_rows, 2 * math.isqrt(n_rows))
    if n_slices < 2:
        return rows.withColumn(SLICE, lit(0))
    fraction = min(n_slices * _SAMPLES_PER_SLICE, MAX_SAMPLE, n_rows) / n_rows
    sampled = rows.select(sort_key.alias("place")).sample(fraction, seed=0)
    sample_keys = sampled.agg(sort_array(collect_list("place"))).first()[0]
    # Each period averages a third of a slice, so normal variation in volume needs no extra splits.
    period = (sample_keys[-1][0] - sample_keys[0][0]) // (3 * n_slices) + 1
    period_samples = (
        list(group) for _, group in groupby(sample_keys, lambda key: key[0] // period)
    )
    boundaries = [
        key
        for group in period_samples
        for key in group[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    ]
    return (
        _with_rank(rows, sort_key, boundaries)
        .withColumn(SLICE, floor_div(sort_key[0], period) + col("_rank"))
        .drop("_rank")
    )


def slice_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by slice, then keys: device IDs share a prefix, so sorting on them first is slow."""
    return Window.partitionBy(SLICE, *keys)


def with_overlap(
    rows: DataFrame, time_col: str, overlap: int, seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Add `SLICE`, replicating each row into any later slice that starts within `overlap` seconds of it."""
    slice_numbers = sequence(
        time_slice(time_col, seconds),
        time_slice(plus_seconds(time_col, overlap), seconds),
    )
    return rows.withColumn(SLICE, explode(slice_numbers))


def to_points(rows: DataFrame, value_col: str, is_valid: Column) -> DataFrame:
    """Deduplicate to one point per device and timestamp, keeping the maximum value among the valid rows."""
    valid_df = rows.filter(all_not_null("deviceId", "timestamp") & is_valid)
    return valid_df.groupBy("deviceId", "timestamp").agg(
        F.max(value_col).alias(value_col)
    )


def _with_preceding_aggregate(
    rows: DataFrame,
    values: Mapping[str, str],
    keys: Sequence[str],
    order: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add each value's aggregate over the key's preceding rows. `combine(later, earlier)` merges partial results."""
    columns = [name for name in rows.columns if name != SLICE]
    # The extra sort columns never break a tie. Including them makes column pruning identical for the rows and the
    # summaries, so Spark reuses one shuffle for both instead of computing `rows` twice.
    window = slice_window(*keys).orderBy(
        *order, *(name for name in columns if name not in (*keys, *order))
    )
    preceding = (Window.unboundedPreceding, -1)
    windowed = (
        rows.filter(all_not_null(*keys))
        .withColumn(SLICE, _as_non_nullable(col(SLICE)))
        .withColumns(
            {
                name: aggregate(col(v)).over(window.rowsBetween(*preceding))
                for name, v in values.items()
            }
        )
        .withColumn("_ends_slice", lead(lit(True)).over(window).isNull())
    )
    summary_window = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(*preceding)
    preceding_slice_aggs = [
        aggregate(combine(col(value_col), col(name)))
        .over(summary_window)
        .alias(f"_inherited_{name}")
        for name, value_col in values.items()
    ]
    summaries = windowed.filter("_ends_slice").select(
        SLICE, *keys, *preceding_slice_aggs
    )
    combined_aggs = [
        combine(col(name), col(f"_inherited_{name}")).alias(name) for name in values
    ]
    return windowed.join(summaries, [SLICE, *keys]).select(*columns, *combined_aggs)


def with_previous(
    rows: DataFrame,
    values: Mapping[str, str],
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add a column's last non-null value over the key's preceding rows, with unbounded lookback.

    `values` maps each output column to its source column. `keys` and `order` must together uniquely identify a row;
    rows with a null key are filtered out. The input needs a `SLICE` column that is non-decreasing in `order`; it is
    dropped from the result.
    """
    return _with_preceding_aggregate(
        rows, values, keys, order, lambda value: last(value, ignorenulls=True), coalesce
    )


def with_greatest_before(
    rows: DataFrame,
    values: Mapping[str, str],
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add a column's maximum over the key's preceding rows. See `with_previous` for the arguments."""
    return _with_preceding_aggregate(rows, values, keys, order, F.max, greatest)
