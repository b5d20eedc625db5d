"""Trailing window aggregates whose per-row cost is independent of the number of rows in the window.

Spark recomputes a sliding range frame for every row, and a range join produces every pair; both are quadratic on
a dense series. This module instead splits time into blocks of the window's length. A row's window is then a prefix
of its own block plus a suffix of the previous block, both of which are running aggregates (van Herk, 1992).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    unix_micros,
    when,
)

from gustline.functions.times import MICROS_PER_SECOND
from gustline.operators.sequences import SLICE, slice_window, time_slice


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


# Maps each aggregate name to its function and the function that merges two partial results.
_AGGREGATES = {
    "count": (count, _null_safe_add),
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def with_trailing_stats(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_seconds: int,
    aggregations: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add per-key aggregates over the trailing `window_seconds` of each row, with both bounds inclusive.

    `aggregations` maps each output column to an aggregate name (`count`, `sum`, `min` or `max`) and an input column.
    `time_col` must not be null. Rows with the same key and timestamp go to one task, so pre-aggregate them.
    """
    exploded_df = df.withColumn("_shift", explode(array(lit(0), lit(1)))).withColumns(
        {
            SLICE: time_slice(time_col, window_seconds) + col("_shift"),
            "_offset": pmod(
                unix_micros(time_col), lit(window_seconds * MICROS_PER_SECOND)
            ),
        }
    )
    is_current_block = col("_shift") == 0
    block_window = slice_window(*keys)
    prefix_window = block_window.orderBy("_offset")
    suffix_window = block_window.orderBy(desc("_offset"))

    def build_trailing_agg(agg_name: str, value_col: str) -> Column:
        agg_fn, merge_fn = _AGGREGATES[agg_name]
        return merge_fn(
            agg_fn(when(is_current_block, col(value_col))).over(prefix_window),
            agg_fn(when(~is_current_block, col(value_col))).over(suffix_window),
        )

    stats_df = exploded_df.withColumns(
        {name: build_trailing_agg(*agg_spec) for name, agg_spec in aggregations.items()}
    )
    return stats_df.filter(is_current_block).select(*df.columns, *aggregations)
