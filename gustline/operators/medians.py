"""Exact lower medians (the ceil(n/2)-th smallest value) of finite values.

Spark's exact percentiles hold a group's values in the memory of one task. These operators use histograms instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum

from gustline.functions.numbers import floor_div
from gustline.operators.joins import join_null_safe
from gustline.storage.scratch import materialize_and_measure

MAX_ROWS_PER_TASK = 5_000_000

# Bins per factor of e, coarse to fine. The first scale splits the full range of doubles into at most about a
# million bins, and the second does the same for a single coarse bin.
_BIN_SCALES = (2**10, 2**30)


def _find_median_bin(df: DataFrame, keys: Sequence[str], bin_expr: Column) -> DataFrame:
    """Return each group's size `n`, its median bin `_cell`, that bin's `_size` and the median's `_rank` within it.

    If `df` already has `n` and `_rank`, it holds the rows of a coarser bin selected in an earlier pass.
    """
    is_refinement = "_rank" in df.columns
    passthrough_cols = ["n", "_rank"] if is_refinement else []
    bins = df.groupBy(*keys, *passthrough_cols, bin_expr.alias("_cell")).agg(
        count("*").alias("_size")
    )
    window = Window.partitionBy(*keys).orderBy("_cell")
    if not is_refinement:
        total = F.sum("_size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        bins = bins.withColumn("n", total).withColumn(
            "_rank", floor_div(col("n") + 1, 2)
        )
    n_preceding = F.sum("_size").over(window) - col("_size")
    return bins.withColumn("_rank", col("_rank") - n_preceding).filter(
        col("_rank").between(1, col("_size"))
    )


def lower_median_of_slices(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return `keys`, `n` and the median for short time slices. A single task ranks each group's distinct values."""
    return _find_median_bin(df, keys, col(value_col)).select(
        *keys, "n", col("_cell").alias(output_col)
    )


def lower_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    max_task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return `keys`, `n` and the median for groups of any size. Null keys form groups too.

    A histogram with logarithmic bins locates each median, and only the values in that bin are ranked. A bin with
    more than `max_task_rows` rows is refined once more. `df` is scanned two or three times, so materialize it first
    if it is expensive to compute.
    """
    df = candidates = df.select(*keys, value_col)
    for scale in _BIN_SCALES:
        bin_expr = floor(signum(value_col) * log1p(F.abs(value_col)) * scale)
        bins, max_size = materialize_and_measure(
            _find_median_bin(candidates, keys, bin_expr), "bands", F.max("_size")
        )
        candidates = join_null_safe(
            df.withColumn("_cell", bin_expr), bins, [*keys, "_cell"]
        ).drop("_cell", "_size")
        if max_size <= max_task_rows:
            break
    return lower_median_of_slices(candidates, keys, value_col, output_col)
