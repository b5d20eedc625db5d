"""Sessionization (gaps and islands): merge adjacent points or time spans into runs, episodes and sessions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, when

from gustline.functions.times import plus_seconds
from gustline.operators.sequences import SLICE, SLICE_SECONDS, slice_window, time_slice


@dataclass(frozen=True)
class RunRule:
    """Rule for merging a device's consecutive spans, given by `started_at` and `ended_at`, into runs.

    A gap of more than `max_gap` seconds, or a change in the `level` column, ends a run. `measures` maps column
    names to aggregate functions, which must be valid to reapply to their own partial results.
    """

    measures: Mapping[str, Callable[[str], Column]]
    max_gap: int | None = None
    level: str | None = None


def _merge_spans(
    spans: DataFrame, keys: Sequence[str], rule: RunRule, must_differ: str | None = None
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    is_new_run = lit(False)
    if rule.max_gap is not None:
        max_previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_run |= col("started_at") > plus_seconds(max_previous_end, rule.max_gap)
    if rule.level:
        is_new_run |= col(rule.level) != lag(rule.level).over(window)
    if must_differ:
        is_new_run |= col(must_differ) == lag(must_differ).over(window)
    numbered = spans.withColumn("_is_break", is_new_run).withColumn(
        "_run", count_if("_is_break").over(window)
    )
    merged = numbered.groupBy(*keys, *([rule.level] if rule.level else []), "_run").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(aggregate(name).alias(name) for name, aggregate in rule.measures.items()),
    )
    return merged.drop("_run")


def merge_within_slices(spans: DataFrame, slice_col: str, rule: RunRule) -> DataFrame:
    """Merge each device's spans within each time slice, producing partial runs."""
    return _merge_spans(spans, [slice_col, "deviceId"], rule)


def merge_across_slices(
    partial_runs: DataFrame, slice_col: str, is_boundary: Column, rule: RunRule
) -> DataFrame:
    """Merge the partial runs from `merge_within_slices` into complete runs.

    Only partial runs at a slice boundary (`is_boundary`) can continue in another slice, so only those share the
    device's window partition; each of the others forms its own group. Partial runs from the same slice were
    already split by the rule and stay separate.
    """
    grouped = partial_runs.withColumn("_inner", when(~is_boundary, col("started_at")))
    return _merge_spans(
        grouped, ["deviceId", "_inner"], rule, must_differ=slice_col
    ).drop("_inner")


def find_runs(
    points: DataFrame, rule: RunRule, wanted: Column, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Merge each device's points into maximal runs under `rule` and keep those that satisfy `wanted`.

    Returns `deviceId`, the rule's level, `started_at`, `ended_at`, `n_points` and the rule's measures.
    """
    rule = replace(rule, measures={"n_points": F.sum, **rule.measures})
    spans = points.withColumns(
        {
            "started_at": col("timestamp"),
            "ended_at": col("timestamp"),
            "n_points": lit(1),
            SLICE: time_slice("timestamp", slice_seconds),
        }
    )
    window = slice_window("deviceId")
    is_first_or_last = col("started_at").isin(
        F.min("started_at").over(window), F.max("started_at").over(window)
    )
    partial_runs = merge_within_slices(spans, SLICE, rule).withColumn(
        "_at_edge", is_first_or_last
    )
    is_boundary = col("_at_edge")
    return merge_across_slices(
        partial_runs.filter(is_boundary | wanted), SLICE, is_boundary, rule
    ).filter(wanted)
