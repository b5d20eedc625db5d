"""Merge changes into a table, rewriting only the affected partitions."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, timestamp_micros, unix_micros

from gustline.functions.times import HOUR, period_number
from gustline.operators.joins import join_null_safe
from gustline.storage.layout import Partition
from gustline.storage.table import Contents, Table

# Maximum number of ranges in a time filter. The closest ranges are merged to stay within this limit.
_TIME_RANGE_BUCKETS = 32


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so data on a lost executor is recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def device_shard(num_shards: int) -> Column:
    """Return each row's shard number, based on the hash of its device ID."""
    return pmod(F.hash("deviceId"), lit(num_shards))


def get_affected_partitions(table: Table, rows: DataFrame) -> list[Partition] | None:
    """Return the distinct partition values in `rows`, or None (the whole table) if the table is unpartitioned.

    Values are returned as strings because a faulty clock can produce dates outside Python's supported range.
    """
    if not table.spec.partition:
        return None
    partitions_df = rows.select(table.spec.partition).distinct()
    return [
        value
        for (value,) in partitions_df.select(partitions_df[0].cast("string")).collect()
    ]


def _build_time_range_filter(rows: DataFrame, time_col: str) -> Column:
    """Build a predicate covering all timestamps in `rows`, so that scans can skip unrelated files and pages."""
    hourly_df = rows.groupBy(period_number(time_col, HOUR)).agg(
        F.min(unix_micros(time_col)), F.max(unix_micros(time_col))
    )
    ranges = sorted((start, end) for _, start, end in hourly_df.collect())
    gaps = sorted(
        ((end, start) for (_, end), (start, _) in pairwise(ranges)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            ranges[0][0],
            *(bound for gap in gaps[: _TIME_RANGE_BUCKETS - 1] for bound in gap),
            ranges[-1][1],
        ]
    )
    timestamps = [timestamp_micros(lit(bound)) for bound in bounds]
    return reduce(or_, map(col(time_col).between, timestamps[::2], timestamps[1::2]))


def append_new(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label: str | None = None,
) -> None:
    """Append rows whose keys are not already in the table, using null-safe key comparison.

    A key must always have the same non-null `time_col` value and partition. Files are sorted by `time_col`, so
    only existing rows close in time to the incoming rows are scanned.
    """

    def append_sorted(new_df: DataFrame) -> None:
        table.append(
            table.clustered(new_df).sortWithinPartitions(
                table.spec.partition, time_col
            ),
            label,
        )

    if table.is_empty():
        append_sorted(rows)
        return
    with cached(rows):
        if affected_partitions := get_affected_partitions(table, rows):
            existing_df = (
                table.read(affected_partitions)
                .filter(_build_time_range_filter(rows, time_col))
                .select(*keys)
            )
            # Semi-join on the incoming keys first to avoid shuffling the existing keys when the batch is small.
            matched_keys_df = join_null_safe(
                existing_df, rows.select(*keys), keys, "left_semi"
            )
            append_sorted(join_null_safe(rows, matched_keys_df, keys, "left_anti"))


def overwrite(
    table: Table,
    rows: DataFrame,
    partitions: Collection | None = None,
    label: str | None = None,
    since: Contents | None = None,
) -> None:
    """Overwrite the given partitions, or the whole table. See `Table.rewrite` for the arguments."""
    table.rewrite(
        lambda existing_df: table.clustered(rows), partitions, label, since=since
    )


def _merge(
    table: Table,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    label: str | None,
) -> None:
    """Rewrite the partitions affected by `changes_df` by applying `merge_fn` to their existing rows."""
    if table.is_empty():
        overwrite(table, changes_df, label=label, since={})
        return
    with cached(changes_df):
        affected_partitions = get_affected_partitions(table, changes_df)
        if affected_partitions != []:
            table.rewrite(
                lambda existing_df: table.clustered(merge_fn(existing_df)),
                affected_partitions,
                label,
            )


def upsert(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Insert rows, replacing existing rows with the same non-null keys. A key must always map to the same partition."""
    _merge(
        table,
        rows,
        lambda existing_df: existing_df.join(rows, list(keys), "left_anti").unionByName(
            rows
        ),
        label=None,
    )


def merge_aggregates(
    table: Table,
    partials_df: DataFrame,
    keys: list[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    label: str | None = None,
) -> None:
    """Merge partial aggregates into the stored totals for their non-null keys. Idempotent per `label`.

    `aggregate_fn` must reduce any mix of partial and stored rows to one row per key, with the table's schema. It
    receives only the changed keys; other rows in the affected partitions are copied unchanged.
    """
    changes_df = aggregate_fn(partials_df)

    def apply_changes(existing_df: DataFrame) -> DataFrame:
        matched_df, unmatched_df = (
            existing_df.join(changes_df.select(keys), keys, how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.unionByName(
            aggregate_fn(matched_df.unionByName(changes_df))
        )

    _merge(table, changes_df, apply_changes, label)


def upsert_max_by(
    table: Table,
    rows: DataFrame,
    keys: list[str],
    order_cols: Sequence[str],
    num_shards: int,
) -> None:
    """Upsert into a device-sharded table, keeping the existing or new row with the greatest `order_cols` per key."""

    def get_max_per_key(candidates_df: DataFrame) -> DataFrame:
        max_df = candidates_df.groupBy(keys).agg(
            F.max(struct(*order_cols)).alias("greatest")
        )
        return max_df.select(
            *keys, "greatest.*", device_shard(num_shards).alias(table.spec.partition)
        )

    merge_aggregates(table, rows, keys, get_max_per_key)
