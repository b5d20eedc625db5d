"""Row counts of a bronze stream by device and window. The three windowed jobs differ in how they handle late data."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from gustline.analytics.turbines import COUNT_WINDOW_SECONDS, window_counts, with_window
from gustline.functions.times import DAY, MINUTE, plus_seconds, utc_date
from gustline.storage import specs
from gustline.storage.lake import Lake
from gustline.storage.merge import cached, overwrite
from gustline.streaming.runner import start_foreach_batch

_WINDOW_KEY = ("deviceId", "window_start", "window_end")


def start_device_counts(
    rows: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain a running count per device, readable at any time with `running_counts`. State is one row per device."""
    table = lake.create(specs.DEVICE_COUNTS)
    counts = rows.groupBy("deviceId").agg(count("*").alias("n"))
    return start_foreach_batch(
        counts,
        lambda totals, _: overwrite(table, totals),
        lake,
        table.spec.name,
        every,
        "complete",
    )


def running_counts(lake: Lake) -> DataFrame:
    """Return the current counts, sorted by device ID with nulls first."""
    return lake.read(specs.DEVICE_COUNTS).orderBy("deviceId")


def start_window_counts(
    rows: DataFrame,
    lake: Lake,
    every: str | None = None,
    seconds: int = COUNT_WINDOW_SECONDS,
) -> StreamingQuery:
    """Count rows per device and window with unbounded lateness. Read the totals with `running_window_counts`.

    Windows never close, so a state store would grow without bound, and updating stored totals would rewrite a whole
    date partition per micro-batch. Each batch appends its partial counts to `window_count_parts` instead.
    """
    table = lake.create(specs.PARTIAL_WINDOW_COUNTS)

    def process_batch(batch: DataFrame, label: str) -> None:
        counts = window_counts(batch, seconds).withColumn(
            "date", utc_date("window_start")
        )
        table.append(table.clustered(counts), label)

    return start_foreach_batch(
        rows.select("deviceId", "timestamp"),
        process_batch,
        lake,
        table.spec.name,
        every,
    )


def running_window_counts(lake: Lake, since: datetime.date | None = None) -> DataFrame:
    """Return the current counts sorted by window, optionally limited to dates on or after `since`."""
    partial_counts = lake.read(specs.PARTIAL_WINDOW_COUNTS)
    if since:
        partial_counts = partial_counts.filter(col("date") >= since)
    # Range partitioning lets the aggregation and the sort share one shuffle.
    totals = (
        partial_counts.repartitionByRange("window_start", "deviceId")
        .groupBy(*_WINDOW_KEY)
        .agg(F.sum("n").alias("n"))
    )
    return totals.orderBy("window_start", "deviceId")


def start_closed_window_counts(
    rows: DataFrame,
    lake: Lake,
    every: str | None = None,
    seconds: int = COUNT_WINDOW_SECONDS,
    delay: int = MINUTE,
) -> StreamingQuery:
    """Append each window's count to `closed_window_counts` once the max event time is `delay` seconds past its end.

    The window's state is then evicted and late rows are dropped. A single device clock that jumps ahead closes the
    windows of all devices. `start_counts_with_late_rows` avoids both problems. The watermark advances between
    micro-batches, so do not split a backlog of unordered files across several batches.
    """
    table = lake.create(specs.CLOSED_WINDOW_COUNTS)

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            # Force evaluation: the state store only advances if the batch is computed, which a retried append skips.
            batch.count()
            table.append(table.clustered(batch), label)

    # Spark's watermark starts at the Unix epoch and would silently drop earlier rows, so shift times by ~2000 years.
    shift = 2000 * 365 * DAY // seconds * seconds
    counts = (
        rows.select("deviceId", plus_seconds("timestamp", shift).alias("shifted"))
        .withWatermark("shifted", f"{delay} seconds")
        .groupBy("deviceId", window("shifted", f"{seconds} seconds"))
        .agg(count("*").alias("n"))
        .withColumns(
            {
                f"window_{bound}": plus_seconds(f"window.{bound}", -shift)
                for bound in ("start", "end")
            }
        )
        .withColumn("date", utc_date("window_start"))
    )
    return start_foreach_batch(counts, process_batch, lake, table.spec.name, every)


def _watermark(rows: DataFrame, delay: int) -> Column:
    """Return the maximum of `newest` minus `delay` as a constant column, or null if there is no maximum."""
    micros = rows.agg(F.max(unix_micros("newest"))).first()[0]
    return plus_seconds(timestamp_micros(lit(micros).cast("bigint")), -delay)


def start_counts_with_late_rows(
    rows: DataFrame,
    lake: Lake,
    every: str | None = None,
    seconds: int = COUNT_WINDOW_SECONDS,
    delay: int = MINUTE,
    credible_until: Column | datetime.datetime | None = None,
) -> StreamingQuery:
    """Count turbine rows in watermarked windows, routing late rows to a separate table instead of dropping them.

    Every row goes to exactly one of three tables: `on_time_counts` (final counts), `open_windows` (provisional
    counts), or `turbine_late` (full rows that are late or have no timestamp). Spark's built-in watermark does not
    expose the rows it drops, so this job derives its own from `open_windows`.

    Timestamps after `credible_until` are treated as clock errors and do not advance the watermark. For deterministic
    results, pass a fixed timestamp or a column such as the arrival time. The default, intended for live data, is the
    start time of the micro-batch.
    """
    closed_table, open_table, late_table = map(
        lake.create, (specs.ON_TIME_COUNTS, specs.OPEN_WINDOWS, specs.TURBINE_LATE)
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            open_counts = open_table.read()
            previous_watermark = _watermark(open_counts, delay)
            new_watermark = greatest(previous_watermark, _watermark(batch, delay))
            windowed = with_window(batch, seconds)
            is_late = coalesce(
                col("window_end") <= previous_watermark, col("timestamp").isNull()
            )
            is_closed = coalesce(col("window_end") <= new_watermark, lit(False))
            totals = (
                windowed.filter(~is_late)
                .select(*_WINDOW_KEY, lit(1).alias("n"), "newest")
                .unionByName(open_counts)
                .groupBy(*_WINDOW_KEY)
                .agg(F.sum("n").alias("n"), F.max("newest").alias("newest"))
            )
            late_table.append(
                windowed.filter(is_late).withColumn("watermark", previous_watermark),
                label,
            )
            closed_table.append(
                closed_table.clustered(
                    totals.filter(is_closed).withColumn(
                        "date", utc_date("window_start")
                    )
                ),
                label,
            )
            # This write advances the watermark, so do it last: a batch retried before it treats the same rows as late.
            overwrite(open_table, totals.filter(~is_closed), label=label)

    max_valid_ts = (
        current_timestamp() if credible_until is None else lit(credible_until)
    )
    valid_ts = when(col("timestamp") <= max_valid_ts, col("timestamp"))
    stream = rows.select(
        "timestamp", "deviceId", "rpm", "angle", valid_ts.alias("newest")
    )
    return start_foreach_batch(
        stream, process_batch, lake, closed_table.spec.name, every
    )


def counted_and_late(lake: Lake) -> DataFrame:
    """Return the on-time and late row counts per device and window, and whether the window is still open."""
    closed_counts = lake.read(specs.ON_TIME_COUNTS).select(*_WINDOW_KEY, "n")
    open_counts = lake.read(specs.OPEN_WINDOWS).select(
        *_WINDOW_KEY, "n", lit(True).alias("is_open")
    )
    late_rows = lake.read(specs.TURBINE_LATE).select(
        *_WINDOW_KEY, lit(True).alias("is_late")
    )
    return (
        closed_counts.unionByName(open_counts, allowMissingColumns=True)
        .unionByName(late_rows, allowMissingColumns=True)
        .groupBy(*_WINDOW_KEY)
        .agg(
            coalesce(F.sum("n"), lit(0)).alias("n_counted"),
            count("is_late").alias("n_diverted"),
            (count("is_open") > 0).alias("is_open"),
        )
    )
