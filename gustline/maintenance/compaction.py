"""Compact the small files produced by streaming writes into fewer, larger files."""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from gustline.storage.layout import Partition
from gustline.storage.lock import ConcurrentWriteError
from gustline.storage.table import Table

_log = logging.getLogger(__name__)

ROWS_PER_FILE = 10_000_000

# Each task's last file is only partly filled, so give each task several files' worth of rows.
FILES_PER_TASK = 4


def _partition_column(table: Table) -> Column:
    return col(table.spec.partition) if table.spec.partition else lit("all")


def repartition_for_write(table: Table, df: DataFrame, rows_per_file: int) -> DataFrame:
    """Repartition scanned rows so a table partition that needs k files of `rows_per_file` gets fewer than 2k."""
    partition_col = _partition_column(table)
    # Safe to broadcast: one row per partition directory, and the catalog already holds all of those in memory.
    task_counts = df.groupBy(partition_col.alias("_partition")).agg(
        ceil(count("*") / (rows_per_file * FILES_PER_TASK)).alias("_tasks")
    )
    # Salt by scan position, which distributes even identical rows and is stable across task retries.
    salted = df.withColumn("_place", xxhash64(monotonically_increasing_id()))
    with_task_counts = salted.join(
        broadcast(task_counts), partition_col.eqNullSafe(col("_partition"))
    )
    return with_task_counts.repartition(partition_col, pmod("_place", "_tasks"))


def compact(
    table: Table,
    partitions: Collection | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact the given partitions, or the whole table. A partition that fits in one file gets exactly one."""
    table.rewrite(
        lambda df: repartition_for_write(table, df, rows_per_file),
        partitions,
        rows_per_file=rows_per_file,
    )


def compact_fragmented_partitions(
    table: Table,
    partitions: Collection[Partition],
    min_files: int,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact the given partitions with at least `min_files` files, plus two per file needed beyond the first.

    Larger partitions are therefore rewritten less often. On a concurrent write conflict, the partitions are left
    unchanged until the next call.
    """
    n_files = {
        partition: table.layout.count_files(partition) for partition in partitions
    }
    if not (
        candidates := [partition for partition, n in n_files.items() if n >= min_files]
    ):
        return
    partition_col = col(table.spec.partition) if table.spec.partition else lit(None)
    row_counts = (
        table.read(candidates).groupBy(partition_col.cast("string")).count().collect()
    )
    if fragmented := [
        key
        for key, n in row_counts
        if n_files[key] >= min_files + 2 * ((n - 1) // rows_per_file)
    ]:
        try:
            compact(table, fragmented, rows_per_file)
        except ConcurrentWriteError as error:
            _log.warning("compaction put off: %s", error)


def get_file_stats(table: Table, partitions: Collection | None = None) -> DataFrame:
    """Return the row count, number of non-empty files and maximum rows per file for each partition."""
    name = table.spec.partition or "partition"
    files = (
        table.read(partitions)
        .groupBy(_partition_column(table).alias(name), col("_metadata.file_name"))
        .count()
    )
    return files.groupBy(name).agg(
        F.sum("count").alias("n"),
        count("*").alias("n_files"),
        F.max("count").alias("largest_file"),
    )
