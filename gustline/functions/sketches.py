"""Helpers for sketch-based aggregations."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, spark_partition_id

TASKS_PER_MERGE_BUCKET = 512


def merge_bucket() -> Column:
    """Return a grouping key for two-stage aggregation of sketches.

    Each scan task produces one sketch per group. With few groups and very many tasks, a single-stage
    aggregation would leave one task merging gigabytes of sketches.
    """
    return floor(spark_partition_id() / TASKS_PER_MERGE_BUCKET).alias("lane")
