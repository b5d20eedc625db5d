"""Backfill the turbine table with late-arriving readings from gateway batch uploads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from gustline.functions.columns import all_not_null
from gustline.operators.decode import LOG_ORDER, explode_batches
from gustline.operators.route import turbine_rows
from gustline.schemas import TURBINE_SIGNALS
from gustline.storage.merge import get_affected_partitions
from gustline.storage.scratch import materialize
from gustline.storage.table import Table

READING_KEY = ["deviceId", "timestamp"]


def get_latest_uploads(batches: DataFrame) -> DataFrame:
    """Return the most recently uploaded turbine reading for each device and timestamp."""
    upload_order = (*LOG_ORDER, "position")
    exploded = explode_batches(batches, (*READING_KEY, "temperature", *TURBINE_SIGNALS))
    return (
        turbine_rows(exploded, keep=upload_order)
        .filter(all_not_null(*READING_KEY))
        .groupBy("date", *READING_KEY)
        .agg(max_by(struct(*TURBINE_SIGNALS), struct(*upload_order)).alias("signals"))
        .select("date", *READING_KEY, "signals.*")
    )


def merge_uploads(table: Table, batches: DataFrame) -> DataFrame:
    """Upsert the uploaded readings, replacing all existing rows with the same device and timestamp.

    Returns the merged keys with `change` set to `replaced` or `inserted`. Only date partitions containing one of
    the keys are rewritten. These are looked up because an existing row's `date` may not match its timestamp.
    """
    uploads = materialize(get_latest_uploads(batches), "uploads")
    existing_keys = table.read().select("date", *READING_KEY)
    # Materialize before deduplicating: Spark skips skew join optimization when the join's partitioning is reused.
    matched_keys = materialize(
        existing_keys.join(uploads, READING_KEY, "left_semi"), "matching"
    )
    replaced_keys = materialize(matched_keys.select(READING_KEY).distinct(), "replaced")
    dates = get_affected_partitions(
        table, uploads.select("date").union(matched_keys.select("date"))
    )

    def merge(existing: DataFrame) -> DataFrame:
        unchanged = existing.join(replaced_keys, READING_KEY, "left_anti")
        return unchanged.unionByName(table.clustered(uploads), allowMissingColumns=True)

    if dates:
        table.rewrite(merge, dates)
    replacements = replaced_keys.withColumn("change", lit("replaced"))
    return (
        uploads.select(READING_KEY)
        .join(replacements, READING_KEY, "left")
        .fillna({"change": "inserted"})
    )
