"""Release messages from quarantine once they match a device schema."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql.functions import col, count, lit

from gustline.functions.columns import all_not_null
from gustline.operators.route import DeviceSchema
from gustline.routes import build_schema_route
from gustline.schemas import MESSAGE_KEY
from gustline.storage.lake import Lake
from gustline.storage.merge import append_new, get_affected_partitions
from gustline.storage.scratch import materialize_and_measure
from gustline.storage.specs import QUARANTINE


def release_quarantined(lake: Lake, schemas: Sequence[DeviceSchema]) -> int:
    """Move quarantined messages that match a schema to its table, flagged as `released`, and return their count.

    A message is appended only if no earlier release appended it, and is deleted from quarantine only afterwards.
    The job is therefore idempotent and can be rerun after an interruption without losing or duplicating messages.
    """
    quarantine = lake.open(QUARANTINE)
    route = build_schema_route(schemas)
    messages = quarantine.read().withColumnRenamed("date", "held_under")
    matched, n = materialize_and_measure(
        route.decode(messages).filter(all_not_null("deviceType")),
        "released",
        count("*"),
    )
    if not n:
        return 0
    for spec, select_rows in route.tables.items():
        if spec != QUARANTINE:
            table = lake.create(
                replace(spec, columns=f"{spec.columns}, released boolean")
            )
            released = select_rows(matched).withColumn("released", lit(True))
            append_new(
                table, released, [*MESSAGE_KEY, "deviceId", "released"], "timestamp"
            )

    to_delete = matched.select(
        *MESSAGE_KEY,
        col("logged_at").alias("enqueued_at"),
        col("held_under").alias("date"),
    )
    dates = get_affected_partitions(quarantine, to_delete)
    quarantine.rewrite(
        lambda df: quarantine.clustered(
            df.join(to_delete, to_delete.columns, "left_anti")
        ),
        dates,
    )
    return n
