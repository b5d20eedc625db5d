"""Load historical data collected before the lake existed."""

import hashlib

from gustline.sources.inputs import Inputs, read_table
from gustline.storage.lake import Lake
from gustline.storage.merge import overwrite
from gustline.storage.specs import DEVICES, TURBINE_RAW, WEATHER_RAW


def load_histories(inputs: Inputs, lake: Lake, label: str | None = None) -> None:
    """Append turbine and weather history to the bronze tables under its original dates. Idempotent per label."""
    for spec, name in (
        (TURBINE_RAW, "turbine_history"),
        (WEATHER_RAW, "weather_history"),
    ):
        table = lake.create(spec)
        table.append(table.clustered(read_table(lake.spark, inputs, name)), label)


def load_archive(folder: str, lake: Lake) -> None:
    """Append an archive's turbine and weather history to the bronze tables and overwrite the device registry.

    History is appended only once per folder, so reloading a folder only refreshes the registry.
    """
    load_histories(
        folder,
        lake,
        f"archive-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()}",
    )
    overwrite(lake.create(DEVICES), read_table(lake.spark, folder, "devices"))
