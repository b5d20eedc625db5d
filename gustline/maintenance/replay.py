"""Rebuild date partitions of the bronze tables from retained raw messages."""

import datetime
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gustline.functions.payloads import may_contain
from gustline.operators.decode import normalize_envelope
from gustline.routes import BY_TEMPERATURE, Route
from gustline.storage.lake import Lake
from gustline.storage.merge import overwrite
from gustline.storage.scratch import materialize
from gustline.storage.specs import IOT_RAW, QUARANTINE

# These tables are partitioned by arrival date and are not rebuilt.
_MESSAGE_TABLES = (IOT_RAW, QUARANTINE)


def replay_sources(
    sources: Sequence[tuple[DataFrame, Route]], lake: Lake, date: datetime.date
) -> None:
    """Overwrite one date partition of the device tables with that date's readings, decoded by each source's route.

    Readings can arrive days late, or early due to clock skew, so pass all messages rather than just that day's.
    Rows from other origins, such as a backfill, are also replaced. Let ingestion catch up first, or it will
    duplicate the messages it has not yet processed. The replay fails if ingestion appends to the date concurrently.
    """
    specs = {
        spec.name: spec
        for _, route in sources
        for spec in route.tables
        if spec not in _MESSAGE_TABLES
    }
    tables = {name: lake.open(spec) for name, spec in specs.items()}
    snapshots = {name: table.contents([date]) for name, table in tables.items()}
    # A zoned timestamp's local date can be a day before or after its UTC date; skip parsing all other payloads.
    date_strings = [str(date + datetime.timedelta(days)) for days in (-1, 0, 1)]
    dfs_by_table = defaultdict(list)
    for messages, route in sources:
        candidates = normalize_envelope(messages).filter(
            may_contain("payload", *date_strings)
        )
        readings = materialize(
            route.decode(candidates).filter(col("date") == date), "replay"
        )
        for spec, select_rows in route.tables.items():
            dfs_by_table[spec.name].append(select_rows(readings))
    for name, table in tables.items():
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dfs_by_table[name]
        )
        overwrite(table, combined, [date], since=snapshots[name])


def replay_date(
    messages: DataFrame, lake: Lake, date: datetime.date, route: Route = BY_TEMPERATURE
) -> None:
    """Run `replay_sources` for a lake with a single source."""
    replay_sources([(messages, route)], lake, date)
