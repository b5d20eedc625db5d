"""SQL views that merge the partial results of streaming queries on read."""

from gustline.storage import specs
from gustline.storage.lake import Lake
from gustline.streaming.alerts import alert_confirmations
from gustline.streaming.counts import counted_and_late, running_window_counts
from gustline.streaming.sessions import device_sessions
from gustline.streaming.statistics import sliding_wind

# Maps each view name to its source table spec and reader function.
VIEWS = {
    "window_counts": (specs.PARTIAL_WINDOW_COUNTS, running_window_counts),
    "counted_and_late": (specs.TURBINE_LATE, counted_and_late),
    "sliding_wind": (specs.PARTIAL_WIND_STATS, sliding_wind),
    "device_sessions": (specs.PARTIAL_SESSIONS, device_sessions),
    "alert_confirmations": (specs.ALERT_VERDICTS, alert_confirmations),
}


def register_views(lake: Lake) -> None:
    """Create each temporary view whose source table exists in the catalog."""
    for name, (spec, reader) in VIEWS.items():
        if lake.spark.catalog.tableExists(lake.table_name(spec)):
            reader(lake).createOrReplaceTempView(name)
