"""Run telemetry streams, table maintenance and named queries."""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gustline import routes
from gustline.functions.headers import register_sql_functions
from gustline.maintenance.backfill import merge_uploads
from gustline.maintenance.cleaning import clean_turbines, quarantine_missing_device_ids
from gustline.maintenance.compaction import ROWS_PER_FILE, compact, get_file_stats
from gustline.maintenance.loading import load_archive
from gustline.maintenance.migration import migrate
from gustline.maintenance.release import release_quarantined
from gustline.maintenance.replay import replay_sources
from gustline.operators.route import DEVICE_SCHEMAS, DeviceSchema
from gustline.plans.registry import get_named_queries
from gustline.schemas import INPUT_TABLES
from gustline.session import build_session
from gustline.sources.brokers import PLAIN_LOGIN_MODULE, EventHubSource, KafkaSource
from gustline.sources.inputs import Inputs, LakeInputs, read_table, stream_table
from gustline.storage import specs
from gustline.storage.definition import Storage
from gustline.storage.files import BATCH_BYTES
from gustline.storage.lake import Lake
from gustline.streaming import (
    alerts,
    anomalies,
    counts,
    flows,
    ingest,
    sessions,
    signals,
    statistics,
)
from gustline.streaming.views import register_views

STREAMS = {
    "bronze": ingest.start_bronze_ingest,
    "batched": ingest.start_batched_ingest,
    "routed": ingest.start_routed_ingest,
    "landing": ingest.start_raw_landing,
    "landing-and-split": flows.run_landing_and_split,
    "self-compacting": ingest.start_self_compacting_ingest,
    "messages-to-gold": flows.run_messages_to_gold,
    "live-counts": flows.run_live_counts,
    "hub-preview": ingest.start_hub_preview,
    "kafka-preview": ingest.start_kafka_preview,
    "key-value": signals.start_key_value,
    "unique-readings": signals.start_unique_readings,
    "latest-signals": signals.start_latest_signals,
    "device-counts": counts.start_device_counts,
    "window-counts": counts.start_window_counts,
    "closed-window-counts": counts.start_closed_window_counts,
    "counts-with-late-rows": counts.start_counts_with_late_rows,
    "turbine-hourly": statistics.start_turbine_hourly,
    "sliding-wind": statistics.start_sliding_wind,
    "latency-monitor": statistics.start_latency_monitor,
    "sessions": sessions.start_sessions,
    "raised-alerts": alerts.start_raised_alerts,
    "alert-transitions": alerts.start_alert_transitions,
    "alert-confirmation": alerts.start_alert_confirmation,
    "anomalies": anomalies.start_anomaly_watch,
}

# These jobs detect late data across micro-batches. A file backlog is unordered, so they read it in a single batch.
WINDOWED_STREAMS = ("closed-window-counts", "counts-with-late-rows")

# Required options for each source type.
SOURCE_OPTIONS = {
    "kafka": ("servers", "topic", "username", "secret_file"),
    "hub-kafka": ("secret_file",),
    "event-hub": ("secret_file",),
    "archive": ("archive", "table"),
    "lake": ("table",),
}


def _parse_utc_time(text: str) -> datetime.datetime:
    timestamp = datetime.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=datetime.UTC)


# Parsers for `--set` values, keyed by the type of the parameter's default.
PARAMETER_TYPES = {
    str: str,
    int: int,
    datetime.date: datetime.date.fromisoformat,
    datetime.datetime: _parse_utc_time,
}


def _get_default_params(function: Callable) -> dict[str, object]:
    """Return the job or query parameters that `--set` can override, with their defaults."""
    parameters = inspect.signature(function).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if type(parameter.default) in PARAMETER_TYPES
    }


def _bind_params(function: Callable, assignments: Sequence[str]) -> Callable:
    """Parse `NAME=VALUE` assignments and bind them to the function as keyword arguments."""
    defaults = _get_default_params(function)
    overrides = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(
                f"there is no parameter {name} to set; choose from: {', '.join(defaults) or 'none'}"
            )
        overrides[name] = PARAMETER_TYPES[type(defaults[name])](text)
    return partial(function, **overrides)


def _build_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(
        spark,
        args.root,
        args.database,
        Storage(args.format, followable=not args.no_followers),
    )


def _load_device_schemas(path: str) -> list[DeviceSchema]:
    """Load schemas from a JSON array of objects with the fields of `DeviceSchema`, in order of precedence."""
    return [
        DeviceSchema(**entry)
        for entry in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


def _read_source_stream(lake: Lake, args: argparse.Namespace) -> DataFrame:
    batch_bytes = None if args.job in WINDOWED_STREAMS else args.batch_bytes
    if args.source == "archive":
        return stream_table(lake.spark, args.archive, args.table, batch_bytes)
    if args.source == "lake":
        return lake.find(args.table).follow(batch_bytes)
    secret = args.secret_file.read_text(encoding="utf-8").strip()
    extra_options = dict(option.split("=", 1) for option in args.option)
    if args.source == "event-hub":
        return EventHubSource(secret, args.consumer_group, extra_options).stream(
            lake.spark
        )
    settings = {"login_module": args.login_module, "extra_options": extra_options}
    if args.source == "hub-kafka":
        return KafkaSource.from_connection_string(
            secret, args.topic, **settings
        ).stream(lake.spark)
    return KafkaSource(
        args.servers, args.topic, args.username, secret, **settings
    ).stream(lake.spark)


def _resolve_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    return args.archive or LakeInputs(_build_lake(spark, args), args.first, args.last)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job indefinitely or until all available data is processed."""
    lake = _build_lake(spark, args)
    if streaming_query := args.configured(
        _read_source_stream(lake, args), lake, args.every
    ):
        streaming_query.awaitTermination()


def register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register all tables of a lake in the session's catalog."""
    for table in _build_lake(spark, args).open_all():
        print(table.name, table.path)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query a lake's tables by name; the views and header functions are available too."""
    lake = _build_lake(spark, args)
    if not lake.open_all():
        raise FileNotFoundError(f"there are no tables below {lake.root}")
    register_views(lake)
    register_sql_functions(spark)
    spark.catalog.setCurrentDatabase(args.database)
    _output_result(spark.sql(args.statement), args)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load an archive's history tables and device registry into a lake."""
    load_archive(args.archive, _build_lake(spark, args))


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the directories superseded by rewrites, for a retention job to remove."""
    for table in _build_lake(spark, args).open_all():
        for directory in table.layout.superseded():
            print(directory)


def compact_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's small files into larger ones."""
    table = _build_lake(spark, args).find(args.table)
    compact(table, args.date, args.rows_per_file)
    get_file_stats(table, args.date).orderBy(1).show(100)


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild one date partition of the bronze tables from stored messages."""
    job_routes = {
        "bronze": routes.BY_TEMPERATURE,
        "batched": routes.BATCHED,
        "routed": routes.build_schema_route(args.schemas),
    }
    feeds = args.feed or [(args.table, "bronze")]
    if unknown_jobs := {job for _, job in feeds} - job_routes.keys():
        raise ValueError(
            f"cannot replay {', '.join(sorted(unknown_jobs))}; choose from: {', '.join(job_routes)}"
        )
    sources = [
        (read_table(spark, _resolve_inputs(spark, args), table), job_routes[job])
        for table, job in feeds
    ]
    replay_sources(sources, _build_lake(spark, args), args.date)


def release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the quarantined messages that now match a device schema to its table."""
    print(
        release_quarantined(_build_lake(spark, args), args.schemas), "messages released"
    )


def migrate_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate a table to another file format, keeping its name."""
    print(migrate(_build_lake(spark, args), args.table, args.to).path)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge an archive's batched uploads into the bronze turbine table."""
    uploads_df = read_table(spark, args.archive, "batched_messages")
    merge_uploads(_build_lake(spark, args).open(specs.TURBINE_RAW), uploads_df).groupBy(
        "change"
    ).count().show()


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the validated turbine table and its rejects table from the bronze table."""
    lake = _build_lake(spark, args)
    clean_turbines(lake.find(specs.TURBINE_RAW.name).read(), lake)


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine stored messages that have no device ID."""
    quarantine_missing_device_ids(
        read_table(spark, _resolve_inputs(spark, args), args.table),
        _build_lake(spark, args),
    )


def learn(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the turbine baselines that the `anomalies` job uses to score new readings."""
    anomalies.write_baselines(
        read_table(spark, _resolve_inputs(spark, args), "turbine_history"),
        _build_lake(spark, args),
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over an archive or over a lake's tables."""
    _output_result(args.configured(spark, _resolve_inputs(spark, args)), args)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _format_listing(title: str, functions: dict[str, Callable]) -> str:
    lines = [f"{title}:"]
    for name, function in functions.items():
        lines.append(f"  {name:30}{_get_doc_summary(function)}")
        lines += [
            f"  {'':30}  --set {parameter}={default}"
            for parameter, default in _get_default_params(function).items()
        ]
    return "\n".join(lines)


def _build_lake_parser(required: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--root",
        required=required,
        help="storage root of the lake's tables and checkpoints",
    )
    parser.add_argument(
        "--database",
        default="default",
        help="database in which the tables are registered",
    )
    parser.add_argument(
        "--format",
        default=Storage.format,
        help="file format of new tables, such as parquet or orc",
    )
    parser.add_argument(
        "--no-followers",
        action="store_true",
        help="new tables keep no compacted files for streams",
    )
    return parser


def _build_input_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--archive", help="read from this folder of archived tables instead of the lake"
    )
    parser.add_argument(
        "--first",
        type=datetime.date.fromisoformat,
        help="first partition date to read in the lake",
    )
    parser.add_argument(
        "--last",
        type=datetime.date.fromisoformat,
        help="last partition date to read in the lake",
    )
    return parser


def _build_result_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--output", help="new folder for the whole result as Parquet")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print if there is no --output"
    )
    return parser


def _build_stream_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("job", choices=STREAMS, metavar="JOB")
    parser.add_argument(
        "--every",
        help='interval between micro-batches, such as "30 seconds"; default: run once',
    )
    parser.add_argument("--source", choices=SOURCE_OPTIONS, required=True)
    parser.add_argument(
        "--secret-file",
        type=Path,
        help="file with the password or the hub's connection string",
    )
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument(
        "--topic", help="Kafka topic; a hub's connection string mostly names it already"
    )
    parser.add_argument("--username", help="Kafka user")
    parser.add_argument(
        "--login-module", default=PLAIN_LOGIN_MODULE, help="class of the Kafka login"
    )
    parser.add_argument(
        "--consumer-group",
        default=EventHubSource.consumer_group,
        help="of the event hub",
    )
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="connector option",
    )
    parser.add_argument("--archive", help="folder of archived tables")
    parser.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="bytes of files per batch; 0 for all",
    )
    parser.add_argument(
        "--table",
        help=f"table of the lake, or of the archive: {', '.join(INPUT_TABLES)}",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI argument parser and its subcommands."""
    parser = argparse.ArgumentParser(prog="gustline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        *parents: argparse.ArgumentParser,
        epilog: str = "",
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=_get_doc_summary(handler),
            description=_get_doc_summary(handler),
            epilog=epilog,
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.set_defaults(run=handler)
        return subparser

    lake_parser = _build_lake_parser(required=True)
    messages_parser = _build_input_parser()
    messages_parser.add_argument(
        "--table", choices=["kafka_messages", "hub_events"], default="kafka_messages"
    )
    params_parser = argparse.ArgumentParser(add_help=False)
    params_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter listed below",
    )
    schemas_parser = argparse.ArgumentParser(add_help=False)
    schemas_parser.add_argument(
        "--schemas",
        type=_load_device_schemas,
        default=DEVICE_SCHEMAS,
        help="device schemas, as JSON",
    )

    add_command(
        "stream",
        stream,
        _build_stream_parser(),
        lake_parser,
        params_parser,
        schemas_parser,
        epilog=_format_listing("jobs", STREAMS),
    )
    add_command("register", register, lake_parser)
    add_command("sql", sql, lake_parser, _build_result_parser()).add_argument(
        "statement"
    )

    queries = get_named_queries()
    query_parents = (
        _build_lake_parser(required=False),
        _build_input_parser(),
        _build_result_parser(),
        params_parser,
    )
    command = add_command(
        "query", query, *query_parents, epilog=_format_listing("queries", queries)
    )
    command.add_argument("name", choices=queries, metavar="NAME")

    command = add_command("compact", compact_table, lake_parser)
    command.add_argument("table")
    command.add_argument(
        "--date",
        action="append",
        type=datetime.date.fromisoformat,
        help="default: all dates",
    )
    command.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    command = add_command(
        "replay", replay, lake_parser, messages_parser, schemas_parser
    )
    command.add_argument("date", type=datetime.date.fromisoformat)
    command.add_argument(
        "--feed",
        nargs=2,
        action="append",
        metavar=("TABLE", "JOB"),
        help="a source and its ingest",
    )

    command = add_command("migrate", migrate_table, lake_parser)
    command.add_argument("table")
    command.add_argument("--to", required=True, metavar="FORMAT")

    add_command("release", release, lake_parser, schemas_parser)
    add_command("backfill", backfill, lake_parser).add_argument(
        "--archive", required=True
    )
    add_command("clean", clean, lake_parser)
    add_command("quarantine", quarantine, lake_parser, messages_parser)
    add_command("learn", learn, lake_parser, _build_input_parser())
    add_command("load", load, lake_parser).add_argument("--archive", required=True)
    add_command("superseded", superseded, lake_parser)
    return parser


def _complete(args: argparse.Namespace) -> None:
    """Validate the combination of options and set `args.configured` to the selected job or query."""
    if args.run is stream:
        if missing := [
            f"--{name}".replace("_", "-")
            for name in SOURCE_OPTIONS[args.source]
            if not vars(args)[name]
        ]:
            raise ValueError(f"--source {args.source} needs {', '.join(missing)}")
        args.configured = _bind_params(STREAMS[args.job], args.set)
        if args.job == "routed":
            args.configured = partial(args.configured, schemas=args.schemas)
    if args.run is query:
        if bool(args.archive) == bool(args.root):
            raise ValueError("a query needs either --archive or --root")
        args.configured = _bind_params(get_named_queries()[args.name], args.set)
    if "first" in args and args.archive and (args.first or args.last):
        raise ValueError("--first and --last apply to a lake, not to --archive")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or in a new one."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        _complete(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gustline").setLevel(logging.INFO)
    args.run(spark or build_session(), args)
