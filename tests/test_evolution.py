"""Tests for evolving a live lake: additional routes, new signals and devices, and file format migration."""

import datetime
import json
from dataclasses import asdict, replace

import pytest

from gustline import cli, routes
from gustline.maintenance import migration
from gustline.maintenance.backfill import merge_uploads
from gustline.maintenance.compaction import compact
from gustline.maintenance.release import release_quarantined
from gustline.maintenance.replay import replay_date
from gustline.operators.route import DEVICE_SCHEMAS, DeviceSchema
from gustline.plans import expected
from gustline.plans.tables import bronze_format_migration
from gustline.storage import catalog, specs
from gustline.storage.definition import Definition, Storage
from gustline.storage.layout import Layout
from gustline.storage.lock import ConcurrentWriteError
from gustline.storage.table import Table
from gustline.streaming import counts, flows, ingest
from tests.awkward import awkward_tables
from tests.support import (
    DAY,
    assert_matches_sql,
    assert_same_rows,
    time_at,
    inject_failure,
    create_df,
    with_new_catalog,
    kafka_message,
    payload,
    collect_rows,
    turbine_row,
)

WIDER_SCHEMAS = [
    replace(DEVICE_SCHEMAS[1], optional=["vibration"], types={"vibration": "double"}),
    DeviceSchema(
        "meter_v1",
        ["voltage", "phases"],
        "meter_raw",
        types={"voltage": "double", "phases": "int"},
    ),
]
ROWS = [
    turbine_row("a", 0.000001, float("nan")),
    turbine_row("", DAY),
    turbine_row("", DAY),
    turbine_row(None, None),
]


def get_file_formats(table):
    return {
        name.rpartition(".")[2]
        for (name,) in collect_rows(table.read().select("_metadata.file_name"))
    }


@pytest.fixture
def table(spark, lake):
    table = lake.create(specs.TURBINE_RAW)
    table.append(create_df(spark, ROWS, specs.TURBINE_RAW.columns))
    return table


@pytest.mark.parametrize(
    "route", [routes.build_schema_route(), routes.BATCHED], ids=["routed", "batched"]
)
def test_replay_live_counts_and_backfill_support_tables_from_any_route(
    lake, archive, route
):
    archive.add(
        "kafka_messages", [kafka_message(7, 0, payload("t", 0, rpm=1.0, angle=2.0))]
    )
    ingest.start_fan_out(
        archive.stream("kafka_messages"), route, lake, "first", None
    ).awaitTermination()
    before = collect_rows(lake.find("turbine_raw").read())
    replay_date(archive.read("kafka_messages"), lake, time_at(0).date(), route)
    assert collect_rows(lake.find("turbine_raw").read()) == before

    archive.add("hub_events", [kafka_message(0, 0, payload("t", 1, rpm=3.0))[:-1]])
    flows.run_live_counts(archive.stream("hub_events"), lake)
    assert collect_rows(counts.running_counts(lake)) == [("t", 2)]
    archive.add(
        "batched_messages", [kafka_message(0, 0, payload("t", 1, rpm=4.0))[:-1]]
    )
    merge_uploads(lake.open(specs.TURBINE_RAW), archive.read("batched_messages"))
    assert_same_rows(
        lake.find("turbine_raw").read().select("msg_offset", "rpm"),
        [(7, 1.0), (None, 4.0)],
    )


def test_writer_with_stale_schema_preserves_new_column(spark, lake, table):
    evolved_table = lake.create(
        replace(specs.TURBINE_RAW, columns="date date, vibration double")
    )
    evolved_table.append(
        create_df(spark, [(time_at(0).date(), 0.5)], "date date, vibration double")
    )
    compact(table)
    stored = with_new_catalog(lake).find("turbine_raw").read()
    assert_same_rows(
        stored,
        [
            *((*row, None) for row in ROWS),
            (time_at(0).date(), None, None, None, None, 0.5),
        ],
    )


@pytest.mark.parametrize("broken_step", ["append", "rewrite"])
def test_schema_evolution_adds_columns_and_releases_quarantined_messages_once(
    spark, lake, archive, tmp_path, broken_step
):
    def run_cli(*args):
        cli.main([*args, "--root", lake.root, "--database", lake.database], spark)

    (tmp_path / "schemas.json").write_text(
        json.dumps([asdict(schema) for schema in WIDER_SCHEMAS])
    )
    evolved_schema_args = ["--schemas", str(tmp_path / "schemas.json")]
    values = [
        payload("t", 0, rpm=1.0, angle=2.0, vibration=0.5),
        payload("m", DAY, voltage=230, phases=3),
        b"{}",
    ]
    for start_offset, schema_args in ((0, []), (10, evolved_schema_args)):
        archive.add(
            "kafka_messages",
            [
                kafka_message(offset, 0, value)
                for offset, value in enumerate(values, start_offset)
            ],
        )
        run_cli(
            "stream",
            "routed",
            "--source",
            "archive",
            "--archive",
            archive.path,
            "--table",
            "kafka_messages",
            *schema_args,
        )
    with inject_failure(Table, broken_step), pytest.raises(OSError, match="staged"):
        release_quarantined(lake, WIDER_SCHEMAS)
    run_cli("release", *evolved_schema_args)
    assert release_quarantined(lake, WIDER_SCHEMAS) == 0
    assert_same_rows(
        lake.find("turbine_raw").read().select("msg_offset", "vibration"),
        [(0, None), (10, 0.5)],
    )
    meters = (
        lake.find("meter_raw")
        .read()
        .select("msg_offset", "voltage", "phases", "released")
    )
    assert_same_rows(meters, [(1, 230.0, 3, True), (11, 230.0, 3, None)])
    assert_same_rows(lake.read(specs.QUARANTINE).select("msg_offset"), [(2,), (12,)])


def test_rejects_missing_or_conflicting_signal_types():
    with pytest.raises(ValueError, match="types for vibration"):
        DeviceSchema("shaker", ["vibration"], "shaker_raw")
    with pytest.raises(ValueError, match="two types"):
        routes.build_schema_route(
            [
                *WIDER_SCHEMAS,
                DeviceSchema(
                    "other", ["voltage"], "other_raw", types={"voltage": "string"}
                ),
            ]
        )


def test_orc_lake_supports_ingestion_streaming_reads_and_compaction(lake, archive):
    lake = replace(lake, storage=Storage("orc"))
    for offset in range(2):
        archive.add(
            "kafka_messages", [kafka_message(offset, 0, payload("t", offset, rpm=1.0))]
        )
        flows.run_live_counts(archive.stream("kafka_messages"), lake)
        compact(lake.open(specs.TURBINE_RAW))
    assert collect_rows(counts.running_counts(lake)) == [("t", 2)] and get_file_formats(
        lake.find("turbine_raw")
    ) == {"orc"}


@pytest.mark.parametrize(
    "step",
    [(Layout, "next", 1), (Definition, "store_as_next", 0), (catalog, "drop_table", 1)],
)
def test_interrupted_migration_can_be_retried_without_data_loss(
    spark, lake, table, step
):
    with inject_failure(*step), pytest.raises(OSError, match="staged"):
        migration.migrate(lake, "turbine_raw", "orc")
    assert_same_rows(lake.read(specs.TURBINE_RAW), ROWS)
    for _ in range(2):
        assert_same_rows(migration.migrate(lake, "turbine_raw", "orc").read(), ROWS)
    table.append(create_df(spark, ROWS, specs.TURBINE_RAW.columns))
    migrated_table = with_new_catalog(lake).find("turbine_raw")
    assert_same_rows(migrated_table.read(), ROWS * 2)
    assert get_file_formats(migrated_table) == {"orc"}


def test_migration_rejects_lossy_format(lake, table):
    with pytest.raises(ValueError, match="does not keep"):
        migration.migrate(lake, "turbine_raw", "csv")
    assert get_file_formats(lake.find("turbine_raw")) == {"parquet"}


def test_orc_migration_preserves_edge_cases_except_last_second_of_1969(
    spark, awkward_dir, archive
):
    def is_shifted_by_orc(value):
        return isinstance(value, datetime.datetime) and f"{value}".startswith(
            "1969-12-31 23:59:59."
        )

    with pytest.raises(ValueError, match="does not keep"):
        bronze_format_migration(spark, awkward_dir)
    for name in ("turbine_history", "weather_history", "hub_events"):
        archive.add(
            name,
            [
                row
                for row in awkward_tables()[name]
                if not any(map(is_shifted_by_orc, row))
            ],
        )
    statement = expected.load_statements()["bronze_format_migration"]
    assert_matches_sql(
        bronze_format_migration(spark, archive.path), statement, archive.path
    )


def test_migration_aborts_on_concurrent_append(spark, lake, table, monkeypatch):
    def inject_concurrent_append(_):
        monkeypatch.undo()
        table.append(create_df(spark, ROWS, specs.TURBINE_RAW.columns))

    monkeypatch.setattr(migration, "fingerprint", inject_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        migration.migrate(lake, "turbine_raw", "orc")
    assert_same_rows(lake.find("turbine_raw").read(), ROWS * 2)
