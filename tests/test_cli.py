"""End-to-end tests for common CLI workflows."""

import pytest

from gustline import cli
from gustline.sources.inputs import read_table
from gustline.sources.brokers import KafkaSource
from gustline.storage import specs
from tests.support import (
    DAY,
    time_at,
    with_new_catalog,
    kafka_message,
    payload,
    collect_rows,
)


def test_ingest_maintain_and_query_lake(spark, lake, fleet_dir, tmp_path, capsys):
    def run(*args, within=lake):
        cli.main([*args, "--root", within.root, "--database", within.database], spark)

    run(
        "stream",
        "landing-and-split",
        "--source",
        "archive",
        "--archive",
        fleet_dir,
        "--table",
        "kafka_messages",
    )
    run("compact", "turbine_raw")
    run("replay", "2025-07-09")
    run("stream", "device-counts", "--source", "lake", "--table", "turbine_raw")
    n_turbine_rows = lake.read(specs.TURBINE_RAW).count()
    n_messages = read_table(spark, fleet_dir, "kafka_messages").count()
    assert n_turbine_rows + lake.read(specs.WEATHER_RAW).count() == n_messages

    run("backfill", "--archive", fleet_dir)
    run("clean")
    run("quarantine")
    run("learn", "--last", "2025-07-09")
    assert lake.read(specs.TURBINE_RAW).count() > n_turbine_rows
    assert (
        not lake.read(specs.TURBINE_CLEAN).isEmpty()
        and not lake.read(specs.QUARANTINE).isEmpty()
    )

    capsys.readouterr()
    new_catalog_lake = with_new_catalog(lake)
    run("register", within=new_catalog_lake)
    assert len(capsys.readouterr().out.splitlines()) == 8
    run(
        "sql",
        "SELECT sum(n) FROM device_counts",
        "--output",
        str(tmp_path / "total"),
        within=new_catalog_lake,
    )
    assert spark.read.parquet(str(tmp_path / "total")).first()[0] == n_turbine_rows

    run("superseded", within=new_catalog_lake)
    assert "bronze/weather_raw/date=2025-07-09\n" in capsys.readouterr().out
    run(
        "query",
        "weather_hourly",
        "--first",
        "2025-07-10",
        "--output",
        str(tmp_path / "hours"),
        within=new_catalog_lake,
    )
    assert min(
        row[1] for row in collect_rows(spark.read.parquet(str(tmp_path / "hours")))
    ) >= time_at(DAY)


def test_kafka_source_uses_cli_credentials(spark, lake, archive, tmp_path, monkeypatch):
    def fake_kafka_stream(source, _):
        captured_sources.append(source)
        return archive.stream("kafka_messages")

    captured_sources = []
    monkeypatch.setattr(KafkaSource, "stream", fake_kafka_stream)
    archive.add("kafka_messages", [kafka_message(0, 0, payload("t", 0, rpm=1.0))])
    # Dummy password used only for this test.
    (tmp_path / "secret").write_text("made-up\n")
    kafka_args = [
        "--servers",
        "broker:9093",
        "--topic",
        "fleet",
        "--username",
        "me",
        "--secret-file",
        f"{tmp_path}/secret",
    ]
    cli.main(
        [
            "stream",
            "bronze",
            "--source",
            "kafka",
            *kafka_args,
            "--root",
            lake.root,
            "--database",
            lake.database,
        ],
        spark,
    )
    assert captured_sources == [KafkaSource("broker:9093", "fleet", "me", "made-up")]
    assert lake.read(specs.TURBINE_RAW).count() == 1


def test_named_query_prints_results(spark, fleet_dir, capsys):
    cli.main(["query", "wind_rose", "--archive", fleet_dir, "--show", "3"], spark)
    assert "speed_from" in capsys.readouterr().out


def test_set_option_passes_parameters_to_query(spark, fleet_dir, tmp_path):
    output_path = str(tmp_path / "scores")
    options = [
        "--archive",
        fleet_dir,
        "--set",
        "cutoff=2025-07-06",
        "--output",
        output_path,
    ]
    cli.main(["query", "turbine_anomaly_scores", *options], spark)
    assert min(
        row[1] for row in collect_rows(spark.read.parquet(output_path))
    ) >= time_at(-3 * DAY)


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (
            "stream bronze --source kafka --topic fleet --root unused",
            "needs --servers, --username, --secret-file",
        ),
        ("query wind_rose", "either --archive or --root"),
        ("query wind_rose --archive unused --first 2025-07-09", "apply to a lake"),
        (
            "stream bronze --source lake --table iot_raw --root unused --set delay=1",
            "choose from: name, compact_after",
        ),
    ],
)
def test_reports_missing_and_conflicting_options(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
    assert complaint in capsys.readouterr().err
