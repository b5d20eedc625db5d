"""Test sources without a live broker by stubbing the connectors with DataFrames of their documented schemas."""

from types import SimpleNamespace

import pytest

from gustline.schemas import KAFKA_ENVELOPE, LIVE_HUB_ENVELOPE
from gustline.sources import brokers
from gustline.sources.inputs import stream_table
from gustline.sources.brokers import EventHubSource, KafkaSource
from gustline.streaming.counts import start_device_counts
from tests.support import time_at, create_df, collect_rows, turbine_row

# The host and key are dummy test values.
CONNECTION_STRING = "Endpoint=sb://hub.example/;SharedAccessKeyName=reader;SharedAccessKey=made-up=;EntityPath=fleet"


class RecordingReader:
    """Stub for `spark.readStream` that records the format and options it receives."""

    def __init__(self, rows):
        self.rows = rows

    def format(self, name):
        self.format_name = name
        return self

    def options(self, **options):
        self.given = options
        return self

    def load(self):
        return self.rows


def test_kafka_records_are_mapped_to_kafka_envelope(spark):
    headers = [{"key": "iothub-connection-device-id", "value": b"gw"}]
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key: string, value: binary>>"
    )
    reader = RecordingReader(
        create_df(spark, [(None, b"{}", "fleet", 3, 9, time_at(0), 1, headers)], schema)
    )
    messages = KafkaSource.from_connection_string(CONNECTION_STRING).stream(
        SimpleNamespace(readStream=reader)
    )
    assert messages.dtypes == create_df(spark, [], KAFKA_ENVELOPE).dtypes
    assert collect_rows(messages) == [(3, 9, time_at(0), "gw", b"{}", headers)]
    assert reader.format_name == "kafka"
    expected_options = {
        "kafka.bootstrap.servers": "hub.example:9093",
        "subscribe": "fleet",
        "includeHeaders": "true",
    }
    assert (
        reader.given.items()
        >= {**expected_options, "kafka.security.protocol": "SASL_SSL"}.items()
    )
    assert (
        f'username="$ConnectionString" password="{CONNECTION_STRING}";'
        in reader.given["kafka.sasl.jaas.config"]
    )
    assert "kafka.group.id" not in reader.given


def test_hub_events_are_mapped_to_hub_envelope(spark, monkeypatch):
    monkeypatch.setattr(
        brokers, "_encrypt_for_connector", lambda _, text: f"encrypted {len(text)}"
    )
    schema = (
        "body binary, partition string, offset string, sequenceNumber bigint, enqueuedTime timestamp, "
        "properties map<string, string>, systemProperties map<string, string>"
    )
    event = (
        b"{}",
        "3",
        "512",
        9,
        time_at(0),
        {"weatherAlert": "true"},
        {"iothub-connection-device-id": "gw"},
    )
    reader = RecordingReader(create_df(spark, [event], schema))
    events = EventHubSource(CONNECTION_STRING, "analytics").stream(
        SimpleNamespace(readStream=reader)
    )
    assert events.dtypes == create_df(spark, [], LIVE_HUB_ENVELOPE).dtypes
    assert collect_rows(events) == [
        (3, 9, time_at(0), "gw", b"{}", [("weatherAlert", "true")])
    ]
    assert (reader.format_name, reader.given["eventhubs.consumerGroup"]) == (
        "eventhubs",
        "analytics",
    )
    assert CONNECTION_STRING not in reader.given.values()


def test_missing_hub_connector_raises_descriptive_error(spark):
    with pytest.raises(RuntimeError, match="connector"):
        EventHubSource(CONNECTION_STRING).stream(spark)


def test_secrets_are_escaped_in_jaas_config_and_omitted_from_repr_and_errors():
    source = KafkaSource("broker:9093", "fleet", "reader", 'made-up"\\')
    assert source.options()["kafka.sasl.jaas.config"].endswith(
        'password="made-up\\"\\\\";'
    )
    assert "made-up" not in repr(source) + repr(EventHubSource(CONNECTION_STRING))
    with pytest.raises(ValueError, match="Endpoint") as error:
        KafkaSource.from_connection_string("SharedAccessKey=made-up")
    assert "made-up" not in str(error.value)


def test_backlog_is_split_into_bounded_batches(spark, lake, archive):
    for second in range(3):
        archive.add("turbine_history", [turbine_row("t", second)])
    query = start_device_counts(
        stream_table(spark, archive.path, "turbine_history", batch_bytes=1), lake
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
