"""Streaming sources that read from the hub through its Kafka or Event Hubs endpoint.

Each source requires its Spark connector package on the classpath. Secrets are supplied by the caller at runtime,
excluded from `repr`, and never written to checkpoints or tables.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_element_at

from gustline.functions.headers import CONNECTION_DEVICE_ID, header_value
from gustline.functions.payloads import payload_text

# Port of the Event Hubs Kafka endpoint, and the SASL username for connection string authentication.
HUB_KAFKA_PORT = 9093
HUB_KAFKA_USER = "$ConnectionString"

PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"

# Limits the micro-batch size when processing a backlog. No message-processing job depends on batch boundaries.
MAX_MESSAGES_PER_BATCH = 500_000_000

# A hub has few partitions and they may be skewed, so each partition is split into tasks of this size.
MAX_MESSAGES_PER_TASK = 500_000

# Event Hubs connector position for the earliest retained message in a partition.
START_OF_STREAM = {
    "offset": "-1",
    "seqNo": -1,
    "enqueuedTime": None,
    "isInclusive": True,
}


def _jaas_quote(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'


@dataclass(frozen=True)
class KafkaSource:
    """Streaming source for a single Kafka topic, authenticated with SASL/PLAIN over TLS.

    No consumer group is set: Spark tracks offsets in the checkpoint, and streams sharing a group would each
    receive only some of the messages. Override `login_module` for distributions that shade the Kafka classes.
    """

    servers: str
    topic: str
    username: str
    password: str = field(repr=False)
    login_module: str = PLAIN_LOGIN_MODULE
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_connection_string(
        cls, connection_string: str, topic: str | None = None, **kwargs
    ) -> "KafkaSource":
        """Create a source for an event hub's Kafka endpoint. `topic` defaults to the connection string's EntityPath."""
        parts = dict(
            part.strip().split("=", 1)
            for part in connection_string.split(";")
            if "=" in part
        )
        host = urlparse(parts.get("Endpoint", "")).hostname
        topic = topic or parts.get("EntityPath")
        if not host or not topic:
            raise ValueError(
                "the connection string needs an Endpoint, and an EntityPath unless a topic is given"
            )
        return cls(
            f"{host}:{HUB_KAFKA_PORT}",
            topic,
            HUB_KAFKA_USER,
            connection_string,
            **kwargs,
        )

    def options(self) -> dict[str, str]:
        """Return the connector options. A query with a new checkpoint starts at the earliest retained message."""
        credentials = f"username={_jaas_quote(self.username)} password={_jaas_quote(self.password)}"
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": f"{self.login_module} required {credentials};",
            "includeHeaders": "true",
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(MAX_MESSAGES_PER_BATCH),
            "maxRecordsPerPartition": str(MAX_MESSAGES_PER_TASK),
            **self.extra_options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's messages with the `schemas.KAFKA_ENVELOPE` schema."""
        records_df = spark.readStream.format("kafka").options(**self.options()).load()
        return records_df.select(
            col("partition").cast("bigint").alias("partition_id"),
            col("offset").alias("msg_offset"),
            "timestamp",
            payload_text(header_value(CONNECTION_DEVICE_ID)).alias("sender"),
            "value",
            "headers",
        )


def _encrypt_for_connector(spark: SparkSession, connection_string: str) -> str:
    """Encrypt a connection string with the Event Hubs connector's own helper, as the connector requires."""
    try:
        return spark._jvm.org.apache.spark.eventhubs.EventHubsUtils.encrypt(
            connection_string
        )
    except TypeError:
        raise RuntimeError(
            "the event-hub connector for Spark is not on the class path"
        ) from None


@dataclass(frozen=True)
class EventHubSource:
    """Streaming source for a single Event Hubs consumer group.

    This connector reads each partition in a single task. For heavy or skewed loads, prefer the hub's Kafka
    endpoint via `KafkaSource.from_connection_string`.
    """

    connection_string: str = field(repr=False)
    consumer_group: str = "$Default"
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self, spark: SparkSession) -> dict[str, str]:
        """Return the connector options. A query with a new checkpoint starts at the earliest retained message."""
        return {
            "eventhubs.connectionString": _encrypt_for_connector(
                spark, self.connection_string
            ),
            "eventhubs.consumerGroup": self.consumer_group,
            "eventhubs.startingPosition": json.dumps(START_OF_STREAM),
            "maxEventsPerTrigger": str(MAX_MESSAGES_PER_BATCH),
            **self.extra_options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the hub's messages with the `schemas.LIVE_HUB_ENVELOPE` schema."""
        events_df = (
            spark.readStream.format("eventhubs").options(**self.options(spark)).load()
        )
        return events_df.select(
            col("partition").cast("bigint").alias("partition_id"),
            col("sequenceNumber").alias("msg_offset"),
            col("enqueuedTime").alias("enqueued_at"),
            try_element_at("systemProperties", lit(CONNECTION_DEVICE_ID)).alias(
                "sender"
            ),
            "body",
            "properties",
        )
