"""Publish rows from the executors as keyed text messages to Kafka or a directory."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, uuid

from billsift import storage
from billsift.functions.payloads import serialize_payload
from billsift.sinks.folders import AppendLog
from billsift.sinks.preflight import Sink, require_sinks

DEFAULT_TOPIC = "invoices"

_TOPICS = "topics"


class Topic(Sink, Protocol):
    """A sink that messages can be published to."""

    name: str

    def publish(self, messages: DataFrame, batch: int | str) -> None:
        """Publish the output of ``to_messages``, blocking until all messages are acknowledged."""


def to_messages(
    rows: DataFrame,
    finding: Column,
    key: Column | None = None,
    payload: Column | None = None,
) -> DataFrame:
    """Build one message per row, with the finding that triggered it, a key and a payload.

    The key defaults to a random UUID and the payload to the full serialized invoice.
    """
    return rows.select(
        finding.alias("finding"),
        (uuid() if key is None else key).alias("message_key"),
        (serialize_payload() if payload is None else payload).alias("payload"),
    )


class FolderTopic:
    """A Parquet-backed topic in ``out_dir/topics/<name>``. Each batch is written exactly once."""

    def __init__(self, spark: SparkSession, out_dir: str, name: str = DEFAULT_TOPIC):
        self.spark, self.name = spark, name
        self._log = AppendLog(
            spark,
            storage.join(out_dir, _TOPICS, name),
            "finding string, topic string, message_key string, payload string",
        )

    @classmethod
    def open(
        cls, spark: SparkSession, out_dir: str, name: str = DEFAULT_TOPIC
    ) -> "FolderTopic":
        """Open the named topic, creating it only if ``out_dir`` has no topics yet.

        Publishing to a mistyped name later fails instead of creating a topic with no consumers.
        """
        topic = cls(spark, out_dir, name)
        return (
            topic
            if storage.exists(spark, storage.join(out_dir, _TOPICS))
            else topic.create()
        )

    def create(self) -> "FolderTopic":
        """Create the topic if it does not exist."""
        storage.make_folder(self.spark, self._log.path)
        return self

    def exists(self) -> bool:
        """Return whether the topic exists."""
        return storage.exists(self.spark, self._log.path)

    def publish(self, messages: DataFrame, batch: int | str) -> None:
        """Append the messages unless this batch has already been published."""
        require_sinks({self.name: self})
        self._log.append(messages.withColumn("topic", lit(self.name)), batch)

    def read(self) -> DataFrame:
        """Read all published messages."""
        return self._log.read()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Delivery is at least once. A failed send or a missing topic fails the job, even if the broker
    has topic auto-creation enabled. The finding is sent as a message header.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    source: str = "kafka"

    def exists(self) -> bool:
        """Return whether the topic exists on the broker."""
        return self.name in self.list_topics()

    def publish(self, messages: DataFrame, batch: int | str) -> None:
        """Send the messages and wait for all in-sync replicas to acknowledge them."""
        require_sinks({self.name: self})
        header = struct(
            lit("finding").alias("key"), col("finding").cast("binary").alias("value")
        )
        records = messages.select(
            col("message_key").alias("key"),
            col("payload").alias("value"),
            array(header).alias("headers"),
        )
        self.send(
            records, {"kafka.acks": "all", **self._connection(), "topic": self.name}
        )

    def list_topics(self) -> set[str]:
        """List all topics on the broker. Querying a single topic could trigger auto-creation."""
        admin_config = {
            name.removeprefix("kafka."): value
            for name, value in self._connection().items()
            if name.startswith("kafka.")
        }
        client_class = getattr(
            self.spark._jvm, "org.apache.kafka.clients.admin.AdminClient"
        )
        with closing(client_class.create(admin_config)) as admin:
            return set(admin.listTopics().names().get().toArray())

    def send(self, records: DataFrame, options: Mapping[str, str]) -> None:
        """Write records through the Kafka connector."""
        records.write.format(self.source).mode("append").options(**options).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}
