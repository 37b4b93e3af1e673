"""Read raw CDC messages from Kafka or files using a common schema."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_millis

from weirlake.sources.parquet import stream_parquet
from weirlake.tables import Topics

MESSAGE_SCHEMA = (
    "kafka_key binary, kafka_value binary, topic string, kafka_partition int,"
    " kafka_offset bigint, kafka_timestamp timestamp"
)

# Maps each partition of a topic to its first and last offset, inclusive.
OffsetRanges = Mapping[int, Sequence[int]]


class Broker(Protocol):
    """A source of messages from a connector's ``topics``, conforming to ``MESSAGE_SCHEMA``."""

    topics: Topics

    def read(
        self, topics: Sequence[str] = (), since_ms: int | None = None
    ) -> DataFrame:
        """Read retained messages from the earliest to the latest offset. Defaults to all topics.

        Messages with a timestamp before ``since_ms`` (epoch milliseconds) may be skipped.
        """

    def read_offsets(self, topic: str, ranges: OffsetRanges) -> DataFrame:
        """Read the retained messages in the given offset ranges."""

    def stream(self, topics: Sequence[str] = ()) -> DataFrame:
        """Stream messages from the earliest offset. Defaults to all topics."""


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka message source. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector, e.g. security settings or ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    topics: Topics = Topics()

    def read(
        self, topics: Sequence[str] = (), since_ms: int | None = None
    ) -> DataFrame:
        return self._load(
            {"endingOffsets": "latest", **self.connector_options(topics, since_ms)}
        )

    def read_offsets(self, topic: str, ranges: OffsetRanges) -> DataFrame:
        if not ranges:
            return self.read([topic]).limit(0)
        return self._load(self.range_options(topic, ranges))

    def stream(self, topics: Sequence[str] = ()) -> DataFrame:
        options = self.connector_options(topics)
        return from_kafka_columns(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def connector_options(
        self, topics: Sequence[str], since_ms: int | None = None
    ) -> dict[str, str]:
        """Build connector options that tolerate expired offsets and split large partitions.

        Reads start at ``since_ms`` if given, otherwise at the earliest offset.
        """
        pattern = (
            f"{re.escape(self.topics.prefix)}.*|{re.escape(self.topics.heartbeat)}"
        )
        subscription = (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": pattern}
        )
        start_options = {"startingOffsets": "earliest"}
        if since_ms is not None:
            start_options = {
                "startingTimestamp": str(since_ms),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": "1000000",
            **start_options,
            **subscription,
            **self.options,
        }

    def range_options(self, topic: str, ranges: OffsetRanges) -> dict[str, str]:
        """Build options to fetch only these offsets, since the connector has no filter pushdown."""
        options = self.connector_options([topic])
        del options["subscribe"]
        offset_options = {
            "assign": list(ranges),
            "startingOffsets": {
                partition: first for partition, (first, _) in ranges.items()
            },
            "endingOffsets": {
                partition: last + 1 for partition, (_, last) in ranges.items()
            },
        }
        return options | {
            name: json.dumps({topic: value}) for name, value in offset_options.items()
        }

    def _load(self, options: Mapping[str, str]) -> DataFrame:
        return from_kafka_columns(
            self.spark.read.format("kafka").options(**options).load()
        )


@dataclass(frozen=True)
class MessageArchive:
    """A Parquet message archive, for replay beyond the broker's retention or without a broker."""

    spark: SparkSession
    path: str
    topics: Topics = Topics()

    def read(
        self, topics: Sequence[str] = (), since_ms: int | None = None
    ) -> DataFrame:
        messages = _filter_topics(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path), topics
        )
        if since_ms is None:
            return messages
        return messages.where(col("kafka_timestamp") >= timestamp_millis(lit(since_ms)))

    def read_offsets(self, topic: str, ranges: OffsetRanges) -> DataFrame:
        return self.read([topic]).where(in_offset_ranges(ranges))

    def stream(self, topics: Sequence[str] = ()) -> DataFrame:
        return _filter_topics(
            stream_parquet(self.spark, self.path, MESSAGE_SCHEMA), topics
        )


def in_offset_ranges(ranges: OffsetRanges) -> Column:
    predicates = [
        f"(kafka_partition = {partition:d} AND kafka_offset BETWEEN {first:d} AND {last:d})"
        for partition, (first, last) in ranges.items()
    ]
    return expr(" OR ".join([*predicates, "false"]))


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match ``MESSAGE_SCHEMA``."""
    return records.selectExpr(
        "key AS kafka_key",
        "value AS kafka_value",
        "topic",
        "partition AS kafka_partition",
        "offset AS kafka_offset",
        "timestamp AS kafka_timestamp",
    )


def _filter_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    return messages.where(col("topic").isin(*topics)) if topics else messages
