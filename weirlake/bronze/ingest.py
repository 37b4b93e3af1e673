"""Ingest CDC messages into bronze: one stream, directory and checkpoint per table, no shuffle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from weirlake.functions.rows import with_json_images
from weirlake.functions.text import decode_utf8
from weirlake.functions.times import timestamp_to_date
from weirlake.operators.changes import union_tables
from weirlake.operators.envelope import EnvelopeFormat, with_event
from weirlake.sources.broker import Broker
from weirlake.sources.dataset import open_dataset
from weirlake.sources.parquet import stream_parquet
from weirlake.storage.files import Folder
from weirlake.storage.scratch import job_folder
from weirlake.streaming.runner import (
    EVERY_TEN_SECONDS,
    UNTIL_CAUGHT_UP,
    await_all,
    observe_row_count,
    start_append_stream,
)
from weirlake.tables import ALL_TABLES, CUSTOMERS, TableSpec

# Ingestion metadata stored in bronze alongside the event columns.
_METADATA_COLUMNS = ("raw_value", "landing_date")


def parse_changes(
    messages_df: DataFrame,
    spec: TableSpec,
    envelope_format: EnvelopeFormat = EnvelopeFormat.EITHER,
) -> DataFrame:
    """Parse each message into a bronze row, preserving malformed values in ``raw_value``."""
    return with_event(messages_df, spec.event_schema, envelope_format).select(
        decode_utf8("kafka_key").alias("kafka_key"),
        "event.before",
        "event.after",
        col("event.op").alias("operation"),
        col("event.ts_ms").alias("event_timestamp"),
        "topic",
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        current_timestamp().alias("processed_at"),
        when(~col("readable"), decode_utf8("kafka_value")).alias("raw_value"),
    )


@dataclass(frozen=True)
class BronzeLog:
    """A table's bronze log, partitioned by ``landing_date``. Only one stream may write to it."""

    spark: SparkSession
    spec: TableSpec
    path: str

    def start_landing(
        self,
        broker: Broker,
        checkpoint_dir: str,
        trigger: str = EVERY_TEN_SECONDS,
        envelope_format: EnvelopeFormat = EnvelopeFormat.EITHER,
    ) -> StreamingQuery:
        """Start streaming the table's topic into bronze, resuming from ``checkpoint_dir``."""
        spec = broker.topics.bind(self.spec)
        events_df = parse_changes(broker.stream([spec.topic]), spec, envelope_format)
        output_df = observe_row_count(events_df).withColumn(
            "landing_date", timestamp_to_date("processed_at")
        )
        return start_append_stream(
            output_df, self.path, checkpoint_dir, trigger, ["landing_date"]
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.spec.landed_schema).parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the ingested events as a stream. Safe to start before any have been written."""
        Folder(self.spark, self.path).create()
        return stream_parquet(self.spark, self.path, self.spec.landed_schema).drop(
            *_METADATA_COLUMNS
        )


def bronze_ingest_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Ingest all six CDC topics into bronze and return the events with row images as JSON."""
    broker = open_dataset(spark, data_dir).broker
    job_dir = job_folder(spark, output_dir, "bronze")
    logs = [BronzeLog(spark, spec, f"{job_dir}/{spec.name}") for spec in ALL_TABLES]
    await_all(
        log.start_landing(broker, f"{job_dir}/checkpoints/{log.spec.name}", trigger)
        for log in logs
    )
    events_by_table = {
        log.spec: with_json_images(log.read()).drop(*_METADATA_COLUMNS) for log in logs
    }
    return union_tables(events_by_table)


def bronze_ingest_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Ingest only the customers topic, from a connector that wraps its events in an envelope."""
    job_dir = job_folder(spark, output_dir, "bronze_enveloped")
    log = BronzeLog(spark, CUSTOMERS, f"{job_dir}/customers")
    broker = open_dataset(spark, data_dir).broker
    await_all(
        [
            log.start_landing(
                broker, f"{job_dir}/checkpoint", trigger, EnvelopeFormat.ENVELOPED
            )
        ]
    )
    return log.read().drop(*_METADATA_COLUMNS)


def bronze_ingest_customers_flat(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Ingest flat customer events (no envelope), omitting broker metadata."""
    job_dir = job_folder(spark, output_dir, "bronze_flat")
    broker = open_dataset(spark, data_dir).broker
    messages_df = broker.stream([broker.topics.bind(CUSTOMERS).topic])
    events_df = with_event(
        messages_df, CUSTOMERS.event_schema, EnvelopeFormat.FLAT
    ).select("event.*")
    path = f"{job_dir}/customers"
    await_all([start_append_stream(events_df, path, f"{job_dir}/checkpoint", trigger)])
    return spark.read.schema(events_df.schema).parquet(path)
