"""Deduplication of at-least-once deliveries for exactly-once output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, nullif, regexp_extract, sha2
from pyspark.sql.streaming import StreamingQuery

from weirlake.functions.text import decode_utf8
from weirlake.operators.changes import POSITION_COLUMNS
from weirlake.sources.broker import MESSAGE_SCHEMA
from weirlake.sources.dataset import open_dataset
from weirlake.storage.keyed import DistinctTable
from weirlake.storage.scratch import job_folder
from weirlake.streaming.runner import (
    EVERY_TEN_SECONDS,
    UNTIL_CAUGHT_UP,
    await_all,
    start_foreach_batch,
)
from weirlake.tables import TOPIC_PREFIX

_TS_MS_PATTERN = r'"ts_ms"\s*:\s*(\d{1,18})'


class DistinctChanges:
    """An append-only table of changes, deduplicated regardless of the delay between deliveries.

    The table doubles as the deduplication state. Identical payloads have the same ``ts_ms``, so a
    batch is compared only with the digests of stored changes near its own timestamps.
    """

    def __init__(
        self, spark: SparkSession, folder: str, topic_prefix: str = TOPIC_PREFIX
    ):
        self.topic_prefix = topic_prefix
        self.checkpoint = f"{folder}/checkpoint"
        self.table = DistinctTable(
            spark,
            f"{folder}/changes",
            f"{MESSAGE_SCHEMA}, mentioned_ms bigint, value_sha256 string",
            keys=["mentioned_ms", "value_sha256", "topic", "kafka_key"],
        )

    def start(
        self, messages: DataFrame, trigger: str = EVERY_TEN_SECONDS
    ) -> StreamingQuery:
        raw_ts_ms = regexp_extract(col("kafka_value").cast("string"), _TS_MS_PATTERN, 1)
        changes = (
            messages.where(col("topic").startswith(self.topic_prefix))
            .where(isnotnull("kafka_value"))
            .withColumn("mentioned_ms", nullif(raw_ts_ms, lit("")).cast("bigint"))
            .withColumn("value_sha256", sha2("kafka_value", 256))
        )
        return start_foreach_batch(
            changes, lambda batch, _: self.table.absorb(batch), self.checkpoint, trigger
        )


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Deduplicate the at-least-once message stream into a table with one row per change."""
    broker = open_dataset(spark, data_dir).broker
    folder = job_folder(spark, output_dir, "live/distinct_changes")
    changes = DistinctChanges(spark, folder, broker.topics.prefix)
    await_all([changes.start(broker.stream(), trigger)])
    return changes.table.read().select(
        "topic",
        decode_utf8("kafka_key").alias("kafka_key"),
        "value_sha256",
        *POSITION_COLUMNS,
    )
