"""Replay offset ranges of the CDC topics through bronze into silver."""

import json
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from weirlake.bronze.backfill import backfill_offsets
from weirlake.concurrency import run_in_parallel
from weirlake.operators.changes import EVENT_ORDER, union_tables, get_valid_events
from weirlake.silver.stored import changing_silver
from weirlake.silver.table import FeedPriority, SilverTable
from weirlake.sources.broker import OffsetRanges
from weirlake.sources.dataset import LakeDataset, open_dataset
from weirlake.storage.scratch import job_folder
from weirlake.tables import TableSpec, Topics


def replay(table: SilverTable, events: DataFrame) -> DataFrame:
    """Merge replayed events and return the outcome for each record key.

    A record is ``stale`` if the table holds an event newer than all of its replayed events.
    """
    table.merge(events.withColumn("feed", lit(FeedPriority.REPLAY)))
    records = (
        get_valid_events(events, table.spec)
        .groupBy("record_key")
        .agg(
            count("*").alias("replayed_events"),
            F.max(struct(*EVENT_ORDER)).alias("last"),
        )
    )
    outcome = (
        when(col("last") < col("deciding_event"), "stale")
        .when(isnull("row_json"), "deleted")
        .otherwise("upserted")
    )
    return records.join(
        table.outcomes(records.select("record_key")), "record_key"
    ).select("record_key", "replayed_events", outcome.alias("outcome"), "row_json")


def get_middle_offset_ranges(messages: DataFrame) -> dict[str, OffsetRanges]:
    """Return the middle half of each topic partition's offset range."""
    offset_bounds = messages.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset"), F.max("kafka_offset")
    )
    ranges = defaultdict(dict)
    for topic, partition, min_offset, max_offset in offset_bounds.collect():
        quarter = (max_offset - min_offset) // 4
        ranges[topic][partition] = (min_offset + quarter, max_offset - quarter)
    return ranges


def silver_replay_offsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    offsets: str | None = None,
    topic_prefix: str | None = None,
) -> DataFrame:
    """Idempotently replay offset ranges through bronze into silver.

    ``offsets`` is JSON with inclusive ranges, such as ``{"shop.public.orders": {"0": [5, 90]}}``.
    If omitted, the middle half of every partition is replayed.
    """
    dataset = open_dataset(spark, data_dir)
    folder = job_folder(spark, output_dir, "replay")
    topics = Topics(topic_prefix) if topic_prefix else dataset.broker.topics
    ranges = (
        json.loads(offsets)
        if offsets
        else get_middle_offset_ranges(dataset.broker.read(topics.changes))
    )
    if unknown_topics := ranges.keys() - topics.changes:
        raise ValueError(f"no table is declared for {sorted(unknown_topics)}")

    def backfill(spec: TableSpec) -> DataFrame:
        spec = topics.bind(spec)
        topic_ranges = {
            int(partition): bounds
            for partition, bounds in ranges.get(spec.topic, {}).items()
        }
        if isinstance(dataset, LakeDataset):
            path = dataset.config.replayed_path(spec)
            streamed_events = dataset.streamed(spec)
            return backfill_offsets(
                dataset.broker, spec, path, topic_ranges, streamed_events
            )
        return backfill_offsets(
            dataset.broker, spec, f"{folder}/bronze/{spec.name}", topic_ranges
        )

    with changing_silver(spark, dataset, folder) as tables:
        return union_tables(
            run_in_parallel(spark, lambda s: replay(tables[s], backfill(s)), tables)
        )
