"""Kafka offset monitoring: consumer lag and offset gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    length,
    when,
    zeroifnull,
)

from weirlake.operators.changes import Tables, union_all
from weirlake.operators.joins import deduplicate_hot_rows
from weirlake.operators.offsets import aggregate_offset_bitmaps
from weirlake.operators.ordered import OrderedGroups, previous_non_null
from weirlake.operators.sizing import reusable
from weirlake.sources.dataset import open_dataset
from weirlake.tables import TOPIC_PREFIX

_PARTITION_KEYS = ["topic", "kafka_partition"]

# SQL for the start and end offsets of each run of consecutive offsets in a bitmap block.
_RUN_EDGES = "filter(sequence(first, last), o -> getbit({}, int(pmod(o, 64))) = 1)"
_RUN_STARTS = _RUN_EDGES.format("bits & ~shiftleft(bits, 1)")
_RUN_ENDS = _RUN_EDGES.format("bits & ~shiftrightunsigned(bits, 1)")


def compute_backlog(
    messages: DataFrame, logs: Tables, topic_prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Return the last ingested offset, latest broker offset and backlog per topic partition."""
    ingested_offsets = (
        union_all(log.select(*_PARTITION_KEYS, "kafka_offset") for log in logs.values())
        .where(col("topic").startswith(topic_prefix))
        .groupBy(*_PARTITION_KEYS)
        .agg(F.max("kafka_offset").alias("landed_offset"))
    )
    is_pending = expr("kafka_offset > landed_offset OR landed_offset IS NULL")
    # Safe to broadcast: there is one row per topic partition, regardless of message volume.
    broker_messages = messages.where(col("topic").startswith(topic_prefix)).join(
        broadcast(ingested_offsets), _PARTITION_KEYS, "left"
    )
    return (
        broker_messages.unionByName(ingested_offsets, allowMissingColumns=True)
        .groupBy(*_PARTITION_KEYS)
        .agg(
            F.max("landed_offset").alias("landed_offset"),
            F.max("kafka_offset").alias("end_offset"),
            count_if(is_pending).alias("pending_messages"),
            zeroifnull(F.sum(when(is_pending, length("kafka_value")))).alias(
                "pending_bytes"
            ),
            F.min(when(is_pending, col("kafka_timestamp"))).alias("oldest_pending"),
        )
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return missing offset ranges per topic partition, with the timestamps before and after each.

    Gaps are detected from offset bitmaps. Timestamps are then looked up only for boundary offsets.
    """
    offset_bounds = [
        F.min("kafka_offset").alias("first"),
        F.max("kafka_offset").alias("last"),
    ]
    bitmaps = aggregate_offset_bitmaps(records, _PARTITION_KEYS, *offset_bounds)
    gap_keys = [*_PARTITION_KEYS, "before", "after"]
    gap_boundaries = reusable(
        OrderedGroups.of(reusable(bitmaps), _PARTITION_KEYS, ["block"])
        .scan(earlier=previous_non_null("last"))
        .rows.where("first - earlier > 1 OR bit_count(bits) <= last - first")
        .selectExpr(
            "*", f"array(earlier) || {_RUN_ENDS} AS ends", f"{_RUN_STARTS} AS starts"
        )
        .selectExpr(
            *_PARTITION_KEYS, "inline(arrays_zip(ends, starts)) AS (before, after)"
        )
        .where("after - before > 1")
        .selectExpr(*gap_keys, "explode(array(before, after)) AS kafka_offset")
    )
    join_keys = [*_PARTITION_KEYS, "kafka_offset"]
    boundary_records = deduplicate_hot_rows(records, *join_keys).join(
        gap_boundaries, join_keys
    )
    boundary_timestamps = [
        expr(
            f"min(kafka_timestamp) FILTER (WHERE kafka_offset = {side}) AS time_{side}"
        )
        for side in ("before", "after")
    ]
    return (
        boundary_records.groupBy(*gap_keys)
        .agg(*boundary_timestamps)
        .selectExpr(
            *_PARTITION_KEYS,
            "before + 1 AS first_missing",
            "after - 1 AS last_missing",
            "after - before - 1 AS missing_count",
            "time_before",
            "time_after",
        )
    )


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze consumer lag per partition, and where ingestion must resume."""
    dataset = open_dataset(spark, data_dir)
    return compute_backlog(
        dataset.broker.read(), dataset.bronze_logs(), dataset.broker.topics.prefix
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost offset ranges, which go unnoticed because ingestion doesn't fail on data loss."""
    dataset = open_dataset(spark, data_dir)
    sources = [dataset.broker.read(), *dataset.bronze_logs().values()]
    columns = [*_PARTITION_KEYS, "kafka_offset", "kafka_timestamp"]
    return find_offset_gaps(union_all(source.select(*columns) for source in sources))
