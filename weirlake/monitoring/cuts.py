"""Find a consistent cut: Kafka offsets at which no source transaction is partially delivered.

A transaction can span several partitions. Excluding one of its messages means excluding all of
them, plus every later message in their partitions, which may split other transactions. The offsets
are rewound repeatedly until no transaction is split.
"""

from collections import defaultdict
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    sha2,
    unhex,
    when,
)

from weirlake.functions.times import timestamp_literal
from weirlake.operators.envelope import with_event
from weirlake.reporting import create_report_df
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import materialize
from weirlake.storage.versioned import publish

_PARTITION_KEYS = ["topic", "kafka_partition"]

# Maximum spans collected to the driver per pass to quickly resolve chains of split transactions.
_MAX_FETCHED_SPANS = 200_000

# Exclusive end offset for each topic partition.
EndOffsets = dict[tuple[str, int], int]


def find_consistent_cut(messages: DataFrame, horizon: datetime | str) -> DataFrame:
    """Return each partition's latest ``cut_offset`` up to ``horizon`` that splits no transaction."""
    events = materialize(_tag_events(messages, horizon))
    first_late_offset = F.min(when(col("is_late"), col("kafka_offset")))
    horizon_offsets = events.groupBy(*_PARTITION_KEYS).agg(
        coalesce(first_late_offset, F.max("kafka_offset") + 1)
    )
    spans = materialize(
        events.where("transaction IS NOT NULL")
        .groupBy("transaction", *_PARTITION_KEYS, "kafka_key", "digest")
        .agg(F.min("kafka_offset").alias("delivered"))
        .groupBy("transaction", *_PARTITION_KEYS)
        .agg(F.min("delivered").alias("first"), F.max("delivered").alias("last"))
    )
    is_included = col("kafka_offset") < col("end")
    return (
        _with_end_offsets(
            events, _rewind_offsets(spans, _collect_end_offsets(horizon_offsets))
        )
        .groupBy(*_PARTITION_KEYS)
        .agg(
            F.max(when(is_included, col("kafka_offset"))).alias("cut_offset"),
            count_if(is_included).alias("kept_messages"),
            count_if(~is_included & ~col("is_late")).alias("held_messages"),
        )
    )


def transaction_consistent_cut(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: str = "2024-12-01",
    topics: str | None = None,
) -> DataFrame:
    """Find and publish the latest offsets at which no source transaction is partially delivered.

    ``topics`` is a comma-separated list and defaults to the CDC topics of the six tables.
    """
    broker = open_dataset(spark, data_dir).broker
    messages = broker.read(topics.split(",") if topics else broker.topics.changes)
    return publish(
        find_consistent_cut(messages, horizon), output_dir, "monitoring/consistent_cut"
    )


def _tag_events(messages: DataFrame, horizon: datetime | str) -> DataFrame:
    events = with_event(messages, "op string, source struct<txId: bigint>")
    return events.select(
        *_PARTITION_KEYS,
        "kafka_offset",
        "kafka_key",
        unhex(sha2("kafka_value", 256)).alias("digest"),
        (col("kafka_timestamp") > timestamp_literal(horizon)).alias("is_late"),
        expr("if(event.op IN ('c', 'u', 'd'), event.source.txId, NULL) AS transaction"),
    )


def _rewind_offsets(spans: DataFrame, end_offsets: EndOffsets) -> EndOffsets:
    """Rewind the end offsets until no transaction straddles the cut.

    Each Spark pass performs one exact rewind step. To avoid thousands of passes on a long chain,
    spans ending near the cut are resolved on the driver, within a radius that grows up to a limit.
    """
    radius = 16
    while True:
        with_offsets = _with_end_offsets(spans, end_offsets)
        excluded_transactions = with_offsets.where("last >= end").select("transaction")
        spans_to_rewind = with_offsets.where("first < end").join(
            excluded_transactions, "transaction", "semi"
        )
        rewound_offsets = _collect_end_offsets(
            spans_to_rewind.groupBy(*_PARTITION_KEYS).agg(F.min("first"))
        )
        if not rewound_offsets:
            return end_offsets
        end_offsets |= rewound_offsets
        radius = min(4 * radius, _MAX_FETCHED_SPANS // (2 * len(end_offsets)))
        end_offsets = _rewind_offsets_locally(
            _with_end_offsets(spans, end_offsets)
            .where(f"abs(last - end) < {radius}")
            .collect(),
            end_offsets,
        )


def _rewind_offsets_locally(spans: list[Row], end_offsets: EndOffsets) -> EndOffsets:
    """Rewind the end offsets to a fixed point on the driver, using only the given spans."""
    by_partition = defaultdict(list)
    by_transaction = defaultdict(list)
    for span in sorted(spans, key=lambda span: span.last):
        by_partition[span.topic, span.kafka_partition].append(span)
        by_transaction[span.transaction].append(span)
    end_offsets, pending_partitions = dict(end_offsets), set(end_offsets)
    while pending_partitions:
        partition = pending_partitions.pop()
        remaining = by_partition[partition]
        while remaining and remaining[-1].last >= end_offsets[partition]:
            for span in by_transaction.pop(remaining.pop().transaction, ()):
                span_partition = span.topic, span.kafka_partition
                end_offsets[span_partition] = min(
                    end_offsets[span_partition], span.first
                )
                pending_partitions.add(span_partition)
    return end_offsets


def _collect_end_offsets(df: DataFrame) -> EndOffsets:
    return {(topic, partition): end for topic, partition, end in df.collect()}


def _with_end_offsets(df: DataFrame, end_offsets: EndOffsets) -> DataFrame:
    rows = [(*partition, end) for partition, end in end_offsets.items()]
    schema = "topic string, kafka_partition int, end bigint"
    return df.join(
        broadcast(create_report_df(df.sparkSession, rows, schema)), _PARTITION_KEYS
    )
