"""Connector and source database metrics derived from the raw Kafka topics."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    expr,
    lag,
    sequence,
    timestamp_micros,
    unhex,
    unix_micros,
    when,
    zeroifnull,
)

from weirlake.functions.text import decode_utf8
from weirlake.functions.times import SECOND_US, floor_div, duration_to_micros
from weirlake.operators.envelope import with_event, with_table_name
from weirlake.sources.dataset import open_dataset
from weirlake.tables import ALL_TABLES, HEARTBEAT_TOPIC, TableSpec

# Enough counters to keep the frequent-items sketch error below 0.1% of the message count.
_MAX_TRACKED_KEYS = 4096


def find_hot_message_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the keys that account for roughly ``min_share`` or more of their topic's messages.

    Builds a mergeable sketch per topic in a single pass, without shuffling individual keys.
    """
    cutoff = 0.75 * min_share
    top_k_expr = (
        f"approx_top_k(hex(kafka_key), {int(1 / cutoff) + 1}, {_MAX_TRACKED_KEYS})"
    )
    return (
        messages.where("kafka_key IS NOT NULL")
        .groupBy("topic")
        .agg(expr(top_k_expr).alias("frequent"), count("*").alias("topic_messages"))
        .selectExpr(
            "topic", "topic_messages", "inline(frequent) AS (key, approx_messages)"
        )
        .where(col("approx_messages") >= cutoff * col("topic_messages"))
        .withColumn("key", unhex("key"))
        .select(
            "topic",
            decode_utf8("key").alias("kafka_key"),
            "approx_messages",
            "topic_messages",
        )
    )


def find_idle_periods(
    messages: DataFrame,
    idle_threshold: timedelta = timedelta(minutes=30),
    heartbeat_topic: str = HEARTBEAT_TOPIC,
) -> DataFrame:
    """Return each topic's idle periods, with the number of connector heartbeats in each.

    Messages are grouped into time buckets of width ``idle_threshold``. An idle period can't fit
    in one bucket, so only each bucket's first and last message matter. Later steps therefore
    scale with the time range rather than the message volume.
    """
    threshold_us = duration_to_micros(idle_threshold)
    arrivals = messages.select("topic", unix_micros("kafka_timestamp").alias("at"))
    arrivals = arrivals.withColumn("slot", floor_div("at", threshold_us))
    gaps = (
        arrivals.groupBy("topic", "slot")
        .agg(F.min("at").alias("until"), F.max("at").alias("last"))
        .withColumn(
            "since", lag("last").over(Window.partitionBy("topic").orderBy("slot"))
        )
        .where(col("until") - col("since") > threshold_us)
    )
    gap_slots = gaps.withColumn(
        "slot", explode(sequence(floor_div("since", threshold_us), "slot"))
    )
    heartbeats = (
        arrivals.where(col("topic") == heartbeat_topic).groupBy("slot", "at").count()
    )
    return (
        heartbeats.join(gap_slots, "slot")
        .where("since < at AND at < until")
        .unionByName(gaps, allowMissingColumns=True)
        .groupBy("topic", "since", "until")
        .agg(zeroifnull(F.sum("count")).alias("heartbeats"))
        .select(
            "topic",
            timestamp_micros("since").alias("silent_from"),
            timestamp_micros("until").alias("silent_until"),
            floor_div(col("until") - col("since"), SECOND_US).alias("silent_seconds"),
            "heartbeats",
        )
    )


def summarise_transactions(
    messages: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Return one row per source transaction with its change count, tables and arrival times."""
    events = with_event(
        with_table_name(messages, specs),
        "op string, source struct<txId: bigint, ts_ms: bigint>",
    )
    changes = (
        events.where("event.op IN ('c', 'u', 'd') AND event.source.txId IS NOT NULL")
        .selectExpr(
            "event.source.txId AS transaction_id",
            "table_name",
            "kafka_key",
            "unhex(sha2(kafka_value, 256)) AS digest",
            "event.source.ts_ms AS commit_ms",
            "kafka_timestamp",
        )
        .groupBy("transaction_id", "table_name", "kafka_key", "digest")
        .agg(
            count("*").alias("deliveries"),
            F.min("commit_ms").alias("commit_ms"),
            F.min("kafka_timestamp").alias("arrival"),
        )
    )
    table_names = sorted(spec.name for spec in specs)
    changed_tables = [
        when(bool_or(col("table_name") == name), name) for name in table_names
    ]
    return changes.groupBy("transaction_id").agg(
        F.sum("deliveries").alias("messages"),
        count("*").alias("changes"),
        array_compact(array(*changed_tables)).alias("table_names"),
        F.min("commit_ms").alias("commit_ms"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("complete_at"),
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the message keys that dominate each topic and skew its partitions and merges."""
    return find_hot_message_keys(open_dataset(spark, data_dir).broker.read())


def topic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long gaps per topic; heartbeats distinguish an idle table from a stopped connector."""
    broker = open_dataset(spark, data_dir).broker
    return find_idle_periods(broker.read(), heartbeat_topic=broker.topics.heartbeat)


def source_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group messages by source transaction and report how long each took to arrive in full."""
    broker = open_dataset(spark, data_dir).broker
    return summarise_transactions(
        broker.read(broker.topics.changes), broker.topics.tables
    )
