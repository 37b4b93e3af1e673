"""Merge repaired dead letters into silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, struct, when

from weirlake.bronze.dead_letters import with_rejection_reason
from weirlake.bronze.ingest import parse_changes
from weirlake.concurrency import run_in_parallel
from weirlake.operators.changes import (
    EVENT_ORDER,
    POSITION_COLUMNS,
    latest_per_key,
    union_all,
)
from weirlake.operators.joins import join_parent
from weirlake.silver.stored import SilverTables, changing_silver
from weirlake.silver.table import FeedPriority, union_ranked_feeds
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import job_folder, materialize
from weirlake.storage.versioned import publish
from weirlake.tables import TableSpec, Topics

_MESSAGE_ID_COLUMNS = ["topic", *POSITION_COLUMNS]
_REPAIRS_SCHEMA = (
    "repair_id bigint, topic string, kafka_partition int, kafka_offset bigint,"
    " repaired_value binary"
)


def with_repairs(
    dead_letters: DataFrame, repairs: DataFrame, topics: Topics
) -> DataFrame:
    """Apply each dead letter's latest repair, if any, and recompute its rejection ``reason``."""
    latest_repairs = latest_per_key(repairs, _MESSAGE_ID_COLUMNS, ["repair_id"])
    value = expr("if(repair_id IS NULL, kafka_value, repaired_value)")
    retry_df = dead_letters.drop("reason").join(
        latest_repairs, _MESSAGE_ID_COLUMNS, "left"
    )
    return with_rejection_reason(
        retry_df.withColumn("kafka_value", value).drop("repaired_value"), topics.tables
    )


def redrive(retry_df: DataFrame, tables: SilverTables, topics: Topics) -> DataFrame:
    """Merge the valid messages from ``with_repairs`` and return every message's ``outcome``.

    A repair keeps the original message's event order, so it never overwrites a newer change.
    """

    def merge_repairs(spec: TableSpec) -> DataFrame:
        table = tables[spec]
        events = _parse_accepted_events(retry_df, topics.bind(spec))
        table.merge(events.withColumn("feed", lit(FeedPriority.REPAIR)))
        key = table.key_rule(spec).alias("record_key")
        event = struct(*EVENT_ORDER).alias("event")
        keyed_events = events.select(*_MESSAGE_ID_COLUMNS, key, event)
        current_state = table.outcomes(keyed_events.select("record_key").distinct())
        return join_parent(
            keyed_events, current_state, "record_key", spread_by="kafka_offset"
        )

    outcome = (
        when(isnull("repair_id"), "unrepaired")
        .when(isnotnull("reason"), "rejected")
        .when(col("event") == col("deciding_event"), "applied")
        .otherwise("superseded")
    )
    accepted_df = union_all(
        run_in_parallel(retry_df.sparkSession, merge_repairs, tables).values()
    )
    return retry_df.join(accepted_df, _MESSAGE_ID_COLUMNS, "left").select(
        *_MESSAGE_ID_COLUMNS,
        "repair_id",
        outcome.alias("outcome"),
        "reason",
        "record_key",
        "row_json",
    )


def dead_letter_redrive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    repairs: str | None = None,
) -> DataFrame:
    """Merge repaired dead letters into silver, then store and report those that remain invalid.

    ``repairs`` is a Parquet path that defaults to ``dead_letter_repairs.parquet`` in the dataset.
    """
    dataset = open_dataset(spark, data_dir)
    folder = job_folder(spark, output_dir, "redrive")
    topics = dataset.broker.topics
    messages = materialize(
        with_rejection_reason(dataset.broker.read(topics.changes), topics.tables)
    )
    repairs_df = spark.read.schema(_REPAIRS_SCHEMA).parquet(
        repairs or f"{data_dir}/dead_letter_repairs.parquet"
    )
    retry_df = materialize(
        with_repairs(messages.where("reason IS NOT NULL"), repairs_df, topics)
    )

    def read_change_log(spec: TableSpec) -> DataFrame:
        return union_ranked_feeds(
            dataset.bronze(spec), _parse_accepted_events(messages, topics.bind(spec))
        )

    with changing_silver(spark, dataset, folder, read_change_log) as tables:
        outcomes = redrive(retry_df, tables, topics)
    publish(retry_df.where("reason IS NOT NULL"), folder, "remaining_dead_letters")
    return outcomes


def _parse_accepted_events(messages: DataFrame, spec: TableSpec) -> DataFrame:
    accepted_df = messages.where(isnull("reason") & (col("topic") == spec.topic))
    return parse_changes(accepted_df, spec).drop("raw_value")
