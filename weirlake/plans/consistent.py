"""Transactionally consistent gold order summary.

An order, its line items and its payment are written in one transaction but published to different
topics. Summarizing all available events can therefore show an order without its line items. This
module instead reads each partition only up to the offsets of a consistent cut.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, struct, when

from weirlake.bronze.ingest import parse_changes
from weirlake.concurrency import run_in_parallel
from weirlake.functions.times import timestamp_literal
from weirlake.gold.order_summary import SUMMARY_INPUTS, order_summary
from weirlake.monitoring.cuts import find_consistent_cut
from weirlake.operators.changes import (
    EVENT_ORDER,
    Tables,
    is_delete,
    latest_per_key,
    get_valid_events,
)
from weirlake.silver.table import union_ranked_feeds
from weirlake.sources.dataset import Dataset, open_dataset
from weirlake.storage.scratch import materialize
from weirlake.storage.versioned import publish
from weirlake.tables import TableSpec

_PARTITION_COLUMNS = ["topic", "kafka_partition"]


def build_consistent_snapshot(dataset: Dataset, horizon: datetime | str) -> Tables:
    """Return the summary's input tables as of the consistent cut at ``horizon``.

    Bronze does not store transaction ids, so the horizon must be within the broker's retention
    period. For older events, everything up to the horizon is included.
    """
    topics = dataset.broker.topics
    cutoffs = materialize(
        _get_partition_cutoffs(dataset.broker.read(topics.changes), horizon)
    )

    def build_table_snapshot(spec: TableSpec) -> DataFrame:
        bronze_cols = spec.bronze_schema.names
        columns = SUMMARY_INPUTS[spec]
        broker_events = parse_changes(
            dataset.broker.read([topics.bind(spec).topic]), spec
        )
        log = _filter_before_cutoff(
            union_ranked_feeds(
                dataset.bronze(spec), broker_events.select(*bronze_cols)
            ),
            cutoffs,
            horizon,
        )
        row = when(~is_delete(), struct(*[f"after.{name}" for name in columns])).alias(
            "row"
        )
        events = get_valid_events(log, spec).select(
            "record_key", *EVENT_ORDER, "feed", row
        )
        latest = latest_per_key(events, order=[*EVENT_ORDER, "feed"])
        changes = materialize(latest.select(col("record_key").alias(spec.key), "row"))
        unchanged = (
            dataset.before_log(spec).join(changes, spec.key, "anti").select(*columns)
        )
        return unchanged.unionByName(changes.where("row IS NOT NULL").select("row.*"))

    return run_in_parallel(cutoffs.sparkSession, build_table_snapshot, SUMMARY_INPUTS)


def gold_at_consistent_cut(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: str = "2024-12-01",
) -> DataFrame:
    """Build the order summary from complete source transactions, so no order lacks line items."""
    summary = order_summary(
        build_consistent_snapshot(open_dataset(spark, data_dir), horizon)
    )
    return publish(summary, output_dir, "gold/consistent_order_summary")


def _get_partition_cutoffs(messages: DataFrame, horizon: datetime | str) -> DataFrame:
    """Return the minimum offset and timestamp of the messages past the cut, per partition."""
    # Like the result, the cut has at most one row per broker partition.
    cut_offsets = broadcast(find_consistent_cut(messages, horizon))
    return (
        messages.join(cut_offsets, _PARTITION_COLUMNS)
        .where("cut_offset IS NULL OR kafka_offset > cut_offset")
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.min("kafka_offset").alias("held_offset"),
            F.min("kafka_timestamp").alias("held_at"),
        )
    )


def _filter_before_cutoff(
    events: DataFrame, cutoffs: DataFrame, horizon: datetime | str
) -> DataFrame:
    """Drop events past the cut, ingested or not. Timestamps disambiguate an older log's offsets."""
    is_past_cutoff = expr("kafka_offset >= held_offset AND kafka_timestamp >= held_at")
    is_excluded = is_past_cutoff | (col("kafka_timestamp") > timestamp_literal(horizon))
    with_cutoffs = events.join(broadcast(cutoffs), _PARTITION_COLUMNS, "left")
    return with_cutoffs.where(~coalesce(is_excluded, lit(False))).select(
        *events.columns
    )
