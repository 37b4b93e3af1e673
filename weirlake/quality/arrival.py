"""Audits of event arrival order, which the broker guarantees only within a partition."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, when

from weirlake.functions.times import SECOND_US, floor_div, millis_to_timestamp
from weirlake.operators.changes import (
    POSITION_COLUMNS,
    RECORD_KEY_COLUMNS,
    Tables,
    is_delete,
    union_tables,
    get_timestamped_events,
    get_valid_events,
)
from weirlake.operators.joins import join_parent
from weirlake.operators.ordered import OrderedGroups, max_before
from weirlake.sources.dataset import open_dataset
from weirlake.tables import TableSpec


def find_stale_events(logs: Tables) -> DataFrame:
    """Return events that arrived in their partition after a newer event for the same key."""
    columns = [*POSITION_COLUMNS, "record_key", "operation", "event_timestamp"]
    events = union_tables(
        logs, lambda log, spec: get_timestamped_events(log, spec).select(*columns)
    )
    ordered_events = OrderedGroups.of(
        events,
        [*RECORD_KEY_COLUMNS, "kafka_partition"],
        ["kafka_offset"],
        distinct=True,
    ).scan(
        newest=max_before("event_timestamp"),
        newest_delete=max_before(when(is_delete(), col("event_timestamp"))),
    )
    return ordered_events.rows.where("newest > event_timestamp").selectExpr(
        *events.columns,
        "newest - event_timestamp AS behind_ms",
        "(newest_delete > event_timestamp) IS TRUE AS after_delete",
    )


def partition_spans(logs: Tables) -> DataFrame:
    """Return each key's event-time range per partition, with its number of ``partitions``.

    A single partition move is harmless. When ranges overlap, offsets can no longer break ties
    between events with the same timestamp. Each key's window has one row per Kafka partition.
    """
    columns = ["record_key", "kafka_partition", "event_timestamp"]
    spans = (
        union_tables(
            logs, lambda log, spec: get_timestamped_events(log, spec).select(*columns)
        )
        .groupBy("table_name", "record_key", "kafka_partition")
        .agg(
            millis_to_timestamp(F.min("event_timestamp")).alias("first_event_at"),
            millis_to_timestamp(F.max("event_timestamp")).alias("last_event_at"),
        )
    )
    window = Window.partitionBy(*RECORD_KEY_COLUMNS).orderBy(
        "first_event_at", "kafka_partition"
    )
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    overlaps = F.max("last_event_at").over(preceding_frame) >= col("first_event_at")
    return spans.withColumns(
        {
            "partitions": count("*").over(full_frame),
            "overlaps_earlier": overlaps.eqNullSafe(True),
        }
    )


def partition_moves(logs: Tables) -> DataFrame:
    """Count keys per table and partition, and how many also appear in another partition."""
    moved_key = when(col("partitions") > 1, col("record_key"))
    return (
        partition_spans(logs)
        .groupBy("table_name", "kafka_partition")
        .agg(
            count("*").alias("records"),
            count(moved_key).alias("moved_records"),
            count_if("overlaps_earlier").alias("overlapping_records"),
            F.min(moved_key).alias("example_key"),
        )
    )


def find_late_parents(silver: Tables, logs: Tables) -> DataFrame:
    """Return foreign key references ingested before their parent record, with the wait time.

    ``silver`` holds the records that predate the logs. References whose parent never arrived are
    orphans and are left to the foreign key check.
    """
    child_logs = {spec: log for spec, log in logs.items() if spec.references}
    parent_names = {field.parent for spec in child_logs for field in spec.references}

    def filter_parents(tables: Tables) -> Tables:
        return {spec: df for spec, df in tables.items() if spec.name in parent_names}

    existing_keys = union_tables(
        filter_parents(silver), lambda df, s: df.select(s.key).toDF("record_key")
    )
    parent_arrivals = (
        union_tables(
            filter_parents(logs),
            lambda log, spec: _get_upserts(log, spec).drop("after"),
        )
        .groupBy(*RECORD_KEY_COLUMNS)
        .agg(F.min("processed_at"))
        .join(existing_keys, list(RECORD_KEY_COLUMNS), "anti")
        .toDF("parent_id", "parent_table", "parent_landed_at")
    )
    refs = union_tables(child_logs, _get_parent_references)
    join_keys = ["parent_id", "parent_table"]
    first_refs = refs.groupBy("child_id", "table_name", "column_name", *join_keys).agg(
        F.min("processed_at").alias("child_landed_at")
    )
    wait_us = unix_micros("parent_landed_at") - unix_micros("child_landed_at")
    return (
        join_parent(
            first_refs,
            parent_arrivals,
            join_keys,
            "inner",
            spread_by="child_id",
            hot=refs,
        )
        .where("child_landed_at < parent_landed_at")
        .select(
            col("table_name").alias("child_table"),
            "child_id",
            "column_name",
            "parent_id",
            "child_landed_at",
            "parent_landed_at",
            floor_div(wait_us, SECOND_US).alias("wait_seconds"),
        )
    )


def stale_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order events, which would corrupt a last-batch-wins merge."""
    return find_stale_events(open_dataset(spark, data_dir).bronze_logs())


def key_partition_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keys whose events span multiple partitions and so have no ordering guarantee."""
    return partition_moves(open_dataset(spark, data_dir).bronze_logs())


def late_parent_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows ingested before their parent, to determine how far gold should lag bronze."""
    dataset = open_dataset(spark, data_dir)
    return find_late_parents(dataset.tables_before_log(), dataset.bronze_logs())


def _get_upserts(log: DataFrame, spec: TableSpec) -> DataFrame:
    events = get_valid_events(log, spec).where(~is_delete())
    return events.select("record_key", "processed_at", "after")


def _get_parent_references(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per upsert and non-null foreign key."""
    stack_args = ", ".join(
        f"'{f.name}', '{f.parent}', after.{f.name}" for f in spec.references
    )
    refs = _get_upserts(log, spec).selectExpr(
        "record_key AS child_id",
        f"stack({len(spec.references)}, {stack_args}) AS (column_name, parent_table, parent_id)",
        "processed_at",
    )
    return refs.where("parent_id IS NOT NULL")
