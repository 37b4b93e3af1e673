"""Audits that detect missing and corrupt events in bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from weirlake.functions.rows import differing_fields
from weirlake.operators.changes import (
    EVENT_ORDER,
    POSITION_COLUMNS,
    RECORD_KEY_COLUMNS,
    UPSERT_OPS,
    Tables,
    apply_changes,
    earliest_per_key,
    is_delete,
    union_tables,
    get_timestamped_events,
    get_valid_events,
)
from weirlake.operators.envelope import with_parsed_json
from weirlake.operators.ordered import OrderedGroups, previous_non_null
from weirlake.operators.sizing import reusable
from weirlake.sources.dataset import open_dataset
from weirlake.tables import CUSTOMERS, ORDERS, TableSpec


def count_operation_transitions(logs: Tables) -> DataFrame:
    """Count transitions between consecutive operations on a key and flag suspicious ones."""
    events = union_tables(
        logs,
        lambda log, spec: get_valid_events(log, spec).select(
            "record_key", *EVENT_ORDER, "operation"
        ),
    )
    duplicate_create = (col("operation") == "c") & col("previous_operation").isin(
        *UPSERT_OPS
    )
    change_after_delete = col("operation").isin("u", "d") & is_delete(
        "previous_operation"
    )
    return (
        OrderedGroups.of(events, RECORD_KEY_COLUMNS, EVENT_ORDER, distinct=True)
        .scan(previous_operation=previous_non_null("operation"))
        .rows.fillna({"previous_operation": "none"})
        .groupBy("table_name", "previous_operation", "operation")
        .agg(
            count("*").alias("events"),
            count_distinct("record_key").alias("records"),
            F.min("record_key").alias("example_key"),
        )
        .withColumn("suspicious", duplicate_create | change_after_delete)
    )


def key_conflicts(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return events with missing or conflicting ids in the message key and before/after images."""
    events = log.selectExpr(
        *POSITION_COLUMNS,
        "operation",
        "kafka_key",
        f"before.{spec.key} AS before_id",
        f"after.{spec.key} AS after_id",
    )
    image_id = coalesce("after_id", "before_id")
    image_problem = (
        when(isnull(image_id), "no_image_id")
        .when(col("before_id") != col("after_id"), "image_ids_differ")
        .when(expr("if(operation = 'd', before_id, after_id) IS NULL"), "wrong_side")
    )
    key_problem = when(isnull("message_id"), "no_message_id").when(
        col("message_id") != image_id, "message_id_differs"
    )
    # Nearly every key matches this string exactly, so it can skip JSON parsing.
    expected_key = concat(lit(f'{{"{spec.key}":'), image_id.cast("string"), lit("}"))
    candidates = events.where(
        isnotnull(image_problem) | ~expected_key.eqNullSafe(col("kafka_key"))
    )
    return (
        with_parsed_json(
            candidates, "key", col("kafka_key"), StructType().add(spec.key, "long")
        )
        .withColumn("message_id", col(f"key.{spec.key}"))
        .select(*POSITION_COLUMNS, "operation", "message_id", "before_id", "after_id")
        .withColumn("problem", coalesce(image_problem, key_problem))
        .where("problem IS NOT NULL")
    )


def find_before_image_mismatches(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return updates whose before image differs from the preceding event's after image."""
    dedup_cols = ["record_key", "event_timestamp", "operation", "before", "after"]
    events = get_timestamped_events(log, spec).select(*dedup_cols, *POSITION_COLUMNS)
    deduplicated = reusable(earliest_per_key(events, dedup_cols))
    return (
        OrderedGroups.of(deduplicated, ["record_key"], EVENT_ORDER)
        .scan(earlier=previous_non_null(struct("operation", "after", "kafka_offset")))
        .rows.where(
            "operation = 'u' AND earlier.operation <> 'd' AND before <> earlier.after"
        )
        .select(
            *POSITION_COLUMNS,
            col("record_key").alias(spec.key),
            col("earlier.kafka_offset").alias("previous_offset"),
            differing_fields("before", "earlier.after", spec.columns).alias(
                "differing_columns"
            ),
        )
    )


def find_snapshot_differences(
    state: DataFrame, log: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return differences between the log's first snapshot and the table state at its start.

    Snapshot reads never remove rows, so this comparison is the only way to detect a missed delete.
    """
    reads = get_valid_events(log, spec).where("operation = 'r'")
    snapshot_start = lit(reads.select(F.min("event_timestamp")).first()[0])
    snapshot = earliest_per_key(reads).selectExpr(
        f"record_key AS {spec.key}", "after AS seen"
    )
    changes = log.where(
        (col("operation") != "r") & (col("event_timestamp") < snapshot_start)
    )
    merged_state = apply_changes(state, changes, spec).select(
        spec.key, struct("*").alias("kept")
    )
    finding = (
        when(isnull("seen"), "not_in_snapshot")
        .when(isnull("kept"), "not_in_state")
        .otherwise("differs")
    )
    differing_cols = when(
        finding == "differs", differing_fields("kept", "seen", spec.columns)
    )
    return (
        merged_state.join(snapshot, spec.key, "full")
        .where(isnotnull(snapshot_start) & ~equal_null("kept", "seen"))
        .select(
            spec.key,
            finding.alias("finding"),
            differing_cols.otherwise(array()).alias("differing_columns"),
        )
    )


def dq_operation_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the create/update/delete lifecycle by counting operation transitions."""
    return count_operation_transitions(open_dataset(spark, data_dir).bronze_logs())


def record_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose record key is missing or depends on the rule used to derive it."""
    return union_tables(
        open_dataset(spark, data_dir).bronze_logs(), key_conflicts
    ).distinct()


def before_image_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing or corrupt order changes from before image mismatches."""
    return find_before_image_mismatches(
        open_dataset(spark, data_dir).bronze(ORDERS), ORDERS
    )


def snapshot_reconcile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the customers table against a full snapshot to find missed changes."""
    dataset = open_dataset(spark, data_dir)
    return find_snapshot_differences(
        dataset.before_log(CUSTOMERS), dataset.bronze(CUSTOMERS), CUSTOMERS
    )
