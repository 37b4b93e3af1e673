"""Preview the effect of a bronze change log on silver without modifying any table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    size,
    struct,
    when,
)

from weirlake.functions.rows import differing_fields
from weirlake.operators.changes import (
    EVENT_ORDER,
    POSITION_COLUMNS,
    RECORD_KEY_COLUMNS,
    Tables,
    is_delete,
    key_from_either_image,
    compute_row_changes,
    union_tables,
    get_valid_events,
)
from weirlake.operators.joins import repartition_for_grouping
from weirlake.operators.sizing import MAX_BROADCAST_KEYS
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import materialize
from weirlake.tables import INVENTORY, ORDERS, TableSpec


def get_latest_events(
    change_log: DataFrame, spec: TableSpec, fields: list[str]
) -> DataFrame:
    """Return each key's latest event (any operation), after-image ``fields`` and event count."""
    events = change_log.select(
        key_from_either_image(spec).alias(spec.key),
        *EVENT_ORDER,
        "operation",
        *[f"after.{name}" for name in fields],
    )
    latest_event = F.max(struct(*EVENT_ORDER, "operation", *fields))
    return (
        repartition_for_grouping(events.where(isnotnull(spec.key)), spec.key)
        .distinct()
        .groupBy(spec.key)
        .agg(latest_event.alias("last"), count("*").alias("event_count"))
        .select(spec.key, "last.*", "event_count")
        .select(
            spec.key,
            "operation",
            "event_timestamp",
            *POSITION_COLUMNS,
            *fields,
            "event_count",
        )
    )


def find_final_deletes(change_logs: Tables) -> DataFrame:
    """Return the records whose latest valid event is a delete, with their upsert counts."""
    events = union_tables(
        change_logs,
        lambda change_log, spec: get_valid_events(change_log, spec).select(
            "record_key", *EVENT_ORDER, is_delete().alias("deleted")
        ),
    )
    delete_keys = materialize(
        events.where("deleted").select(*RECORD_KEY_COLUMNS).distinct()
    )
    if delete_keys.count() <= MAX_BROADCAST_KEYS:
        events = events.join(broadcast(delete_keys), list(RECORD_KEY_COLUMNS), "semi")
    return (
        repartition_for_grouping(events, *RECORD_KEY_COLUMNS)
        .distinct()
        .groupBy(*RECORD_KEY_COLUMNS)
        .agg(
            F.max(struct(*EVENT_ORDER, "deleted")).alias("last"),
            count_if(~col("deleted")).alias("earlier_upserts"),
        )
        .select(*RECORD_KEY_COLUMNS, "last.*", "earlier_upserts")
        .where("deleted")
        .select(
            "table_name",
            "record_key",
            "event_timestamp",
            *POSITION_COLUMNS,
            "earlier_upserts",
        )
    )


def plan_merge_actions(
    target_df: DataFrame, change_log: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the planned merge ``action`` and the ``old`` and ``new`` row for each changed key."""
    has_old_row = isnotnull("old")
    has_new_row = isnotnull("new")
    changed = when(
        has_old_row & has_new_row, differing_fields("old", "new", spec.columns)
    )
    action = (
        when(~has_new_row, when(has_old_row, "delete").otherwise("noop"))
        .when(~has_old_row, "insert")
        .when(size("changed_columns") == 0, "unchanged")
        .otherwise("update")
    )
    return (
        compute_row_changes(target_df, change_log, spec)
        .withColumn("changed_columns", changed.otherwise(array()))
        .select(spec.key, action.alias("action"), "changed_columns", "old", "new")
    )


def latest_event_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the inventory change log to the latest event per key, including deletes."""
    change_log = open_dataset(spark, data_dir).bronze(INVENTORY)
    return get_latest_events(change_log, INVENTORY, ["product_id", "quantity"])


def deleted_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys in all tables whose latest event is a delete, for downstream deletion."""
    return find_final_deletes(open_dataset(spark, data_dir).bronze_logs())


def merge_actions_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the pending order changes would affect each silver row."""
    dataset = open_dataset(spark, data_dir)
    return plan_merge_actions(
        dataset.before_log(ORDERS), dataset.bronze(ORDERS), ORDERS
    ).selectExpr(
        "order_id",
        "action",
        "changed_columns",
        "old.status AS old_status",
        "new.status AS new_status",
    )
