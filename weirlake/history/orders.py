"""Order history: point-in-time snapshots, status transitions and fulfilment times."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnotnull, when

from weirlake.functions.money import decode_money, money_or_zero
from weirlake.functions.rows import decoded_columns
from weirlake.functions.text import label
from weirlake.functions.times import epoch_micros, millis_to_timestamp
from weirlake.operators.balances import daily_balances
from weirlake.operators.changes import (
    EVENT_ORDER,
    apply_changes,
    is_delete,
    get_timestamped_events,
)
from weirlake.operators.ordered import OrderedGroups, previous_non_null
from weirlake.operators.ranks import exact_median
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import materialize
from weirlake.tables import ORDERS, TableSpec

MILESTONES = ("paid", "shipped", "delivered", "cancelled")


def table_as_of(
    snapshot: DataFrame, change_log: DataFrame, spec: TableSpec, instant: datetime | str
) -> DataFrame:
    """Reconstruct the table as of ``instant`` in event time, including late-arriving events."""
    events_as_of = change_log.where(
        col("event_timestamp") <= epoch_micros(instant) // 1000
    )
    return apply_changes(snapshot, events_as_of, spec, keep=["event_timestamp"])


def status_transitions(change_log: DataFrame) -> DataFrame:
    """Count transitions per status pair, with the median and maximum time in the prior status."""
    events = (
        get_timestamped_events(change_log, ORDERS)
        .where(~is_delete() & isnotnull("after.status"))
        .select("record_key", *EVENT_ORDER, label("after.status").alias("to_status"))
    )
    status_changes = (
        OrderedGroups.of(events, ["record_key"], EVENT_ORDER, distinct=True)
        .scan(from_status=previous_non_null("to_status"))
        .where("NOT to_status <=> from_status")
        .scan(since=previous_non_null("event_timestamp"))
    )
    group_cols = ["from_status", "to_status"]
    transitions = materialize(
        status_changes.rows.where("from_status IS NOT NULL").selectExpr(
            *group_cols, "record_key", "event_timestamp - since AS duration"
        )
    )
    counts = transitions.groupBy(*group_cols).agg(
        count("*").alias("transitions"),
        count_distinct("record_key").alias("order_count"),
        F.max("duration").alias("max_ms"),
    )
    return counts.join(
        exact_median(transitions, group_cols, "duration"), group_cols
    ).selectExpr(
        *group_cols, "transitions", "order_count", "median AS median_ms", "max_ms"
    )


def fulfilment_times(change_log: DataFrame) -> DataFrame:
    """Return when each new order first reached each milestone, in one aggregation with no sort."""
    events = get_timestamped_events(change_log, ORDERS).where("operation IN ('c', 'u')")
    milestone_conditions = {"placed": col("operation") == "c"}
    milestone_conditions |= {name: col("status") == name for name in MILESTONES}
    earliest_timestamps = [
        F.min(when(condition, col("event_timestamp"))).alias(name)
        for name, condition in milestone_conditions.items()
    ]
    return (
        events.withColumn("status", label("after.status"))
        .groupBy(col("record_key").alias("order_id"))
        .agg(*earliest_timestamps)
        .where("placed IS NOT NULL")
        .select(
            "order_id",
            *[
                millis_to_timestamp(name).alias(f"{name}_at")
                for name in milestone_conditions
            ],
            expr("shipped - placed AS ms_to_ship"),
            expr("delivered - shipped AS ms_in_transit"),
        )
    )


def status_daily_counts(snapshot: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return end-of-day order counts and totals per status for every day the change log spans."""
    status = label("after.status")
    total_amount = decode_money("after.total_amount")
    return daily_balances(snapshot, change_log, ORDERS, status, total_amount).select(
        col("day").alias("state_date"),
        col("group").alias("status"),
        col("records").alias("order_count"),
        money_or_zero("amount").alias("total_amount"),
    )


def orders_as_of_time(
    spark: SparkSession, data_dir: str, instant: str = "2024-11-01"
) -> DataFrame:
    """Reconstruct a point-in-time snapshot of the orders table, for audits and restores."""
    dataset = open_dataset(spark, data_dir)
    orders = table_as_of(
        dataset.before_log(ORDERS), dataset.bronze(ORDERS), ORDERS, instant
    )
    return orders.select(*decoded_columns(ORDERS), "event_timestamp")


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order status transition counts and the time spent in the prior status."""
    return status_transitions(open_dataset(spark, data_dir).bronze(ORDERS))


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per new order with the time it reached each fulfilment milestone."""
    return fulfilment_times(open_dataset(spark, data_dir).bronze(ORDERS))


def order_status_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order count and total amount per status at the end of each day."""
    dataset = open_dataset(spark, data_dir)
    return status_daily_counts(dataset.before_log(ORDERS), dataset.bronze(ORDERS))
