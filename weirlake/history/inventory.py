"""Inventory history: daily closing stock and stockout periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    nvl2,
    when,
)

from weirlake.functions.times import millis_to_timestamp
from weirlake.operators.balances import daily_balances
from weirlake.operators.changes import EVENT_ORDER, is_delete, get_timestamped_events
from weirlake.operators.ordered import OrderedGroups, previous_non_null, sum_before
from weirlake.sources.dataset import open_dataset
from weirlake.storage.versioned import publish
from weirlake.tables import INVENTORY


def daily_closing_stock(change_log: DataFrame) -> DataFrame:
    """Return each product's closing row count and quantity for every day it had inventory rows."""
    balances = daily_balances(
        None,
        change_log,
        INVENTORY,
        group=col("after.product_id"),
        amount=col("after.quantity"),
    )
    return balances.where("group IS NOT NULL").selectExpr(
        "group AS product_id",
        "day AS stock_date",
        "records AS inventory_rows",
        "amount AS closing_quantity",
    )


def stockout_periods(change_log: DataFrame) -> DataFrame:
    """Return one row per run of consecutive out-of-stock events for each inventory record."""
    events = (
        get_timestamped_events(change_log, INVENTORY)
        .where(is_delete() | isnotnull("after.quantity"))
        .select(
            col("record_key").alias("inventory_id"),
            *EVENT_ORDER,
            when(~is_delete(), col("after.quantity")).alias("quantity"),
        )
        .withColumn("out", expr("(quantity <= 0) IS TRUE"))
    )
    start_flag = expr("CAST(out AND was_out IS NOT TRUE AS int)")
    # Keep only the out-of-stock events and the event that ends each period.
    period_events = (
        OrderedGroups.of(events, ["inventory_id"], EVENT_ORDER, distinct=True)
        .scan(was_out=previous_non_null("out"))
        .where("out OR was_out")
        .scan(earlier_starts=sum_before(start_flag))
        .rows.withColumn(
            "period_number", (col("earlier_starts") + start_flag).cast("int")
        )
    )
    is_period_end = ~col("out")
    ended_by = when(is_period_end, nvl2("quantity", lit("restock"), lit("delete")))
    return period_events.groupBy("inventory_id", "period_number").agg(
        millis_to_timestamp(F.min("event_timestamp")).alias("started_at"),
        millis_to_timestamp(F.max(when(is_period_end, col("event_timestamp")))).alias(
            "ended_at"
        ),
        coalesce(F.max(ended_by), lit("open")).alias("ended_by"),
        count_if("out").alias("events"),
        F.min("quantity").alias("lowest_quantity"),
    )


def inventory_daily_closing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a daily closing-stock snapshot per product, forward-filling days without changes."""
    closing_stock = daily_closing_stock(open_dataset(spark, data_dir).bronze(INVENTORY))
    return publish(closing_stock, output_dir, "history/closing_stock", ["stock_date"])


def inventory_stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every period in which an inventory record was out of stock, and how it ended."""
    return stockout_periods(open_dataset(spark, data_dir).bronze(INVENTORY))
