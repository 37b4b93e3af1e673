"""Approximate distinct buyer counts over any date range, using stored daily sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from weirlake.functions.sketches import distinct_sketch
from weirlake.functions.times import micros_to_date
from weirlake.gold.customers import filter_attributed_orders
from weirlake.sources.dataset import open_dataset
from weirlake.storage.versioned import publish
from weirlake.tables import ORDERS


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a mergeable ``buyers`` sketch for each ``sales_date``."""
    return (
        filter_attributed_orders(orders)
        .groupBy(micros_to_date("order_date").alias("sales_date"))
        .agg(
            count("*").alias("order_count"),
            distinct_sketch("customer_id").alias("buyers"),
        )
    )


def rolling_distinct_buyers(
    sketches: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyers over trailing ``windows`` (in days) for each date with orders."""
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("buyers")))
        ).alias(f"buyers_{days}d")
        for days in windows
    ]
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(windows) - 1))))
        .groupBy(date_add("sales_date", "age").alias("sales_date"))
        .agg(expr("max(order_count) FILTER (WHERE age = 0) AS order_count"), *estimates)
        .where("order_count IS NOT NULL")
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily, trailing-week and trailing-month distinct buyers from stored sketches."""
    sketches = daily_buyer_sketches(open_dataset(spark, data_dir).silver(ORDERS))
    return rolling_distinct_buyers(
        publish(sketches, output_dir, "gold/daily_buyer_sketches")
    )
