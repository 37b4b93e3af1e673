"""Gold-layer reports on current stock on hand."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    unix_micros,
    zeroifnull,
)

from weirlake.functions.money import decode_money
from weirlake.functions.times import DAY_US
from weirlake.gold.products import non_cancelled_order_lines
from weirlake.operators.changes import apply_changes
from weirlake.sources.dataset import open_dataset
from weirlake.storage.versioned import publish
from weirlake.tables import INVENTORY, ORDER_ITEMS, ORDERS, PRODUCTS


def inventory_position(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Value each product's stock on hand at list price and reconcile it with catalogue stock."""
    catalog = products.select(
        "product_id",
        lit(True).alias("in_catalog"),
        col("stock").alias("catalog_stock"),
        decode_money("price").alias("price"),
    )
    return (
        catalog.join(_aggregate_stock_on_hand(inventory), "product_id", "full")
        .fillna({"in_catalog": False, "inventory_rows": 0, "on_hand": 0})
        .selectExpr(
            "product_id",
            "in_catalog",
            "inventory_rows",
            "on_hand",
            "catalog_stock",
            "on_hand - catalog_stock AS stock_difference",
            "price",
            "CAST(on_hand * price AS decimal(38,2)) AS stock_value",
        )
    )


def stock_cover(
    inventory: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    as_of_us: Column,
    sales_days: int,
    lead_days: int,
) -> DataFrame:
    """Compute days of cover and reorder quantity for each product with recent sales.

    The sales rate is measured over the ``sales_days`` ending at ``as_of_us`` (epoch microseconds).
    The reorder quantity raises stock to the expected demand over a lead time of ``lead_days``.
    """
    recent_orders = orders.where(
        col("order_date").between(as_of_us - sales_days * DAY_US + 1, as_of_us)
    )
    lead_time_demand = expr(
        f"(units_sold * {lead_days} + {sales_days - 1}) DIV {sales_days}"
    )
    return (
        non_cancelled_order_lines(items, recent_orders)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
        .where("units_sold > 0")
        .join(_aggregate_stock_on_hand(inventory), "product_id", "left")
        .select("product_id", "units_sold", zeroifnull("on_hand").alias("on_hand"))
        .withColumn(
            "days_of_cover", expr(f"greatest(on_hand, 0) * {sales_days} / units_sold")
        )
        .withColumn(
            "reorder_units", greatest(lead_time_demand - col("on_hand"), lit(0))
        )
    )


def gold_inventory_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Value current stock per product and compare it with the stock level in the catalogue."""
    dataset = open_dataset(spark, data_dir)
    products = apply_changes(
        dataset.before_log(PRODUCTS), dataset.bronze(PRODUCTS), PRODUCTS
    )
    inventory = apply_changes(None, dataset.bronze(INVENTORY), INVENTORY)
    return publish(
        inventory_position(products, inventory), output_dir, "gold/inventory_position"
    )


def gold_stock_cover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sales_days: int = 28,
    lead_days: int = 14,
) -> DataFrame:
    """Report days of cover and reorder quantity per product, based on its recent sales rate."""
    dataset = open_dataset(spark, data_dir)
    inventory = apply_changes(None, dataset.bronze(INVENTORY), INVENTORY)
    items = apply_changes(
        dataset.before_log(ORDER_ITEMS), dataset.bronze(ORDER_ITEMS), ORDER_ITEMS
    )
    orders = apply_changes(dataset.before_log(ORDERS), dataset.bronze(ORDERS), ORDERS)
    # Use the Kafka broker timestamp because order dates are subject to clock skew.
    (as_of_us,) = (
        dataset.bronze(ORDERS).select(unix_micros(F.max("kafka_timestamp"))).first()
    )
    cover = stock_cover(inventory, items, orders, lit(as_of_us), sales_days, lead_days)
    return publish(cover, output_dir, "gold/stock_cover")


def _aggregate_stock_on_hand(inventory: DataFrame) -> DataFrame:
    return (
        inventory.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(count("*").alias("inventory_rows"), F.sum("quantity").alias("on_hand"))
    )
