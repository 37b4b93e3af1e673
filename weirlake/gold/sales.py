"""Gold-layer sales facts and rollups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    isnotnull,
    trunc,
    unix_date,
    unix_micros,
    zeroifnull,
)

from weirlake.functions.money import decode_money, money_or_zero, sum_money
from weirlake.functions.rows import decoded_columns
from weirlake.functions.text import is_cancelled, label
from weirlake.functions.times import micros_to_date, micros_to_month
from weirlake.operators.joins import join_parent
from weirlake.sources.dataset import open_dataset
from weirlake.storage.versioned import publish
from weirlake.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS


def order_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich decoded order lines with order, customer and product data and their order share."""
    lines = items.select(decoded_columns(ORDER_ITEMS))
    countries = customers.selectExpr("customer_id", "country AS customer_country")
    # The right join keeps totals for missing orders, so orphaned lines still get a share_of_order.
    per_order = join_parent(
        orders, countries, "customer_id", spread_by="order_id"
    ).join(
        lines.groupBy("order_id").agg(
            F.sum("subtotal").cast("double").alias("order_sum")
        ),
        "order_id",
        "right",
    )
    catalog = products.select("product_id", "product_name", "category")
    for parent_df, join_key in ((per_order, "order_id"), (catalog, "product_id")):
        lines = join_parent(
            lines, parent_df, join_key, spread_by="order_item_id", hot=items
        )
    return lines.selectExpr(
        "order_item_id",
        "order_id",
        "customer_id",
        "timestamp_micros(order_date) AS order_date",
        "status AS order_status",
        "customer_country",
        "product_id",
        "product_name",
        "category",
        "quantity",
        "unit_price",
        "subtotal",
        "try_divide(CAST(subtotal AS double), order_sum) AS share_of_order",
    )


def dated_sales(orders: DataFrame) -> DataFrame:
    """Return non-cancelled orders with a date, adding ``sales_date`` and a decoded ``amount``."""
    return orders.where(isnotnull("order_date") & ~is_cancelled()).withColumns(
        {
            "sales_date": micros_to_date("order_date"),
            "amount": decode_money("total_amount"),
        }
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue by day.

    Rows are pre-aggregated, so each window partition holds at most one row per day.
    """
    customer_daily_totals = (
        dated_sales(orders)
        .groupBy("customer_id", "sales_date")
        .agg(count("*").alias("orders"), F.sum("amount").alias("amount"))
        .withColumn(
            "first_date", F.min("sales_date").over(Window.partitionBy("customer_id"))
        )
    )
    daily_totals = customer_daily_totals.groupBy("sales_date").agg(
        F.sum("orders").alias("order_count"),
        count("customer_id").alias("buyers"),
        expr("count(customer_id) FILTER (WHERE sales_date = first_date)").alias(
            "new_buyers"
        ),
        sum_money("amount").alias("revenue"),
    )
    rolling_7d_window = Window.orderBy(unix_date("sales_date")).rangeBetween(-6, 0)
    month_to_date_window = Window.partitionBy(trunc("sales_date", "month")).orderBy(
        "sales_date"
    )
    return daily_totals.select(
        "*",
        money_or_zero(F.sum("revenue").over(rolling_7d_window)).alias("revenue_7d"),
        money_or_zero(F.sum("revenue").over(month_to_date_window)).alias(
            "revenue_month_to_date"
        ),
    )


def sales_cube(
    items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build a sales cube by month, country and category, with exact distinct order counts.

    An order has one month and one country, so order counts are additive across those dimensions
    but not across categories. Lines are therefore pre-aggregated per order, with and without
    category, and the cube sums the resulting counts instead of expanding every line eight times.
    """
    categories = products.select("product_id", label("category").alias("category"))
    lines = items.withColumn("subtotal", decode_money("subtotal"))
    per_order = (
        join_parent(lines, categories, "product_id", spread_by="order_item_id")
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(
            grouping("category").alias("all_categories"),
            F.sum("quantity").alias("units"),
            F.sum("subtotal").alias("revenue"),
        )
    )
    non_cancelled = orders.where(~is_cancelled()).withColumn(
        "order_month", micros_to_month("order_date")
    )
    countries = customers.select("customer_id", label("country").alias("country"))
    base_totals = (
        join_parent(non_cancelled, countries, "customer_id", spread_by="order_id")
        .join(per_order, "order_id")
        .groupBy("order_month", "country", "category", "all_categories")
        .agg(
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
            count("*").alias("order_count"),
        )
    )
    category_cols = ["category", "all_categories"]
    grouping_sets = [["order_month", "country"], ["order_month"], ["country"], []]
    rollup_level = (
        4 * grouping("order_month") + 2 * grouping("country") + col("all_categories")
    )
    return (
        base_totals.groupingSets(
            [cols + category_cols for cols in grouping_sets],
            "order_month",
            "country",
            *category_cols
        )
        .agg(
            rollup_level.alias("rollup_level"),
            zeroifnull(F.sum("units")).alias("units"),
            sum_money("revenue").alias("revenue"),
            F.sum("order_count").alias("order_count"),
        )
        .select(
            "rollup_level",
            *grouping_sets[0],
            "category",
            "units",
            "revenue",
            "order_count"
        )
    )


def gold_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a wide, typed sales fact table at order-line grain, partitioned by order month."""
    tables = map(
        open_dataset(spark, data_dir).silver, (ORDER_ITEMS, ORDERS, PRODUCTS, CUSTOMERS)
    )
    order_month = micros_to_month(unix_micros("order_date"))
    lines = order_lines(*tables).withColumn("order_month", order_month)
    return publish(lines, output_dir, "gold/order_lines", ["order_month"]).drop(
        "order_month"
    )


def gold_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report daily orders, buyers and revenue with rolling 7-day and month-to-date totals."""
    orders = open_dataset(spark, data_dir).silver(ORDERS)
    return publish(daily_sales(orders), output_dir, "gold/daily_sales")


def gold_sales_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute sales by month, country and category with every subtotal, for dashboards."""
    tables = map(
        open_dataset(spark, data_dir).silver, (ORDER_ITEMS, ORDERS, PRODUCTS, CUSTOMERS)
    )
    return publish(sales_cube(*tables), output_dir, "gold/sales_cube")
