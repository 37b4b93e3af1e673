"""Gold-layer product reports. Ranking is distributed across tasks to scale with the catalogue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    lag,
    try_divide,
    when,
    zeroifnull,
)

from weirlake.functions.money import decode_money, money_or_zero, sum_money
from weirlake.functions.text import is_cancelled, label
from weirlake.functions.times import micros_to_month
from weirlake.operators.joins import join_parent
from weirlake.operators.ordered import OrderedGroups, count_before, sum_before
from weirlake.operators.sizing import reusable
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import materialize
from weirlake.storage.versioned import publish
from weirlake.tables import ORDER_ITEMS, ORDERS, PRODUCTS


def non_cancelled_order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner-join order lines to non-cancelled orders, adding the customer ID and order month."""
    lines = items.where("product_id IS NOT NULL").withColumn(
        "subtotal", decode_money("subtotal")
    )
    non_cancelled = orders.where(~is_cancelled()).select(
        "order_id", "customer_id", micros_to_month("order_date").alias("order_month")
    )
    return join_parent(
        lines, non_cancelled, "order_id", "inner", spread_by="order_item_id"
    )


def product_sales(
    products: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute sales totals, revenue rank and cumulative revenue share for every product."""
    per_buyer = (
        non_cancelled_order_lines(items, orders)
        .groupBy("product_id", "customer_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("subtotal").alias("revenue"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    per_product = per_buyer.groupBy("product_id").agg(
        *[F.sum(name).alias(name) for name in ("units", "revenue", "order_count")],
        count("customer_id").alias("buyers"),
    )
    sales = materialize(
        products.join(per_product, "product_id", "left").select(
            "product_id",
            "product_name",
            zeroifnull("units").alias("units"),
            money_or_zero("revenue").alias("revenue"),
            zeroifnull("order_count").alias("order_count"),
            zeroifnull("buyers").alias("buyers"),
        )
    )
    ranked = _order_by_revenue(sales).scan(
        ahead=count_before(), revenue_ahead=sum_before("revenue")
    )
    cumulative_revenue = (col("revenue_ahead") + col("revenue")).cast("double")
    total_revenue = sales.select(F.sum("revenue").cast("double")).scalar()
    return ranked.rows.select(
        *sales.columns,
        (col("ahead") + 1).alias("revenue_rank"),
        try_divide(cumulative_revenue, total_revenue).alias("cumulative_share"),
    )


def top_products(
    products: DataFrame, items: DataFrame, orders: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products by revenue per month and category, with their prior-month rank."""
    monthly_sales = (
        non_cancelled_order_lines(items, orders.where("order_date IS NOT NULL"))
        .groupBy("product_id", "order_month")
        .agg(sum_money("subtotal").alias("revenue"))
        .join(
            products.select("product_id", label("category").alias("category")),
            "product_id",
        )
    )
    ranked = _order_by_revenue(reusable(monthly_sales), "order_month", "category").scan(
        ahead=count_before()
    )
    window = Window.partitionBy("product_id").orderBy("order_month")
    sold_prior_month = lag("order_month").over(window) == add_months("order_month", -1)
    return (
        ranked.rows.withColumn("sales_rank", (col("ahead") + 1).cast("int"))
        .withColumn(
            "previous_rank", when(sold_prior_month, lag("sales_rank").over(window))
        )
        .where(col("sales_rank") <= top_n)
        .select(
            "order_month",
            "category",
            "sales_rank",
            "product_id",
            "revenue",
            "previous_rank",
        )
    )


def gold_product_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all products by revenue, with units, buyers and cumulative revenue share."""
    tables = map(open_dataset(spark, data_dir).silver, (PRODUCTS, ORDER_ITEMS, ORDERS))
    return publish(product_sales(*tables), output_dir, "gold/product_sales")


def gold_top_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the top five products by revenue per month and category, with their prior-month rank."""
    tables = map(open_dataset(spark, data_dir).silver, (PRODUCTS, ORDER_ITEMS, ORDERS))
    return publish(top_products(*tables), output_dir, "gold/top_products")


def _order_by_revenue(sales: DataFrame, *keys: str) -> OrderedGroups:
    """Order each group by descending revenue, breaking ties by ascending product ID."""
    sales = sales.withColumn("minus_revenue", -col("revenue"))
    return OrderedGroups.of(sales, keys, ["minus_revenue", "product_id"])
