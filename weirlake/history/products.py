"""Product history: column-level changes and point-in-time prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from weirlake.functions.money import decode_money
from weirlake.functions.times import millis_to_timestamp
from weirlake.operators.changes import (
    EVENT_ORDER,
    POSITION_COLUMNS,
    earliest_per_key,
    is_delete,
    get_timestamped_events,
)
from weirlake.operators.ordered import OrderedGroups, previous_non_null
from weirlake.operators.sizing import reusable
from weirlake.sources.dataset import open_dataset
from weirlake.tables import ORDER_ITEMS, PRODUCTS, FieldKind, TableSpec

AUDITED_FIELDS = ("product_name", "category", "price", "stock")


def column_changes(
    change_log: DataFrame, spec: TableSpec, fields: Sequence[str]
) -> DataFrame:
    """Return one row per event and changed field, with the old and new values as strings.

    The old value comes from the record's previous event, as CDC before images are often missing.
    """
    money_cols = spec.columns_of(FieldKind.MONEY)
    value_cols = [
        (decode_money if name in money_cols else col)(f"after.{name}")
        .cast("string")
        .alias(name)
        for name in fields
    ]
    events = get_timestamped_events(change_log, spec).select(
        "record_key", *EVENT_ORDER, when(~is_delete(), struct(*value_cols)).alias("row")
    )
    stack_args = ", ".join(
        f"'{name}', earlier.row.{name}, row.{name}" for name in fields
    )
    return (
        OrderedGroups.of(events, ["record_key"], EVENT_ORDER, distinct=True)
        .scan(earlier=previous_non_null(struct("row")))
        .rows.where("row IS NOT NULL AND earlier.row IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(fields)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .where("NOT old_value <=> new_value")
        .select(
            *POSITION_COLUMNS,
            "column_name",
            col("record_key").alias(spec.key),
            millis_to_timestamp("event_timestamp").alias("changed_at"),
            "old_value",
            "new_value",
        )
    )


def prices_at_sale(
    item_log: DataFrame, product_log: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each new order line with the list price in effect when it was created.

    This as-of join unions sales and price changes into one timeline per product and forward-fills
    the price, so it costs a sort instead of comparing every sale with every price change.
    """
    insert_events = get_timestamped_events(item_log, ORDER_ITEMS).where(
        "operation = 'c'"
    )
    sales = earliest_per_key(insert_events).select(
        "after.product_id",
        *EVENT_ORDER,
        lit(True).alias("is_sale"),
        "after.order_item_id",
        decode_money("after.unit_price").alias("unit_price"),
    )
    price_changes = get_timestamped_events(product_log, PRODUCTS).select(
        col("record_key").alias("product_id"),
        *EVENT_ORDER,
        when(~is_delete(), decode_money("after.price")).alias("price"),
        when(is_delete(), "deleted").otherwise("change").alias("source"),
    )
    initial_prices = products.select(
        "product_id",
        decode_money("price").alias("price"),
        lit("silver").alias("source"),
    )
    price_history = price_changes.unionByName(initial_prices, allowMissingColumns=True)
    timeline = reusable(sales).unionByName(price_history, allowMissingColumns=True)

    # Nulls sort first: initial prices precede all events, and changes precede sales on a time tie.
    sort_cols = ["event_timestamp", "is_sale", "kafka_offset", "kafka_partition"]
    price_struct = when(isnull("is_sale"), struct("price", "source"))
    ordered_timeline = OrderedGroups.of(
        timeline, ["product_id"], sort_cols, distinct=True
    )
    return (
        ordered_timeline.scan(quote=previous_non_null(price_struct))
        .rows.where("is_sale")
        .select(
            "order_item_id",
            "product_id",
            millis_to_timestamp("event_timestamp").alias("sold_at"),
            "unit_price",
            col("quote.price").alias("list_price"),
            expr("coalesce(quote.source, 'unknown') AS price_source"),
            expr("quote.price - unit_price AS discount"),
        )
    )


def product_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce a field-level audit trail of catalogue changes with old and new values."""
    return column_changes(
        open_dataset(spark, data_dir).bronze(PRODUCTS), PRODUCTS, AUDITED_FIELDS
    )


def order_line_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price charged on each new order line with the list price at the time of sale."""
    dataset = open_dataset(spark, data_dir)
    item_log = dataset.bronze(ORDER_ITEMS)
    product_log = dataset.bronze(PRODUCTS)
    return prices_at_sale(item_log, product_log, dataset.before_log(PRODUCTS))
