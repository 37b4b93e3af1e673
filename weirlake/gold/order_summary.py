"""Denormalised order summary: orders joined with customers, item counts and payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from weirlake.functions.rows import decoded_columns
from weirlake.operators.changes import Tables
from weirlake.operators.joins import (
    repartition_for_grouping,
    join_children,
    join_with_partitions,
    join_parent,
)
from weirlake.operators.sizing import is_small_input, join_partition_count
from weirlake.reporting import log_table_summary
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import job_folder
from weirlake.storage.versioned import VersionedTable
from weirlake.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PERSONAL_FIELDS

# Silver input tables and the columns the summary needs from each.
SUMMARY_INPUTS = {
    ORDERS: ORDERS.columns,
    CUSTOMERS: ["customer_id", *PERSONAL_FIELDS],
    PAYMENTS: PAYMENTS.columns,
    ORDER_ITEMS: ["order_item_id", "order_id", "product_id"],
}

SUMMARY_COLUMNS = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "customer_first_name": "string",
    "customer_last_name": "string",
    "customer_email": "string",
    "customer_city": "string",
    "customer_country": "string",
    "order_date": "timestamp",
    "order_status": "string",
    "total_amount": "decimal(15,2)",
    "payment_method": "string",
    "payment_status": "string",
    "payment_amount": "decimal(15,2)",
    "paid_at": "timestamp",
    "item_count": "bigint",
    "unique_product_count": "bigint",
    "updated_at": "timestamp",
}


def keyed_order_summary(silver: Tables, input_rows: int | None = None) -> DataFrame:
    """Build the order summary, including its composite key of ``order_id`` and ``payment_id``.

    ``input_rows`` is the estimated total row count of the four tables. It sets the join partition
    count and never affects the result. If omitted, the large tables are counted.
    """
    if input_rows is None:
        input_rows = sum(
            silver[s].count() for s in SUMMARY_INPUTS if not is_small_input(silver[s])
        )
    num_partitions = join_partition_count(silver[ORDERS].sparkSession, input_rows)
    orders = silver[ORDERS].select(decoded_columns(ORDERS))
    payments = silver[PAYMENTS].select(decoded_columns(PAYMENTS))
    customers = silver[CUSTOMERS].selectExpr(
        "customer_id", *[f"{name} AS customer_{name}" for name in PERSONAL_FIELDS]
    )
    order_items = (
        silver[ORDER_ITEMS]
        .where("order_id IS NOT NULL")
        .select("order_id", "product_id")
    )
    item_counts = (
        repartition_for_grouping(order_items, "order_id", parts=num_partitions)
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            count_distinct("product_id").alias("unique_product_count"),
        )
    )

    # Join customers first: the payments join fans out orders, which would also skew customer_id.
    orders = join_parent(
        orders, customers, "customer_id", spread_by="order_id", parts=num_partitions
    )
    orders = join_with_partitions(
        orders, item_counts, ["order_id"], "left", num_partitions
    )
    return (
        join_children(
            orders, payments, "order_id", spread_by="payment_id", parts=num_partitions
        )
        .withColumnsRenamed({"status": "order_status", "amount": "payment_amount"})
        .select(*SUMMARY_COLUMNS, "payment_id")
    )


def order_summary(silver: Tables, input_rows: int | None = None) -> DataFrame:
    """Return one row per order and payment. Missing customer, item or payment data is null."""
    return keyed_order_summary(silver, input_rows).drop("payment_id")


def refresh_order_summary(
    silver: Tables, gold: VersionedTable, input_rows: int | None = None
) -> DataFrame:
    """Overwrite the stored order summary, log its row count and a sample, and return its rows."""
    version = gold.replace(order_summary(silver, input_rows))
    summary_df = gold.read(version)
    log_table_summary("order_summary", summary_df, version.stored_rows, sample_rows=20)
    return summary_df


def gold_order_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the denormalised order summary from four silver tables, decoding amounts and times."""
    dataset = open_dataset(spark, data_dir)
    gold = VersionedTable(spark, job_folder(spark, output_dir, "gold/order_summary"))
    return refresh_order_summary(
        {spec: dataset.silver(spec) for spec in SUMMARY_INPUTS}, gold
    )
