"""Row-level lineage from the order summary to its source CDC events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weirlake.gold.order_summary import SUMMARY_INPUTS
from weirlake.operators.changes import (
    POSITION_COLUMNS,
    Tables,
    apply_changes,
    union_all,
)
from weirlake.operators.joins import join_parent
from weirlake.operators.sizing import reusable
from weirlake.sources.dataset import open_dataset
from weirlake.storage.versioned import publish
from weirlake.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, TableSpec

LINEAGE_COLUMNS = ("topic", *POSITION_COLUMNS, "event_timestamp")
_CHILD_TABLES = (PAYMENTS, ORDER_ITEMS)


def order_lineage(before: Tables, change_logs: Tables) -> DataFrame:
    """Apply the change logs and return one row per order and contributing source record.

    Each row identifies the event that produced the record's current state.
    """

    def build_lineage(spec: TableSpec, *join_keys: str) -> DataFrame:
        source_cols = [
            lit(spec.name).alias("source_table"),
            col(spec.key).alias("source_key"),
        ]
        merged = apply_changes(
            before[spec], change_logs[spec], spec, keep=LINEAGE_COLUMNS
        )
        return merged.select(*join_keys, *source_cols, *LINEAGE_COLUMNS)

    orders = reusable(build_lineage(ORDERS, "order_id", "customer_id"))
    customers = join_parent(
        orders.select("order_id", "customer_id"),
        build_lineage(CUSTOMERS, "customer_id"),
        "customer_id",
        "inner",
        spread_by="order_id",
    )
    # Detect hot order keys from the unmerged rows, which can be read without a shuffle.
    unmerged_keys = [before[spec].select("order_id") for spec in _CHILD_TABLES]
    unmerged_keys += [
        change_logs[spec].select("after.order_id") for spec in _CHILD_TABLES
    ]
    children = join_parent(
        union_all(build_lineage(spec, "order_id") for spec in _CHILD_TABLES),
        orders,
        "order_id",
        "semi",
        spread_by="source_key",
        hot=union_all(unmerged_keys),
    )
    return union_all(df.drop("customer_id") for df in (orders, customers, children))


def gold_order_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace every order to the source records and Kafka offsets that produced it."""
    dataset = open_dataset(spark, data_dir)
    before = {spec: dataset.before_log(spec) for spec in SUMMARY_INPUTS}
    lineage = order_lineage(before, dataset.bronze_logs(SUMMARY_INPUTS))
    return publish(lineage, output_dir, "gold/order_lineage")
