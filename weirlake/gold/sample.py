"""A referentially consistent dataset sample for integration tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from weirlake.operators.changes import Tables, union_tables
from weirlake.operators.joins import join_parent
from weirlake.operators.sizing import reusable
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import job_folder
from weirlake.storage.versioned import publish_all
from weirlake.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, TableSpec

_NUM_HASH_BUCKETS = 1_000_000


def sample_customers(
    silver: Tables, share: float, seed: int
) -> dict[TableSpec, DataFrame]:
    """Sample a fraction of customers with all their orders, items and payments, excluding orphans.

    Sampling hashes the customer ID with the seed, so membership is stable as the data grows.
    Every returned table includes the ``customer_id`` that each row belongs to.
    """
    is_sampled = (
        pmod(xxhash64(lit(seed), "customer_id"), lit(_NUM_HASH_BUCKETS))
        < share * _NUM_HASH_BUCKETS
    )
    customers = silver[CUSTOMERS].where(is_sampled)
    orders = silver[ORDERS].where(is_sampled)
    orders = reusable(
        join_parent(orders, customers, "customer_id", "semi", spread_by="order_id")
    )
    order_keys = orders.select("order_id", "customer_id")
    child_tables = {
        spec: reusable(
            join_parent(
                silver[spec], order_keys, "order_id", "inner", spread_by=spec.key
            )
        )
        for spec in (ORDER_ITEMS, PAYMENTS)
    }
    return {CUSTOMERS: customers, ORDERS: orders, **child_tables}


def customer_sample_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Write a deterministic sample of customers and related records, and return their IDs."""
    sample = sample_customers(
        open_dataset(spark, data_dir).silver_tables(), share, seed
    )
    tables = {spec.name: df.select(*spec.columns) for spec, df in sample.items()}
    publish_all(job_folder(spark, output_dir, "customer_sample"), **tables)
    return union_tables(
        sample,
        lambda df, spec: df.select(col(spec.key).alias("record_id"), "customer_id"),
    )
