"""Tests that the rows sorted per task stay bounded as a table grows. All data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, spark_partition_id

from tests.odd_shop import write_shop
from tests.support import assert_same_rows, event, name_of
from weirlake import gold, plans, silver
from weirlake.operators.sizing import HOT_KEY_ROWS, SMALL_INPUT_BYTES
from weirlake.storage import scratch
from weirlake.storage.keyed import KeyedTable
from weirlake.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS

pytestmark = pytest.mark.usefixtures("side_by_side")

ROWS, BUCKET_ROWS = 420, 100


def with_small_buckets(spark):
    session = spark.newSession()
    session.conf.set("spark.weirlake.bucketRows", BUCKET_ROWS)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


def with_shuffled_joins(spark):
    session = with_small_buckets(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def make_keyed_table(spark, path):
    schema = "id bigint, at bigint, deleted boolean"
    return KeyedTable(with_small_buckets(spark), str(path), schema, ["id"], ["at"])


def write_order_items_dataset(path):
    items = [(item_id,) for item_id in range(ROWS)]
    change = event("u", 1, 0, {"order_item_id": 1, "quantity": 2})
    return write_shop(path, silver={ORDER_ITEMS: items}, bronze={ORDER_ITEMS: [change]})


def write_skewed_orders_dataset(path):
    """Write orders, items and payments where every seventh foreign key is 1 and some are null."""
    rows = [(n, 1 if n % 7 == 0 else n if n % 11 else None) for n in range(ROWS)]
    customers = [
        (customer_id, f"name {customer_id}") for customer_id in range(1, ROWS, 2)
    ]
    tables = {CUSTOMERS: customers, ORDERS: rows, ORDER_ITEMS: rows, PAYMENTS: rows}
    return write_shop(path, silver=tables)


def max_summary_file_rows(path):
    files = path.rglob("gold/order_summary/data/*/part-*.parquet")
    return max(pq.read_metadata(file).num_rows for file in files)


def max_bucket_file_rows(path):
    return max(
        pq.read_metadata(file).num_rows for file in path.rglob("part-*_?????.*.parquet")
    )


def test_seed_sizes_buckets_by_row_count(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.seed(table.spark.range(ROWS))
    assert max_bucket_file_rows(tmp_path) <= BUCKET_ROWS
    assert table.read().count() == ROWS


def test_read_and_compaction_partitions_stay_bounded_after_table_growth(
    spark, tmp_path
):
    table = make_keyed_table(spark, tmp_path)
    table.seed(table.spark.range(150))
    table.upsert(
        table.spark.range(10, 2 * ROWS).selectExpr("id", "1L AS at", "false AS deleted")
    )

    stats = (
        table.read()
        .groupBy(spark_partition_id())
        .agg(count("*"), count("at"))
        .collect()
    )
    _, row_counts, updated_counts = zip(*stats)
    assert max(row_counts) <= BUCKET_ROWS
    assert (sum(row_counts), sum(updated_counts)) == (2 * ROWS, 2 * ROWS - 10)
    assert table.compact().stored_rows == 2 * ROWS
    assert max_bucket_file_rows(tmp_path) <= BUCKET_ROWS


@pytest.mark.parametrize(
    "job",
    [
        silver.dead_letter_redrive,
        plans.lake_parquet_export,
        plans.lakehouse_end_to_end,
        silver.silver_merge_all,
        silver.silver_replay_offsets,
        silver.silver_snapshot_resync,
        silver.silver_optimize_and_vacuum,
    ],
    ids=name_of,
)
def test_job_stores_silver_in_small_buckets(spark, tmp_path, job):
    job(
        with_small_buckets(spark),
        write_order_items_dataset(tmp_path),
        str(tmp_path / "output"),
    )
    assert max_bucket_file_rows(tmp_path / "output") <= BUCKET_ROWS


def test_compared_versions_are_stored_in_small_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path / "output"))
    silver.silver_version_changes(
        with_small_buckets(spark), write_order_items_dataset(tmp_path)
    )
    assert max_bucket_file_rows(tmp_path / "output") <= BUCKET_ROWS


def test_bulk_key_lookup_uses_small_partitions(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.seed(table.spark.range(ROWS))
    seed_version = table.latest()
    table.upsert(
        table.spark.range(10, ROWS).selectExpr("id", "1L AS at", "id = 10 AS deleted")
    )
    keys_df = table.spark.range(5, ROWS + 5)

    by_partition = table.read(among=keys_df).groupBy(spark_partition_id())
    _, row_counts, updated_counts = zip(
        *by_partition.agg(count("*"), count("at")).collect()
    )
    assert max(row_counts) <= BUCKET_ROWS
    assert (sum(row_counts), sum(updated_counts)) == (ROWS - 6, ROWS - 11)
    assert sorted(table.read(seed_version, keys_df).collect()) == [
        (key, None) for key in range(5, ROWS)
    ]


@pytest.mark.parametrize("hot_key_rows", [10, ROWS])
def test_summary_join_uses_small_partitions_with_or_without_hot_keys(
    spark, tmp_path, hot_key_rows
):
    session = with_shuffled_joins(spark)
    data_dir = write_skewed_orders_dataset(tmp_path)
    session.conf.set(SMALL_INPUT_BYTES, 0)
    session.conf.set(HOT_KEY_ROWS, hot_key_rows)
    summary_df = gold.gold_order_summary(session, data_dir, str(tmp_path / "output"))
    assert max_summary_file_rows(tmp_path / "output") <= BUCKET_ROWS
    assert_same_rows(summary_df, gold.gold_order_summary(spark, data_dir))


def test_export_summary_join_uses_small_partitions(spark, tmp_path):
    output = tmp_path / "output"
    plans.lake_parquet_export(
        with_shuffled_joins(spark), write_skewed_orders_dataset(tmp_path), str(output)
    )
    assert max_summary_file_rows(output) <= BUCKET_ROWS


def test_lakehouse_summary_join_uses_small_partitions(spark, tmp_path):
    output = tmp_path / "output"
    plans.lakehouse_end_to_end(
        with_shuffled_joins(spark), write_skewed_orders_dataset(tmp_path), str(output)
    )
    assert max_summary_file_rows(output) <= BUCKET_ROWS
