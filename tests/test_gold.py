"""Tests for the order summary, its refreshes and other gold jobs. All customers are synthetic."""

import math
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    encode_cents,
    get_query_plan,
    query,
    copy_dataset_with_overrides,
    collect_sorted_rows,
    make_silver_df,
)
from weirlake import gold
from weirlake.concurrency import run_in_parallel
from weirlake.functions.times import MINUTE_US
from weirlake.gold.incremental import IncrementalOrderSummary
from weirlake.gold.order_summary import SUMMARY_INPUTS, order_summary
from weirlake.gold.payments import double_charges
from weirlake.operators.changes import apply_changes
from weirlake.silver.table import SilverTable
from weirlake.sources.dataset import open_dataset
from weirlake.sources.stored import read_table
from weirlake.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_summary_has_one_row_per_payment_and_nulls_for_unmatched_orders(spark):
    payment = {"order_id": 1, "amount": "/w==", "paid_at": 1}
    rows = {
        CUSTOMERS: [{"customer_id": 5, "city": " Ashby "}],
        ORDERS: [
            {"order_id": 1, "customer_id": 5, "total_amount": "B88="},
            {"order_id": 2},
        ],
        PAYMENTS: [
            {"payment_id": 1, **payment},
            {"payment_id": 2, **payment},
            {"payment_id": 3},
        ],
        ORDER_ITEMS: [
            {"order_item_id": item_id, "order_id": 1, "product_id": product_id}
            for item_id, product_id in enumerate([7, 7, None])
        ],
    }
    summary_df = order_summary(
        {spec: make_silver_df(spark, spec, rows[spec]) for spec in rows}
    )
    actual_df = summary_df.select(
        *("order_id", "customer_city", "total_amount", "payment_amount", "paid_at"),
        *("item_count", "unique_product_count"),
    )
    paid_at = datetime(1970, 1, 1, microsecond=1)
    paid_row = (1, " Ashby ", Decimal("19.99"), Decimal("-0.01"), paid_at, 3, 1)
    assert collect_sorted_rows(actual_df) == [paid_row, paid_row, (2, *[None] * 6)]


def test_summary_avoids_python_udfs_and_prunes_columns(spark, shop):
    plan = get_query_plan(order_summary(open_dataset(spark, shop).silver_tables()))
    assert "Python" not in plan
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan


def test_rerun_overwrites_summary_and_logs_row_count_and_schema(
    spark, odd_shop, tmp_path, caplog
):
    first_run_df = gold.gold_order_summary(spark, odd_shop, str(tmp_path))
    with caplog.at_level("INFO", "weirlake"):
        gold.gold_order_summary(spark, odd_shop, str(tmp_path))
    assert_same_rows(
        read_table(spark, str(tmp_path / "gold/order_summary")), first_run_df
    )
    assert (
        f"order_summary: {first_run_df.count()} rows of struct<order_id:bigint"
        in caplog.text
    )


def test_incremental_refresh_matches_full_refresh_and_is_idempotent(
    spark, huge, odd_shop, tmp_path
):
    assert not gold.gold_incremental_refresh(spark, odd_shop, str(tmp_path)).isEmpty()
    assert gold.gold_incremental_refresh(huge, odd_shop, str(tmp_path)).isEmpty()

    dataset = open_dataset(spark, odd_shop)
    merged = {
        s: apply_changes(dataset.silver(s), dataset.bronze(s), s)
        for s in SUMMARY_INPUTS
    }
    stored_df = IncrementalOrderSummary(
        spark, str(tmp_path / "gold/live_summary")
    ).read()
    assert_same_rows(stored_df, order_summary(merged))


def test_summary_stays_in_sync_with_stored_silver_tables(spark, odd_shop, tmp_path):
    dataset = open_dataset(spark, odd_shop)
    silver = {
        spec: SilverTable(spark, spec, str(tmp_path / spec.name))
        for spec in SUMMARY_INPUTS
    }
    summary = IncrementalOrderSummary(spark, str(tmp_path / "summary"))
    steps = [
        lambda spec: silver[spec].seed(dataset.silver(spec)),
        lambda spec: silver[spec].merge(dataset.bronze(spec).where("kafka_offset < 3")),
        lambda spec: (silver[spec].merge(dataset.bronze(spec)), silver[spec].compact()),
    ]
    for step in steps:
        run_in_parallel(spark, step, silver)
        summary.follow(silver)
        assert_same_rows(
            summary.read(), order_summary({s: t.rows() for s, t in silver.items()})
        )


def test_order_lines_are_partitioned_by_month(spark, odd_shop, tmp_path):
    gold.gold_order_lines(spark, odd_shop, str(tmp_path))
    lines_df = read_table(spark, str(tmp_path / "gold/order_lines"))
    assert "PartitionFilters" in get_query_plan(
        lines_df.where(col("order_month") == "2024-08-01")
    )


def test_sample_contains_exactly_the_records_of_sampled_customers(
    huge, odd_shop, tmp_path
):
    sample = collect_sorted_rows(
        gold.customer_sample_extract(huge, odd_shop, str(tmp_path), share=0.5)
    )
    sampled_ids = [key for table, key, _ in sample if table == "customers"]
    sources = {
        CUSTOMERS: "silver_customers",
        ORDERS: "silver_orders",
        ORDER_ITEMS: "silver_order_items JOIN silver_orders USING (order_id)",
        PAYMENTS: "silver_payments JOIN silver_orders USING (order_id)",
    }
    for spec, source in sources.items():
        columns = f"'{spec.name}', {spec.key}, customer_id"
        expected = query(
            odd_shop,
            f"SELECT {columns} FROM {source} WHERE customer_id IN {sampled_ids}",
        )
        assert expected and [row for row in sample if row[0] == spec.name] == sorted(
            expected
        )
        stored_df = read_table(huge, str(tmp_path / "customer_sample" / spec.name))
        assert (stored_df.schema, stored_df.count()) == (spec.row_schema, len(expected))


def test_sample_is_ten_percent_and_deterministic_by_customer_id(
    spark, large_shop, tmp_path
):
    def get_sampled_ids(data_dir):
        sample_df = gold.customer_sample_extract(spark, data_dir).where(
            "table_name = 'customers'"
        )
        return {row.record_id for row in sample_df.collect()}

    ids = sorted(
        key for (key,) in query(large_shop, "SELECT customer_id FROM silver_customers")
    )
    lower = ids[: len(ids) // 2]
    upper = ids[len(ids) // 2 :]
    sample = get_sampled_ids(large_shop)
    for subset in (ids, lower, upper):
        assert (
            abs(len(sample & set(subset)) - len(subset) / 10)
            <= 1.2 * math.sqrt(len(subset)) + 1
        )

    upper_half_sql = (
        f"FROM silver_customers WHERE customer_id >= {upper[0]} ORDER BY email"
    )
    subset_dir = copy_dataset_with_overrides(
        large_shop, tmp_path / "smaller", silver_customers=upper_half_sql
    )
    assert get_sampled_ids(subset_dir) == sample & set(upper)


def test_double_charge_requires_same_order_and_amount_within_window(spark):
    charges = [(1, 500, 0), (1, 500, 10), (1, 500, 21), (1, 501, 1), (2, 500, 1)]
    rows = [
        {"payment_id": payment_id, "order_id": order_id, "payment_status": "paid"}
        | {"amount": encode_cents(cents), "paid_at": minutes * MINUTE_US}
        for payment_id, (order_id, cents, minutes) in enumerate(charges)
    ]
    duplicates_df = double_charges(
        make_silver_df(spark, PAYMENTS, rows), timedelta(minutes=10)
    )
    assert collect_sorted_rows(
        duplicates_df.select("payment_id", "earlier_payment_id")
    ) == [(1, 0)]
