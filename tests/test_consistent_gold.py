"""Tests for the order summary at a consistent cut. All messages are synthetic."""

from datetime import timedelta

import pytest

from tests.odd_shop import write_shop
from tests.support import (
    START,
    assert_matches_sql,
    event,
    make_message,
    collect_sorted_rows,
)
from weirlake.plans import gold_at_consistent_cut
from weirlake.plans.duckdb_sql import CAUGHT_UP_ORDER_SUMMARY
from weirlake.tables import ORDER_ITEMS, ORDERS

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_create_message(spec, offset, transaction_id, seconds=0, **row):
    value = {"op": "c", "ts_ms": 1, "source": {"txId": transaction_id}, "after": row}
    return make_message(spec.topic, offset, value, seconds)


# The second item of order 2 arrives a minute late, and order 3 is blocked behind order 2.
CHECKOUT_MESSAGES = [
    make_create_message(ORDERS, 0, 1, order_id=1),
    make_create_message(ORDERS, 1, 2, order_id=2),
    make_create_message(ORDERS, 2, 3, order_id=3),
    make_create_message(ORDER_ITEMS, 0, 1, order_item_id=10, order_id=1),
    make_create_message(ORDER_ITEMS, 1, 2, order_item_id=20, order_id=2),
    make_create_message(ORDER_ITEMS, 2, 2, seconds=60, order_item_id=21, order_id=2),
]


def collect_order_item_counts(spark, data_dir, seconds):
    horizon = (START + timedelta(seconds=seconds)).isoformat()
    summary_df = gold_at_consistent_cut(spark, data_dir, horizon=horizon)
    return collect_sorted_rows(summary_df.select("order_id", "item_count"))


@pytest.mark.parametrize(
    ("seconds", "expected"),
    [(-1, []), (59, [(1, 1)]), (60, [(1, 1), (2, 2), (3, None)])],
)
def test_order_is_visible_only_after_all_items_arrive(
    spark, tmp_path, seconds, expected
):
    assert (
        collect_order_item_counts(
            spark, write_shop(tmp_path, messages=CHECKOUT_MESSAGES), seconds
        )
        == expected
    )


def test_excludes_bronze_events_after_cut_and_includes_older_events(spark, tmp_path):
    post_cut_event = event("c", 1, 1, {"order_id": 2})
    older_event = event("c", 0, 7, {"order_id": 9}) | {
        "kafka_timestamp": START - timedelta(days=1)
    }
    data_dir = write_shop(
        tmp_path,
        bronze={ORDERS: [post_cut_event, older_event]},
        messages=CHECKOUT_MESSAGES,
    )
    assert collect_order_item_counts(spark, data_dir, 59) == [(1, 1), (9, None)]


def test_horizon_after_all_messages_returns_caught_up_summary(spark, shop):
    summary_df = gold_at_consistent_cut(spark, shop, horizon="2100-01-01")
    assert_matches_sql(summary_df, CAUGHT_UP_ORDER_SUMMARY, shop)


def test_edge_case_rows_with_salted_hot_keys(huge, odd_shop):
    summary_df = gold_at_consistent_cut(huge, odd_shop, horizon="2100-01-01")
    assert_matches_sql(summary_df, CAUGHT_UP_ORDER_SUMMARY, odd_shop)


def test_empty_tables(spark, empty_shop):
    assert gold_at_consistent_cut(spark, empty_shop).isEmpty()
