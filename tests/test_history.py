"""Tests for history tables using small hand-written change logs. All customers are synthetic."""

from datetime import date

from pyspark.sql.functions import unix_millis

from tests.support import (
    make_bronze_df,
    encode_cents,
    event,
    collect_sorted_rows,
    make_silver_df,
)
from weirlake.functions.times import DAY_MS
from weirlake.history.customers import build_scd2_history
from weirlake.history.inventory import daily_closing_stock, stockout_periods
from weirlake.history.products import prices_at_sale
from weirlake.tables import CUSTOMERS, INVENTORY, ORDER_ITEMS, PRODUCTS


def make_change_log(spark, spec, key, *changes):
    """Build one key's change log from ``(ts_ms, fields)`` pairs; no fields means a delete."""
    events = [
        (
            event("u", ts_ms, offset, {spec.key: key, **fields})
            if fields
            else event("d", ts_ms, offset, before={spec.key: key})
        )
        for offset, (ts_ms, fields) in enumerate(changes)
    ]
    return make_bronze_df(spark, spec, events)


def test_scd2_adds_versions_only_on_change_and_leaves_gap_after_delete(spark):
    state_df = make_silver_df(spark, CUSTOMERS, [{"customer_id": 1, "city": "Ashby"}])
    ashby = {"city": "Ashby", "updated_at": 1}
    brill = {"city": "Brill"}
    log_df = make_change_log(
        spark, CUSTOMERS, 1, (10, ashby), (30, None), (40, brill), (20, brill)
    )
    versions_df = build_scd2_history(state_df, log_df, CUSTOMERS, ["city"]).select(
        "version_number",
        "city",
        *map(unix_millis, ["valid_from", "valid_to"]),
        "is_current"
    )
    assert collect_sorted_rows(versions_df) == [
        (1, "Ashby", None, 20, False),
        (2, "Brill", 20, 30, False),
        (3, "Brill", 40, None, True),
    ]


def test_stockouts_end_by_restock_or_delete_or_stay_open(spark):
    quantities = [3, 0, -2, 0, 5, 0, None, -1]
    changes = [
        (ts_ms, None if n is None else {"quantity": n})
        for ts_ms, n in enumerate(quantities)
    ]
    periods_df = stockout_periods(
        make_change_log(spark, INVENTORY, 1, *changes)
    ).select(
        *map(unix_millis, ["started_at", "ended_at"]),
        "ended_by",
        "events",
        "lowest_quantity"
    )
    assert collect_sorted_rows(periods_df) == [
        (1, 4, "restock", 3, -2),
        (5, 6, "delete", 1, 0),
        (7, None, "open", 1, -1),
    ]


def test_closing_stock_uses_last_daily_quantity_and_forward_fills_gaps(spark):
    morning, evening = ({"product_id": 5, "quantity": n} for n in (9, 4))
    log_df = make_change_log(
        spark, INVENTORY, 1, (DAY_MS - 1, evening), (0, morning), (2 * DAY_MS, None)
    )
    assert collect_sorted_rows(daily_closing_stock(log_df)) == [
        (5, date(1970, 1, day), 1, 4) for day in (1, 2)
    ]


def test_sale_uses_as_of_price_including_change_at_same_timestamp(spark):
    products_df = make_silver_df(
        spark, PRODUCTS, [{"product_id": 5, "price": encode_cents(100)}]
    )
    changes_df = make_change_log(
        spark, PRODUCTS, 5, (20, {"price": encode_cents(200)}), (30, None)
    )
    sales = [
        event("c", ts_ms, -ts_ms, {"order_item_id": ts_ms, "product_id": product_id})
        for ts_ms, product_id in [(19, 5), (20, 5), (31, 5), (32, 6)]
    ]
    priced_df = prices_at_sale(
        make_bronze_df(spark, ORDER_ITEMS, sales), changes_df, products_df
    )
    assert collect_sorted_rows(
        priced_df.select("order_item_id", "list_price", "price_source")
    ) == [
        (19, 1, "silver"),
        (20, 2, "change"),
        (31, None, "deleted"),
        (32, None, "unknown"),
    ]
