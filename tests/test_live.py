"""Incremental updates of each live table, tested on small hand-written batches."""

from datetime import date, datetime, timedelta

from tests.support import (
    make_bronze_df,
    encode_cents,
    event,
    make_messages_df,
    collect_sorted_rows,
    make_silver_df,
)
from weirlake.functions.times import DAY_US, HOUR_MS, HOUR_US, MINUTE_US
from weirlake.live.daily_revenue import DailyRevenue
from weirlake.live.low_stock import LowStockWatchlist
from weirlake.live.payment_match import PaymentMatches
from weirlake.live.sessions import OrderSessions
from weirlake.live.stuck_orders import StuckOrders
from weirlake.tables import INVENTORY, ORDERS, PAYMENTS


def minute(minutes):
    return datetime(1970, 1, 1) + timedelta(minutes=minutes)


def apply_batch_and_collect(view, *sources):
    view.apply(view.prepare(*sources))
    return collect_sorted_rows(view.read())


def apply_orders_and_collect(view, *events):
    return apply_batch_and_collect(
        view, make_bronze_df(view.state.spark, ORDERS, events)
    )


def test_daily_revenue_tracks_order_updates_and_drops_empty_days(spark, tmp_path):
    def make_order(day, cents, status="paid"):
        amount = encode_cents(cents)
        return {
            "order_id": 1,
            "order_date": day * DAY_US,
            "total_amount": amount,
            "status": status,
        }

    revenue = DailyRevenue(spark, str(tmp_path))
    revenue.seed(make_silver_df(spark, ORDERS, [make_order(0, 500)]))
    assert apply_orders_and_collect(revenue) == [(date(1970, 1, 1), 1, 5)]
    assert apply_orders_and_collect(revenue, event("u", 1, 1, make_order(1, 700))) == [
        (date(1970, 1, 2), 1, 7)
    ]
    assert (
        apply_orders_and_collect(
            revenue, event("u", 2, 2, make_order(1, 700, " Cancelled"))
        )
        == []
    )


def test_late_order_merges_two_sessions_and_leaves_others_unchanged(spark, tmp_path):
    def make_order_event(order_id, at_minute):
        row = {
            "order_id": order_id,
            "customer_id": 7,
            "order_date": at_minute * MINUTE_US,
        }
        return event("c", 1, at_minute, row)

    sessions = OrderSessions(spark, str(tmp_path))
    duplicate_order_session = (7, minute(500), minute(510), 1)
    first_batch = [
        make_order_event(1, 0),
        make_order_event(2, 60),
        make_order_event(3, 500),
        make_order_event(3, 510),
    ]
    assert apply_orders_and_collect(sessions, *first_batch) == [
        (7, minute(0), minute(0), 1),
        (7, minute(60), minute(60), 1),
        duplicate_order_session,
    ]
    assert apply_orders_and_collect(sessions, make_order_event(4, 30)) == [
        (7, minute(0), minute(60), 3),
        duplicate_order_session,
    ]


def test_stuck_order_alert_fires_on_event_time_and_clears_on_status_change(
    spark, tmp_path
):
    def make_update(order_id, status, hour):
        return event(
            "u", hour * HOUR_MS, hour, {"order_id": order_id, "status": status}
        )

    alerts = StuckOrders(spark, str(tmp_path))
    assert (
        apply_orders_and_collect(
            alerts, make_update(1, "Pending", 0), make_update(2, "delivered", 71)
        )
        == []
    )
    assert apply_orders_and_collect(alerts, make_update(3, "paid", 72)) == [
        (1, "pending", minute(0), 72)
    ]
    assert apply_orders_and_collect(alerts, make_update(1, "shipped", 5)) == []


def test_payment_within_one_hour_retracts_unpaid_row(spark, tmp_path):
    def make_payment_df(payment_id, paid_at):
        row = {
            "payment_id": payment_id,
            "order_id": 1,
            "payment_status": "paid",
            "paid_at": paid_at,
        }
        return make_bronze_df(spark, PAYMENTS, [event("c", 1, payment_id, row)])

    matches = PaymentMatches(spark, str(tmp_path))
    order_df = make_bronze_df(
        spark, ORDERS, [event("c", 1, 1, {"order_id": 1, "order_date": 0})]
    )
    assert apply_batch_and_collect(
        matches, order_df, make_payment_df(8, HOUR_US + 1)
    ) == [(1, minute(0), None, None, None)]
    assert apply_batch_and_collect(matches, order_df, make_payment_df(9, HOUR_US)) == [
        (1, minute(0), 9, minute(60), 3600)
    ]


def test_watchlist_updates_when_inventory_is_reassigned_to_another_product(
    spark, tmp_path
):
    def make_inventory_updates(ts_ms, *rows):
        fields = ("inventory_id", "product_id", "quantity")
        changes = [
            {"op": "u", "ts_ms": ts_ms, "after": dict(zip(fields, row))} for row in rows
        ]
        return make_messages_df(
            spark, INVENTORY.topic, changes, first_offset=10 * ts_ms
        )

    watchlist = LowStockWatchlist(spark, str(tmp_path))
    assert apply_batch_and_collect(
        watchlist, make_inventory_updates(1, (1, 50, 4), (2, 50, 6), (3, 60, 9))
    ) == [(60, 9, 1, 1)]
    assert apply_batch_and_collect(
        watchlist, make_inventory_updates(2, (2, 60, 6))
    ) == [(50, 4, 1, 1)]
