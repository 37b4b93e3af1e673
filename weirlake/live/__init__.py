"""Streaming jobs that maintain tables for dashboards and alerts."""

from weirlake.live.category_demand import stream_category_demand
from weirlake.live.change_counts import stream_change_counts
from weirlake.live.daily_revenue import stream_daily_revenue
from weirlake.live.low_stock import stream_low_stock_watchlist
from weirlake.live.payment_match import stream_order_payment_match
from weirlake.live.redeliveries import stream_drop_redeliveries
from weirlake.live.sessions import stream_order_sessions
from weirlake.live.stuck_orders import stream_stuck_orders

__all__ = [
    "stream_category_demand",
    "stream_change_counts",
    "stream_daily_revenue",
    "stream_drop_redeliveries",
    "stream_low_stock_watchlist",
    "stream_order_payment_match",
    "stream_order_sessions",
    "stream_stuck_orders",
]
