"""History derived from the change log: record versions, status transitions and daily snapshots."""

from weirlake.history.customers import customer_history_scd2
from weirlake.history.inventory import (
    inventory_daily_closing,
    inventory_stockout_periods,
)
from weirlake.history.orders import (
    order_fulfilment_times,
    order_status_daily_counts,
    order_status_transitions,
    orders_as_of_time,
)
from weirlake.history.products import order_line_price_as_of, product_column_changes

__all__ = [
    "customer_history_scd2",
    "inventory_daily_closing",
    "inventory_stockout_periods",
    "order_fulfilment_times",
    "order_line_price_as_of",
    "order_status_daily_counts",
    "order_status_transitions",
    "orders_as_of_time",
    "product_column_changes",
]
