"""DuckDB reference queries for the live tables' contents once their streams have caught up."""

from weirlake.duckdb_sql import (
    NOT_CANCELLED,
    label,
    bronze_rows_sql,
    latest_events_sql,
    event_field_sql,
    merged,
    messages,
    money,
    total,
    utc,
)
from weirlake.tables import INVENTORY, ORDERS, FieldKind

CHANGE_COUNTS = f"""
SELECT table_name, operation, date_trunc('hour', happened) AS window_start, count(*) AS messages,
       count(*) FILTER ({utc("kafka_timestamp")} > happened + INTERVAL 10 MINUTES) AS late_messages
FROM (SELECT *, {event_field_sql("op", FieldKind.TEXT)} AS operation,
             make_timestamp(1000 * {event_field_sql("ts_ms", FieldKind.TIME)}) AS happened
      FROM {messages()})
WHERE operation IN ('c', 'u', 'd', 'r') AND happened IS NOT NULL GROUP BY ALL
"""

# Deduplication may keep any delivery of a change, so the position columns are excluded.
DISTINCT_CHANGES = """
SELECT DISTINCT topic, decode(kafka_key) AS kafka_key, sha256(kafka_value) AS value_sha256
FROM cdc_messages WHERE kafka_value IS NOT NULL AND starts_with(topic, 'shop.public.')
"""

DAILY_REVENUE = f"""
SELECT make_timestamp(order_date)::DATE AS sales_date, count(*) AS order_count,
       {total(money("total_amount"))} AS revenue
FROM {merged(ORDERS)} WHERE order_date IS NOT NULL AND {NOT_CANCELLED} GROUP BY ALL
"""

LOW_STOCK_PRODUCTS = f"""
SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS on_hand, count(*) AS inventory_rows,
       max(event_timestamp) AS last_event_ms
FROM {merged(INVENTORY, log=bronze_rows_sql(INVENTORY))}
WHERE product_id IS NOT NULL GROUP BY product_id HAVING on_hand < 10
"""

STUCK_ORDERS = f"""
SELECT record_key AS order_id, {label("after.status")} AS status,
       make_timestamp(1000 * event_timestamp) AS last_change_at,
       (max(event_timestamp) OVER () - event_timestamp) // 3600000 AS idle_hours
FROM {latest_events_sql(ORDERS, "operation <> 'r' AND event_timestamp IS NOT NULL")}
QUALIFY operation <> 'd' AND status IN ('pending', 'paid') AND idle_hours >= 72
"""

CATEGORY_DEMAND = f"""
WITH lines AS (
    SELECT DISTINCT event_timestamp, after.* FROM bronze_order_items
    WHERE operation = 'c' AND after.order_item_id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT time_bucket(INTERVAL 6 HOURS, make_timestamp(1000 * event_timestamp)) - to_hours(back)
           AS window_start,
       coalesce({label("category")}, 'unknown') AS category, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, {total(money("subtotal"))} AS revenue
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM lines)
LEFT JOIN silver_products USING (product_id)
GROUP BY 1, 2
"""

PAYMENT_MATCHES = f"""
WITH placements AS (
    SELECT DISTINCT after.order_id, after.order_date FROM bronze_orders
    WHERE operation = 'c' AND after.order_id IS NOT NULL AND after.order_date IS NOT NULL),
settlements AS (
    SELECT DISTINCT after.payment_id, after.order_id, after.paid_at FROM bronze_payments
    WHERE operation IN ('c', 'u') AND {label("after.payment_status")} = 'paid'
      AND after.payment_id IS NOT NULL)
SELECT p.order_id, make_timestamp(p.order_date) AS order_date, payment_id,
       make_timestamp(s.paid_at) AS paid_at, (s.paid_at - p.order_date) // 1000000 AS seconds_to_pay
FROM placements AS p LEFT JOIN settlements AS s
    ON s.order_id = p.order_id AND s.paid_at - p.order_date BETWEEN 0 AND 3600000000
"""

ORDER_SESSIONS = """
WITH placements AS (
    SELECT DISTINCT after.customer_id, after.order_id, make_timestamp(after.order_date) AS placed
    FROM bronze_orders WHERE operation = 'c'),
marked AS (
    SELECT *, placed > lag(placed) OVER (PARTITION BY customer_id ORDER BY placed)
                       + INTERVAL 30 MINUTES AS opens
    FROM placements WHERE COLUMNS(*) IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY placed) AS session
    FROM marked)
SELECT customer_id, min(placed) AS session_start, max(placed) AS session_end,
       count(DISTINCT order_id) AS order_count
FROM numbered GROUP BY customer_id, session
"""
