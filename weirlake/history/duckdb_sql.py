"""DuckDB reference queries defining the expected output of the history jobs."""

from weirlake.duckdb_sql import (
    NEWEST_FIRST,
    OLDEST_FIRST,
    label,
    merged,
    money,
    timestamped_events_sql,
    total,
)
from weirlake.tables import CUSTOMERS, INVENTORY, ORDER_ITEMS, ORDERS, PRODUCTS

_RECORD_WINDOW = f"(PARTITION BY record_key ORDER BY {OLDEST_FIRST})"
_EVENT_TIME = "make_timestamp(1000 * event_timestamp)"
_TRACKED_COLUMNS = "first_name, last_name, email, city, country"

CUSTOMER_VERSIONS = f"""
WITH timeline AS (
    SELECT *, if(operation = 'd', NULL, struct_pack({_TRACKED_COLUMNS})) AS fields
    FROM (SELECT record_key, operation, event_timestamp, kafka_offset, kafka_partition, after.*
          FROM {timestamped_events_sql(CUSTOMERS)}
          UNION ALL BY NAME SELECT customer_id AS record_key, * FROM silver_customers)),
changes AS (FROM timeline QUALIFY fields IS DISTINCT FROM lag(fields) OVER {_RECORD_WINDOW}),
periods AS (SELECT *, lead({_EVENT_TIME}) OVER {_RECORD_WINDOW} AS valid_to FROM changes)
SELECT record_key AS customer_id, (row_number() OVER {_RECORD_WINDOW})::INTEGER AS version_number,
       {_TRACKED_COLUMNS}, {_EVENT_TIME} AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods WHERE fields IS NOT NULL
"""

ORDERS_AS_OF = f"""
SELECT order_id, customer_id, make_timestamp(order_date) AS order_date, status,
       {money("total_amount")} AS total_amount, make_timestamp(updated_at) AS updated_at,
       event_timestamp
FROM {merged(ORDERS, f"{_EVENT_TIME} <= '2024-11-01'")}
"""

STATUS_TRANSITIONS = f"""
WITH stays AS (
    SELECT *, {label("after.status")} AS to_status FROM {timestamped_events_sql(ORDERS)}
    WHERE operation <> 'd' AND after.status IS NOT NULL
    QUALIFY to_status IS DISTINCT FROM lag(to_status) OVER {_RECORD_WINDOW}),
moves AS (
    SELECT *, lag(to_status) OVER {_RECORD_WINDOW} AS from_status,
           event_timestamp - lag(event_timestamp) OVER {_RECORD_WINDOW} AS duration
    FROM stays)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT record_key) AS order_count,
       median(duration)::DOUBLE AS median_ms, max(duration) AS max_ms
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL
"""

FULFILMENT_TIMES = f"""
SELECT order_id, min(seen) FILTER (operation = 'c') AS placed_at,
       min(seen) FILTER (status = 'paid') AS paid_at,
       min(seen) FILTER (status = 'shipped') AS shipped_at,
       min(seen) FILTER (status = 'delivered') AS delivered_at,
       min(seen) FILTER (status = 'cancelled') AS cancelled_at,
       date_diff('ms', placed_at, shipped_at) AS ms_to_ship,
       date_diff('ms', shipped_at, delivered_at) AS ms_in_transit
FROM (SELECT after.order_id, operation, {label("after.status")} AS status, {_EVENT_TIME} AS seen
      FROM {timestamped_events_sql(ORDERS)} WHERE operation IN ('c', 'u'))
GROUP BY order_id HAVING placed_at IS NOT NULL
"""

# Select each record's latest event on or before each day. Requires a table named timeline.
_CLOSING_ROWS = f"""(
    FROM (SELECT unnest(generate_series(min({_EVENT_TIME})::DATE, max({_EVENT_TIME})::DATE,
                                        INTERVAL 1 DAY))::DATE AS day FROM timeline)
    JOIN timeline ON coalesce({_EVENT_TIME}::DATE, '-infinity') <= day
    QUALIFY row_number() OVER (PARTITION BY day, record_key ORDER BY {NEWEST_FIRST}) = 1)"""

STATUS_DAILY_COUNTS = f"""
WITH timeline AS (
    FROM {timestamped_events_sql(ORDERS)} UNION ALL BY NAME
    SELECT order_id AS record_key, 'r' AS operation, s AS after FROM silver_orders AS s)
SELECT day AS state_date, {label("after.status")} AS status, count(*) AS order_count,
       {total(money("after.total_amount"))} AS total_amount
FROM {_CLOSING_ROWS} WHERE operation <> 'd' GROUP BY ALL
"""

CLOSING_STOCK = f"""
WITH timeline AS {timestamped_events_sql(INVENTORY)}
SELECT after.product_id, day AS stock_date, count(*) AS inventory_rows,
       coalesce(sum(after.quantity), 0)::BIGINT AS closing_quantity
FROM {_CLOSING_ROWS} WHERE operation <> 'd' AND after.product_id IS NOT NULL GROUP BY ALL
"""

STOCKOUT_PERIODS = f"""
WITH levels AS (
    SELECT *, row_number() OVER {_RECORD_WINDOW} AS place,
           lead({_EVENT_TIME}) OVER {_RECORD_WINDOW} AS next_time,
           lead(operation) OVER {_RECORD_WINDOW} AS next_operation
    FROM {timestamped_events_sql(INVENTORY)} WHERE operation = 'd' OR after.quantity IS NOT NULL),
runs AS (
    SELECT *, place - row_number() OVER {_RECORD_WINDOW} AS run
    FROM levels WHERE operation <> 'd' AND after.quantity <= 0)
SELECT record_key AS inventory_id,
       (row_number() OVER (PARTITION BY record_key ORDER BY run))::INTEGER AS period_number,
       min({_EVENT_TIME}) AS started_at, last(next_time ORDER BY place) AS ended_at,
       CASE coalesce(last(next_operation ORDER BY place), '')
           WHEN '' THEN 'open' WHEN 'd' THEN 'delete' ELSE 'restock' END AS ended_by,
       count(*) AS events, min(after.quantity) AS lowest_quantity
FROM runs GROUP BY record_key, run
"""

PRODUCT_COLUMN_CHANGES = " UNION ALL ".join(
    f"""
    SELECT kafka_partition, kafka_offset, '{name}' AS column_name, record_key AS product_id,
           {_EVENT_TIME} AS changed_at, lag(new_value) OVER {_RECORD_WINDOW} AS old_value, new_value
    FROM (SELECT *, ({value})::VARCHAR AS new_value FROM {timestamped_events_sql(PRODUCTS)})
    QUALIFY operation <> 'd' AND lag(operation) OVER {_RECORD_WINDOW} <> 'd'
        AND old_value IS DISTINCT FROM new_value"""
    for name, value in {
        "product_name": "after.product_name",
        "category": "after.category",
        "price": money("after.price"),
        "stock": "after.stock",
    }.items()
)

PRICES_AT_SALE = f"""
WITH sales AS (
    SELECT after.order_item_id, after.product_id, {_EVENT_TIME} AS sold_at,
           {money("after.unit_price")} AS unit_price
    FROM {timestamped_events_sql(ORDER_ITEMS)} WHERE operation = 'c' QUALIFY row_number() OVER {_RECORD_WINDOW} = 1)
SELECT sales.*,
       CASE WHEN operation IS NULL THEN {money("s.price")}
            WHEN operation <> 'd' THEN {money("after.price")} END AS list_price,
       CASE WHEN operation = 'd' THEN 'deleted' WHEN operation IS NOT NULL THEN 'change'
            WHEN s.product_id IS NOT NULL THEN 'silver' ELSE 'unknown' END AS price_source,
       (list_price - unit_price)::DECIMAL(16, 2) AS discount
FROM sales
LEFT JOIN silver_products AS s USING (product_id)
LEFT JOIN {timestamped_events_sql(PRODUCTS)} ON record_key = sales.product_id AND {_EVENT_TIME} <= sold_at
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY {NEWEST_FIRST}) = 1
"""
