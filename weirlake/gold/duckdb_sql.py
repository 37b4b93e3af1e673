"""DuckDB reference queries that define the expected output of the gold jobs."""

from collections.abc import Callable

from weirlake.duckdb_sql import NOT_CANCELLED, label, merged, money, month, total
from weirlake.tables import (
    CUSTOMERS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TableSpec,
)


def order_summary_sql(table_sql: Callable[[TableSpec], str]) -> str:
    return f"""
    SELECT o.order_id, o.customer_id, c.first_name AS customer_first_name,
           c.last_name AS customer_last_name, c.email AS customer_email, c.city AS customer_city,
           c.country AS customer_country, make_timestamp(o.order_date) AS order_date,
           o.status AS order_status, {money("o.total_amount")} AS total_amount,
           p.payment_method, p.payment_status, {money("p.amount")} AS payment_amount,
           make_timestamp(p.paid_at) AS paid_at, item_count, unique_product_count,
           make_timestamp(o.updated_at) AS updated_at
    FROM {table_sql(ORDERS)} AS o
    LEFT JOIN {table_sql(CUSTOMERS)} AS c ON c.customer_id = o.customer_id
    LEFT JOIN {table_sql(PAYMENTS)} AS p ON p.order_id = o.order_id
    LEFT JOIN (SELECT order_id, count(*) AS item_count,
                      count(DISTINCT product_id) AS unique_product_count
               FROM {table_sql(ORDER_ITEMS)} GROUP BY order_id) AS i ON i.order_id = o.order_id"""


ORDER_SUMMARY = order_summary_sql(lambda spec: f"silver_{spec.name}")

ORDER_SUMMARY_CHANGES = f"""
WITH earlier AS ({ORDER_SUMMARY}), later AS ({order_summary_sql(merged)})
SELECT 'added' AS change_type, * FROM (FROM later EXCEPT ALL FROM earlier)
UNION ALL
SELECT 'removed', * FROM (FROM earlier EXCEPT ALL FROM later)
"""

ORDER_LINEAGE = f"WITH o AS {merged(ORDERS)} " + " UNION ALL ".join(
    f"""
    SELECT o.order_id, '{spec.name}' AS source_table, s.{spec.key} AS source_key,
           s.topic, s.kafka_partition, s.kafka_offset, s.event_timestamp
    FROM o JOIN {merged(spec)} AS s USING ({"customer_id" if spec is CUSTOMERS else "order_id"})"""
    for spec in (ORDERS, CUSTOMERS, PAYMENTS, ORDER_ITEMS)
)

_ORDERS = (
    f"(SELECT * REPLACE ({money('total_amount')} AS total_amount) FROM silver_orders)"
)
_PAYMENTS = f"(SELECT * REPLACE ({money('amount')} AS amount) FROM silver_payments)"
_ITEMS = f"""(
    SELECT * REPLACE ({money("unit_price")} AS unit_price, {money("subtotal")} AS subtotal)
    FROM silver_order_items)"""
_SALES = f"""(
    SELECT *, make_timestamp(order_date)::DATE AS sales_date, {month("order_date")} AS order_month
    FROM {_ORDERS} WHERE {NOT_CANCELLED})"""

ORDER_PAYMENT_BALANCE = f"""
SELECT order_id, status AS order_status, total_amount, count(payment_id) AS payment_count,
       {total("if(paid_at IS NULL, NULL, amount)")} AS net_received,
       (total_amount - net_received)::DECIMAL(25, 2) AS balance,
       CASE WHEN total_amount IS NULL OR bool_or(paid_at IS NOT NULL AND amount IS NULL)
                THEN 'unknown'
            WHEN balance = 0 THEN 'settled' WHEN balance > 0 THEN 'underpaid' ELSE 'overpaid'
       END AS balance_state,
       first(payment_method ORDER BY payment_id DESC) AS last_payment_method
FROM {_ORDERS} LEFT JOIN {_PAYMENTS} USING (order_id)
GROUP BY order_id, status, total_amount
"""

PAYMENT_METHODS = f"""
WITH p AS (
    SELECT payment_id, order_id, amount, {label("payment_method")} AS payment_method,
           {label("payment_status")} AS outcome
    FROM {_PAYMENTS})
SELECT {month("order_date")} AS order_month, payment_method, count(*) AS payment_count,
       count(*) FILTER (outcome = 'paid') AS paid_count,
       count(*) FILTER (outcome = 'failed') AS failed_count,
       failed_count / nullif(paid_count + failed_count, 0) AS failure_rate,
       count(*) FILTER (outcome = 'failed' AND paid_later) AS recovered_count,
       {total("if(outcome = 'paid', amount, NULL)")} AS paid_amount
FROM (SELECT *, EXISTS (FROM p AS q WHERE q.order_id = p.order_id AND q.outcome = 'paid'
                                      AND q.payment_id > p.payment_id) AS paid_later FROM p)
LEFT JOIN silver_orders USING (order_id)
GROUP BY 1, 2
"""

ORDER_LINES = f"""
SELECT order_item_id, i.order_id, o.customer_id, make_timestamp(order_date) AS order_date,
       status AS order_status, country AS customer_country, i.product_id, product_name, category,
       quantity, unit_price, subtotal,
       if(i.order_id IS NULL, NULL, subtotal::DOUBLE)
           / nullif(sum(subtotal) OVER (PARTITION BY i.order_id), 0)::DOUBLE AS share_of_order
FROM {_ITEMS} AS i
LEFT JOIN silver_orders AS o USING (order_id)
LEFT JOIN silver_customers USING (customer_id)
LEFT JOIN silver_products USING (product_id)
"""

PRODUCT_SALES = f"""
SELECT *, row_number() OVER best AS revenue_rank,
       (sum(revenue) OVER best)::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM (SELECT product_id, product_name, coalesce(sum(quantity), 0)::BIGINT AS units,
             {total("subtotal")} AS revenue, count(DISTINCT order_id) AS order_count,
             count(DISTINCT customer_id) AS buyers
      FROM silver_products
      LEFT JOIN (FROM {_ITEMS} JOIN {_SALES} USING (order_id)) USING (product_id)
      GROUP BY ALL)
WINDOW best AS (ORDER BY revenue DESC, product_id)
"""

TOP_PRODUCTS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_month, category
                                 ORDER BY revenue DESC, product_id)::INTEGER AS sales_rank
    FROM (SELECT order_month, {label("category")} AS category, product_id,
                 {total("subtotal")} AS revenue
          FROM {_ITEMS} JOIN {_SALES} USING (order_id) JOIN silver_products USING (product_id)
          WHERE order_date IS NOT NULL GROUP BY ALL))
SELECT r.order_month, r.category, r.sales_rank, r.product_id, r.revenue,
       earlier.sales_rank AS previous_rank
FROM ranked AS r
LEFT JOIN ranked AS earlier
    ON earlier.product_id = r.product_id AND earlier.order_month + INTERVAL 1 MONTH = r.order_month
WHERE r.sales_rank <= 5
"""

INVENTORY_POSITION = f"""
SELECT product_id, p.product_id IS NOT NULL AS in_catalog, count(inventory_id) AS inventory_rows,
       coalesce(sum(quantity), 0)::BIGINT AS on_hand, stock AS catalog_stock,
       on_hand - stock AS stock_difference, price,
       (on_hand::DECIMAL(20, 0) * price)::DECIMAL(38, 2) AS stock_value
FROM (SELECT product_id, stock, {money("price")} AS price FROM {merged(PRODUCTS)}) AS p
FULL JOIN {merged(INVENTORY)} USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id, in_catalog, stock, price
"""

STOCK_COVER = f"""
WITH sold AS (
    SELECT product_id, sum(quantity)::BIGINT AS units_sold
    FROM {merged(ORDER_ITEMS)} JOIN {merged(ORDERS)} USING (order_id)
    WHERE {NOT_CANCELLED} AND product_id IS NOT NULL
      AND (SELECT epoch_us(max(kafka_timestamp)) FROM bronze_orders) - order_date
          BETWEEN 0 AND 28 * 86400000000 - 1
    GROUP BY product_id HAVING units_sold > 0)
SELECT product_id, units_sold, coalesce(sum(quantity), 0)::BIGINT AS on_hand,
       greatest(on_hand, 0) / (units_sold / 28) AS days_of_cover,
       greatest(ceil(units_sold * 14 / 28)::BIGINT - on_hand, 0) AS reorder_units
FROM sold LEFT JOIN {merged(INVENTORY)} USING (product_id)
GROUP BY product_id, units_sold
"""

DOUBLE_CHARGES = f"""
SELECT payment_id, order_id, amount, make_timestamp(p.paid_at) AS paid_at,
       lag(payment_id) OVER alike AS earlier_payment_id,
       (p.paid_at - lag(p.paid_at) OVER alike) // 1000000 AS seconds_apart
FROM {_PAYMENTS} AS p
WHERE {label("payment_status")} = 'paid' AND amount > 0
  AND order_id IS NOT NULL AND p.paid_at IS NOT NULL
WINDOW alike AS (PARTITION BY order_id, amount ORDER BY p.paid_at, payment_id)
QUALIFY p.paid_at - lag(p.paid_at) OVER alike <= 600000000
"""

CUSTOMER_LIFETIME_VALUE = f"""
SELECT customer_id, count(*) FILTER (stands) AS order_count,
       count(*) FILTER (NOT stands) AS cancelled_orders,
       {total("if(stands, total_amount, NULL)")} AS ordered_amount, {total("paid")} AS net_paid,
       make_timestamp(min(order_date) FILTER (stands)) AS first_order_at,
       make_timestamp(max(order_date) FILTER (stands)) AS last_order_at
FROM silver_customers
LEFT JOIN (SELECT *, {NOT_CANCELLED} AS stands FROM {_ORDERS}) USING (customer_id)
LEFT JOIN (SELECT order_id, sum(amount) AS paid FROM {_PAYMENTS}
           WHERE paid_at IS NOT NULL GROUP BY order_id) USING (order_id)
GROUP BY customer_id
"""

DAILY_SALES = f"""
SELECT *,
       (sum(revenue) OVER (ORDER BY sales_date RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(25, 2)
           AS revenue_7d,
       (sum(revenue) OVER (PARTITION BY date_trunc('month', sales_date)
                           ORDER BY sales_date))::DECIMAL(25, 2) AS revenue_month_to_date
FROM (SELECT sales_date, count(*) AS order_count, count(DISTINCT customer_id) AS buyers,
             count(DISTINCT customer_id) FILTER (sales_date = first_date) AS new_buyers,
             {total("total_amount")} AS revenue
      FROM (SELECT *, min(sales_date) OVER (PARTITION BY customer_id) AS first_date
            FROM {_SALES} WHERE order_date IS NOT NULL)
      GROUP BY sales_date)
"""

SALES_CUBE = f"""
SELECT grouping(order_month, country, category)::INTEGER AS rollup_level,
       order_month, country, category, coalesce(sum(quantity), 0)::BIGINT AS units,
       {total("subtotal")} AS revenue, count(DISTINCT order_id) AS order_count
FROM (SELECT order_month, {label("country")} AS country, {label("category")} AS category,
             quantity, subtotal, order_id
      FROM {_ITEMS} JOIN {_SALES} USING (order_id)
      LEFT JOIN silver_customers USING (customer_id)
      LEFT JOIN silver_products USING (product_id))
GROUP BY CUBE (order_month, country, category) HAVING count(*) > 0
"""

COHORT_RETENTION = f"""
WITH buyers AS (FROM {_SALES} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (
    SELECT customer_id, min(order_month) AS cohort_month,
           count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM buyers GROUP BY customer_id)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention
FROM buyers JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3
"""


def _quintile_sql(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INTEGER"


CUSTOMER_RFM = f"""
SELECT *, {_quintile_sql("recency_days DESC")} AS r_score, {_quintile_sql("frequency")} AS f_score,
       {_quintile_sql("monetary")} AS m_score
FROM (SELECT customer_id, (max(max(sales_date)) OVER () - max(sales_date))::INTEGER AS recency_days,
             count(*) AS frequency, {total("total_amount")} AS monetary
      FROM {_SALES} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
      GROUP BY customer_id)
"""

_BASKET_ITEMS = """(
    SELECT DISTINCT order_id, product_id FROM silver_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL)"""

PRODUCT_PAIRS = f"""
WITH m AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM {_BASKET_ITEMS})
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
       count(*) * (SELECT count(DISTINCT order_id) FROM m) / (a.baskets * b.baskets) AS lift
FROM m AS a JOIN m AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE subsets AS (
    SELECT order_id, [product_id] AS product_ids FROM {_BASKET_ITEMS}
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM subsets JOIN {_BASKET_ITEMS} USING (order_id)
    WHERE product_id > product_ids[-1] AND len(product_ids) < 4),
frequent AS (
    SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS baskets
    FROM subsets WHERE set_size > 1 GROUP BY product_ids HAVING count(*) >= 5)
SELECT *, NOT EXISTS (
    FROM frequent AS larger
    WHERE larger.set_size > f.set_size AND list_has_all(larger.product_ids, f.product_ids)
) AS maximal
FROM frequent AS f
"""

_IS_ORPHAN = "(order_id IN (SELECT order_id FROM silver_orders)) IS NOT TRUE"
_GATE_CHECKS = " UNION ALL ".join(
    f"""
    SELECT '{check_name}' AS check_name, count(*) AS checked_rows,
           count(*) FILTER (fails) AS failed_rows
    FROM (SELECT {failure_condition} AS fails FROM silver_{table_name})"""
    for check_name, table_name, failure_condition in [
        ("customer_fields", "customers", "first_name || last_name || email IS NULL"),
        ("customer_email", "customers", "count(email) OVER (PARTITION BY email) > 1"),
        (
            "order_customer",
            "orders",
            "(customer_id IN (SELECT customer_id FROM silver_customers)) IS NOT TRUE",
        ),
        ("order_status", "orders", "status IS NULL"),
        ("order_total", "orders", f"{money('total_amount')} IS NULL"),
        ("payment_order", "payments", _IS_ORPHAN),
        ("payment_amount", "payments", f"{money('amount')} IS NULL"),
        ("item_order", "order_items", _IS_ORPHAN),
        ("item_product", "order_items", "product_id IS NULL"),
    ]
)

QUALITY_GATE_RUNS = f"""
SELECT *, bool_and(passed) OVER (PARTITION BY limit_percent) AS published,
       if(published, (SELECT count(*) FROM ({ORDER_SUMMARY})), NULL) AS gold_rows
FROM (SELECT *, 100 * failed_rows <= limit_percent * checked_rows AS passed
      FROM (SELECT unnest([1, 10]) AS limit_percent, * FROM ({_GATE_CHECKS})))
"""
