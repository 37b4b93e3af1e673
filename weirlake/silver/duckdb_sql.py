"""DuckDB reference queries defining the expected output of the silver jobs."""

from weirlake.bronze.duckdb_sql import rejection_reasons_sql
from weirlake.duckdb_sql import (
    NEWEST_FIRST,
    differing_columns_sql,
    union_tables_sql,
    latest_events_sql,
    merged,
    messages,
    money,
    row_json,
    valid_events_sql,
    combined_log_sql,
)
from weirlake.silver.evolution import LOYALTY_CUSTOMERS
from weirlake.tables import ORDERS, PRODUCTS, TableSpec


def _records_sql(spec: TableSpec, where: str = "true", log: str | None = None) -> str:
    return f"""(
        SELECT {spec.key} AS record_key, {row_json("record")} AS row_json, record
        FROM (SELECT {", ".join(spec.columns)} FROM {merged(spec, where, log)}) AS record)"""


MERGED_ROWS = f"SELECT * EXCLUDE (record) FROM {union_tables_sql(_records_sql)}"

CUSTOMERS_FROM_LOG = f"""
SELECT after.*, event_timestamp
FROM (SELECT *, if(operation = 'd', before.customer_id, after.customer_id) AS record_key
      FROM bronze_customers WHERE operation IN ('c', 'u', 'r', 'd') AND record_key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY {NEWEST_FIRST}) = 1)
WHERE operation <> 'd'
"""

LOOKED_UP_CUSTOMER = f"""
SELECT customer_id, first_name, city, event_timestamp
FROM ({CUSTOMERS_FROM_LOG}) WHERE customer_id = 9
"""

LATEST_INVENTORY_EVENTS = f"""
SELECT inventory_id, operation, event_timestamp, kafka_partition, kafka_offset,
       after.product_id, after.quantity, count(*) OVER (PARTITION BY inventory_id) AS event_count
FROM (SELECT DISTINCT *, coalesce(after.inventory_id, before.inventory_id) AS inventory_id
      FROM bronze_inventory)
WHERE inventory_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY {NEWEST_FIRST}) = 1
"""

TYPED_PRODUCTS = f"""
SELECT product_id, product_name, category, {money("p.price")} AS price, stock,
       make_timestamp(created_at) AS created_at, make_timestamp(updated_at) AS updated_at,
       p.price IS NOT NULL AND {money("p.price")} IS NULL AS price_undecodable
FROM silver_products AS p
"""

REBUILT_PRODUCTS = f"""
SELECT after.*, operation, event_timestamp, kafka_partition, kafka_offset
FROM {latest_events_sql(PRODUCTS)} WHERE operation <> 'd'
"""

ORDER_MERGE_ACTIONS = f"""
SELECT record_key AS order_id,
       CASE WHEN operation = 'd' THEN if(s.order_id IS NULL, 'noop', 'delete')
            WHEN s.order_id IS NULL THEN 'insert'
            WHEN {differing_columns_sql("s", "after", ORDERS)} = [] THEN 'unchanged'
            ELSE 'update' END AS action,
       if(action = 'update', {differing_columns_sql("s", "after", ORDERS)}, []) AS changed_columns,
       s.status AS old_status, if(operation = 'd', NULL, after.status) AS new_status
FROM {latest_events_sql(ORDERS)} LEFT JOIN silver_orders AS s ON s.order_id = record_key
"""

FINAL_DELETES = "FROM " + union_tables_sql(lambda spec: f"""
    SELECT record_key, event_timestamp, kafka_partition, kafka_offset,
           count(*) FILTER (operation <> 'd') OVER (PARTITION BY record_key) AS earlier_upserts
    FROM {valid_events_sql(spec)}
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY {NEWEST_FIRST}) = 1
        AND operation = 'd'""")

WIDENED_CUSTOMERS = f"""
SELECT {", ".join(LOYALTY_CUSTOMERS.columns)}
FROM {merged(LOYALTY_CUSTOMERS, log=combined_log_sql(LOYALTY_CUSTOMERS))}
"""

VERSION_CHANGES = "FROM " + union_tables_sql(lambda spec: f"""
    SELECT record_key,
           CASE WHEN a.record IS NULL THEN 'insert' WHEN b.record IS NULL THEN 'delete'
                ELSE 'update' END AS change_type,
           if(change_type = 'update', {differing_columns_sql("a.record", "b.record", spec)}, [])
               AS changed_columns,
           a.row_json AS old_json, b.row_json AS new_json
    FROM {_records_sql(spec, "epoch_us(processed_at) < epoch_us(TIMESTAMP '2024-10-08')")} AS a
    FULL JOIN {_records_sql(spec)} AS b USING (record_key)
    WHERE a.row_json IS DISTINCT FROM b.row_json""")

UNCONFIRMED_RECORDS = "FROM " + union_tables_sql(lambda spec: f"""
    WITH recent AS (
        SELECT *, TRY_CAST(kafka_key AS JSON)->'{spec.key}' AS named FROM bronze_{spec.name}
        WHERE epoch_us(kafka_timestamp) >= epoch_us(TIMESTAMP '2024-10-08 13:05:00')),
    mentioned AS (
        SELECT unnest([before.{spec.key}, after.{spec.key},
                       if(json_type(named) LIKE '%BIGINT', TRY_CAST(named AS BIGINT), NULL)])
                   AS record_key
        FROM recent),
    unconfirmed AS (
        SELECT *, 10 * count(*) OVER () <= records
                  AND EXISTS (FROM recent WHERE operation = 'r') AS is_whole
        FROM (SELECT *, count(*) OVER () AS records FROM {_records_sql(spec)})
        ANTI JOIN mentioned USING (record_key))
    SELECT record_key, row_json, if(is_whole, 'removed', 'held') AS action,
           records - if(is_whole, count(*) OVER (), 0) AS rows_after
    FROM unconfirmed""")

REPLAYED_RECORDS = f"""
WITH in_range AS MATERIALIZED (
    FROM {messages()} WINDOW span AS (PARTITION BY topic, kafka_partition)
    QUALIFY least(kafka_offset - min(kafka_offset) OVER span,
                  max(kafka_offset) OVER span - kafka_offset)
            >= (max(kafka_offset) OVER span - min(kafka_offset) OVER span) // 4)
FROM """ + union_tables_sql(
    lambda spec: f"""
    WITH log AS MATERIALIZED {combined_log_sql(spec, "in_range")}
    SELECT record_key, replayed_events,
           CASE WHEN processed_at IS NOT NULL THEN 'stale' WHEN operation = 'd' THEN 'deleted'
                ELSE 'upserted' END AS outcome, row_json
    FROM (SELECT record_key, count(*) AS replayed_events
          FROM {valid_events_sql(spec, "processed_at IS NULL", "log")} GROUP BY record_key)
    JOIN {latest_events_sql(spec, log="log")} USING (record_key)
    LEFT JOIN {_records_sql(spec, log="log")} USING (record_key)"""
)

_REDRIVEN_EVENTS = union_tables_sql(lambda spec: f"""
    WITH log AS MATERIALIZED {combined_log_sql(spec, "acceptable")}
    SELECT e.topic, e.kafka_partition, e.kafka_offset, record_key, row_json,
           last.processed_at IS NULL AND last.kafka_partition = e.kafka_partition
               AND last.kafka_offset = e.kafka_offset AS decides
    FROM {valid_events_sql(spec, "processed_at IS NULL", "log")} AS e
    SEMI JOIN repairs USING (topic, kafka_partition, kafka_offset)
    JOIN {latest_events_sql(spec, log="log")} AS last USING (record_key)
    LEFT JOIN {_records_sql(spec, log="log")} USING (record_key)""")

REDRIVE_OUTCOMES = f"""
WITH dead AS MATERIALIZED (
    SELECT topic, kafka_partition, kafka_offset
    FROM {rejection_reasons_sql("cdc_messages")} WHERE reason IS NOT NULL),
repairs AS MATERIALIZED (
    FROM dead_letter_repairs SEMI JOIN dead USING (topic, kafka_partition, kafka_offset)
    QUALIFY repair_id = max(repair_id) OVER (PARTITION BY topic, kafka_partition, kafka_offset)),
patched AS (
    SELECT * REPLACE (if(repair_id IS NULL, kafka_value, repaired_value) AS kafka_value)
    FROM cdc_messages LEFT JOIN repairs USING (topic, kafka_partition, kafka_offset)),
retried AS MATERIALIZED (SELECT *, NULL::BLOB AS kafka_key FROM {rejection_reasons_sql("patched")}),
acceptable AS MATERIALIZED {messages(source="(FROM retried WHERE reason IS NULL)")}
SELECT topic, kafka_partition, kafka_offset, repair_id,
       CASE WHEN repair_id IS NULL THEN 'unrepaired' WHEN reason IS NOT NULL THEN 'rejected'
            WHEN decides THEN 'applied' ELSE 'superseded' END AS outcome,
       reason, record_key, row_json
FROM dead JOIN retried USING (topic, kafka_partition, kafka_offset)
LEFT JOIN repairs USING (topic, kafka_partition, kafka_offset)
LEFT JOIN {_REDRIVEN_EVENTS} USING (topic, kafka_partition, kafka_offset)
"""
