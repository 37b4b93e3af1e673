"""DuckDB reference queries for the bronze jobs. Ingestion timestamps are excluded."""

from weirlake.duckdb_sql import (
    union_tables_sql,
    bronze_rows_sql,
    latest_events_sql,
    event_field_sql,
    messages,
    money,
    row_json,
    utc,
)
from weirlake.tables import CUSTOMERS, ORDERS, FieldKind, TableSpec

_JSON_IMAGES = f"{row_json('before')} AS before_json, {row_json('after')} AS after_json"

INGESTED_EVENTS = "FROM " + union_tables_sql(
    lambda spec: f"""
    SELECT kafka_key, {_JSON_IMAGES}, * EXCLUDE (kafka_key, before, after) FROM {bronze_rows_sql(spec)}"""
)

ENVELOPED_CUSTOMER_EVENTS = "FROM " + bronze_rows_sql(
    CUSTOMERS, messages("doc->'payload'")
)

FLAT_CUSTOMER_EVENTS = f"""
SELECT before, after, operation AS op, event_timestamp AS ts_ms
FROM {bronze_rows_sql(CUSTOMERS, messages("doc"))}
"""

CUSTOMER_TOPIC_FIELDS = f"""
SELECT kafka_partition, kafka_offset, doc->>'$.payload.op' AS operation,
       doc->>'$.payload.after.customer_id' AS customer_id, doc->>'$.payload.after.city' AS city
FROM {messages()} WHERE table_name = 'customers'
"""

CHANGE_FEED = "FROM " + union_tables_sql(
    lambda spec: f"""
    SELECT {_JSON_IMAGES}, operation, event_timestamp, kafka_offset FROM bronze_{spec.name}"""
)

BACKFILLED_ORDER_EVENTS = f"""
SELECT kafka_partition, kafka_offset, kafka_timestamp::DATE AS broker_date,
       operation, event_timestamp, before, after
FROM {bronze_rows_sql(ORDERS)}
WHERE kafka_timestamp >= '2024-11-26' AND kafka_timestamp < '2024-11-30'
"""


def _message_validation_sql(spec: TableSpec) -> str:
    amounts = [
        event_field_sql(f"after.{name}", FieldKind.MONEY)
        for name in spec.columns_of(FieldKind.MONEY)
    ]
    has_invalid_amount = (
        " OR ".join(f"{a} IS NOT NULL AND {money(a)} IS NULL" for a in amounts)
        or "false"
    )
    op = event_field_sql("op", FieldKind.TEXT)
    return f"""
    SELECT topic, kafka_partition, kafka_offset, {utc("kafka_timestamp")} AS kafka_timestamp,
           CASE WHEN coalesce(octet_length(kafka_value), 0) = 0 THEN 'empty_value'
                WHEN doc IS NULL THEN 'not_json_object'
                WHEN coalesce({op}, '') NOT IN ('c', 'u', 'd', 'r') THEN 'bad_operation'
                WHEN {event_field_sql(f"after.{spec.key}", FieldKind.ID)} IS NULL
                 AND ({op} <> 'd' OR {event_field_sql(f"before.{spec.key}", FieldKind.ID)} IS NULL)
                    THEN 'missing_key'
                WHEN {op} <> 'd' AND ({has_invalid_amount}) THEN 'bad_money'
           END AS reason, kafka_value
    FROM judged WHERE topic = '{spec.topic}'"""


def rejection_reasons_sql(source: str) -> str:
    return f"""(
        WITH judged AS {messages(source=source)}
        SELECT * EXCLUDE (table_name) FROM {union_tables_sql(_message_validation_sql)})"""


DEAD_LETTERS = f"FROM {rejection_reasons_sql('cdc_messages')} WHERE reason IS NOT NULL"

_BRONZE_METADATA = union_tables_sql(
    lambda spec: f"SELECT * EXCLUDE (before, after) FROM bronze_{spec.name}"
)

COMPACTED_ROW_COUNTS = f"""
SELECT table_name, {utc("processed_at")}::DATE AS landing_date, count(*) AS rows_before,
       count(DISTINCT (kafka_partition, kafka_offset)) AS rows_after,
       min(event_timestamp) AS min_event_timestamp, max(event_timestamp) AS max_event_timestamp
FROM {_BRONZE_METADATA} GROUP BY ALL
"""

RETAINED_EVENTS = "FROM " + union_tables_sql(lambda spec: f"""
    SELECT DISTINCT kafka_partition, kafka_offset,
           coalesce(after.{spec.key}, before.{spec.key}) AS record_key, operation,
           if(epoch_us(kafka_timestamp) >= horizon, 'recent', 'latest') AS kept_as
    FROM (SELECT *, max(epoch_us(kafka_timestamp)) OVER () - 168 * 3600000000 AS horizon
          FROM bronze_{spec.name})
    WHERE kept_as = 'recent' OR (kafka_partition, kafka_offset) IN (
        SELECT (kafka_partition, kafka_offset) FROM {latest_events_sql(spec)})""")


def _redacted_image_sql(image: str) -> str:
    pii_columns = CUSTOMERS.columns_of(FieldKind.TEXT)
    columns = CUSTOMERS.columns
    fields = [
        f"{c} := if(erased AND {c in pii_columns}, NULL, {image}.{c})" for c in columns
    ]
    return f"if({image} IS NULL, NULL, struct_pack({', '.join(fields)})) AS {image}"


ERASED_CUSTOMER_LOG = f"""
WITH gone AS (SELECT record_key FROM {latest_events_sql(CUSTOMERS)} WHERE operation = 'd')
SELECT kafka_partition, kafka_offset, operation, event_timestamp,
       {_redacted_image_sql("before")}, {_redacted_image_sql("after")}, erased
FROM (SELECT DISTINCT *, coalesce(before.customer_id IN (FROM gone)
                                  OR after.customer_id IN (FROM gone), false) AS erased
      FROM bronze_customers)
"""
