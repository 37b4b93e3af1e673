"""DuckDB reference queries defining the expected output of the data quality jobs."""

from weirlake.duckdb_sql import (
    OLDEST_FIRST,
    SILVER_TABLES,
    differing_columns_sql,
    union_tables_sql,
    label,
    event_field_sql,
    merged,
    messages,
    money,
    timestamped_events_sql,
    valid_events_sql,
    utc,
)
from weirlake.tables import ALL_TABLES, CUSTOMERS, ORDERS, FieldKind, TableSpec

_RECORD_WINDOW = f"(PARTITION BY record_key ORDER BY {OLDEST_FIRST})"


def _rule_results_sql(spec: TableSpec) -> str:
    rules = [
        (f.name, "not_null", f"{f.name} IS NULL") for f in spec.fields if f.required
    ]
    rules += [
        (f.name, "max_length", f"length({f.name}) > {f.max_length}")
        for f in spec.fields
        if f.max_length
    ]
    rules += [
        (name, "money", f"{name} IS NOT NULL AND {money(name)} IS NULL")
        for name in spec.columns_of(FieldKind.MONEY)
    ]
    return " UNION ALL ".join(f"""
        SELECT '{column}' AS column_name, '{rule}' AS rule, count(*) AS checked_rows,
               count(*) FILTER ({failure_condition}) AS failed_rows,
               min({spec.key}) FILTER ({failure_condition}) AS first_failed_id
        FROM silver_{spec.name}""" for column, rule, failure_condition in rules)


COLUMN_RULE_REPORT = "FROM " + union_tables_sql(_rule_results_sql, SILVER_TABLES)

ORPHANS = " UNION ALL ".join(
    f"""
    SELECT '{spec.name}' AS child_table, {spec.key} AS child_id, '{field.name}' AS column_name,
           {field.name} AS missing_id,
           count(*) OVER (PARTITION BY {field.name}) AS orphans_of_parent
    FROM silver_{spec.name} ANTI JOIN silver_{field.parent} USING ({field.name})
    WHERE {field.name} IS NOT NULL"""
    for spec in SILVER_TABLES
    for field in spec.fields
    if field.parent
)

ORDER_TOTAL_FINDINGS = f"""
WITH lines AS (
    SELECT order_item_id, order_id, quantity::DECIMAL(20, 0) * {money("unit_price")} AS due,
           {money("subtotal")} AS charged
    FROM silver_order_items),
sums AS (
    SELECT order_id, {money("total_amount")} AS total_amount,
           sum(charged)::DECIMAL(25, 2) AS lines_total, count(order_item_id) AS line_count,
           count(*) FILTER (due <> charged) AS bad_lines,
           bool_or(due IS NULL OR charged IS NULL) AS unknown_line
    FROM silver_orders LEFT JOIN lines USING (order_id) GROUP BY ALL)
SELECT order_id,
       CASE WHEN line_count = 0 THEN 'no_lines'
            WHEN total_amount IS NULL OR unknown_line THEN 'unknown_amount'
            WHEN bad_lines > 0 THEN 'line_mismatch'
            WHEN total_amount <> lines_total THEN 'total_mismatch' END AS finding,
       total_amount, lines_total, line_count, bad_lines
FROM sums WHERE finding IS NOT NULL
"""

DUPLICATE_EMAILS = f"""
SELECT customer_id, {label("email")} AS normal_email,
       count(*) OVER (PARTITION BY normal_email) AS accounts,
       count(*) OVER (PARTITION BY email) > 1 AS exact_duplicate,
       first_value(customer_id) OVER (
           PARTITION BY normal_email ORDER BY updated_at DESC NULLS LAST, customer_id DESC
       ) AS newest_customer_id
FROM silver_customers WHERE normal_email <> '' QUALIFY accounts > 1
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE seen AS (
    SELECT DISTINCT customer_id, nullif({label("email")}, '') AS email
    FROM (FROM silver_customers UNION ALL SELECT after.* FROM bronze_customers)
    WHERE customer_id IS NOT NULL),
reach AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM seen
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN seen AS a ON a.customer_id = reach.other JOIN seen AS b USING (email))
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""

OPERATION_SEQUENCES = "FROM " + union_tables_sql(lambda spec: f"""
    SELECT previous_operation, operation, count(*) AS events, count(DISTINCT record_key) AS records,
           min(record_key) AS example_key,
           previous_operation || operation IN ('cc', 'uc', 'rc', 'du', 'dd') AS suspicious
    FROM (SELECT *, lag(operation, 1, 'none') OVER {_RECORD_WINDOW} AS previous_operation
          FROM {valid_events_sql(spec)})
    GROUP BY 1, 2""")

STALE_EVENTS = "FROM " + union_tables_sql(lambda spec: f"""
    SELECT e.kafka_partition, e.kafka_offset, e.record_key, e.operation, e.event_timestamp,
           max(o.event_timestamp) - e.event_timestamp AS behind_ms,
           bool_or(o.operation = 'd') AS after_delete
    FROM {timestamped_events_sql(spec)} AS e JOIN {timestamped_events_sql(spec)} AS o USING (record_key, kafka_partition)
    WHERE o.kafka_offset < e.kafka_offset AND o.event_timestamp > e.event_timestamp
    GROUP BY 1, 2, 3, 4, 5""")

KEY_CONFLICTS = "FROM " + union_tables_sql(lambda spec: f"""
    SELECT DISTINCT kafka_partition, kafka_offset, operation,
           {event_field_sql(spec.key, FieldKind.ID)} AS message_id,
           before.{spec.key} AS before_id, after.{spec.key} AS after_id,
           CASE WHEN before_id IS NULL AND after_id IS NULL THEN 'no_image_id'
                WHEN before_id <> after_id THEN 'image_ids_differ'
                WHEN if(operation = 'd', before_id, after_id) IS NULL THEN 'wrong_side'
                WHEN message_id IS NULL THEN 'no_message_id'
                WHEN message_id <> coalesce(after_id, before_id) THEN 'message_id_differs'
           END AS problem
    FROM (SELECT *, TRY_CAST(kafka_key AS JSON) AS event FROM bronze_{spec.name})
    WHERE problem IS NOT NULL""")

BEFORE_IMAGE_BREAKS = f"""
WITH firsts AS (
    FROM {timestamped_events_sql(ORDERS)} QUALIFY row_number() OVER (
        PARTITION BY operation, event_timestamp, before, after ORDER BY {OLDEST_FIRST}) = 1),
chained AS (
    SELECT *, lag(if(operation = 'd', NULL, after)) OVER {_RECORD_WINDOW} AS known,
           lag(kafka_offset) OVER {_RECORD_WINDOW} AS previous_offset
    FROM firsts)
SELECT kafka_partition, kafka_offset, record_key AS order_id, previous_offset,
       {differing_columns_sql("before", "known", ORDERS)} AS differing_columns
FROM chained
WHERE operation = 'u' AND before IS NOT NULL AND known IS NOT NULL AND differing_columns <> []
"""

_SNAPSHOT_READS = valid_events_sql(CUSTOMERS, "operation = 'r'")

SNAPSHOT_DIFFERENCES = f"""
WITH cut AS (SELECT min(event_timestamp) FROM {_SNAPSHOT_READS}),
seen AS (SELECT after.* FROM {_SNAPSHOT_READS} QUALIFY row_number() OVER {_RECORD_WINDOW} = 1),
kept AS {merged(CUSTOMERS, "operation <> 'r' AND event_timestamp < (FROM cut)")}
SELECT customer_id,
       CASE WHEN seen.customer_id IS NULL THEN 'not_in_snapshot'
            WHEN kept.customer_id IS NULL THEN 'not_in_state' ELSE 'differs' END AS finding,
       if(finding = 'differs', {differing_columns_sql("kept", "seen", CUSTOMERS)}, []) AS differing_columns
FROM kept FULL JOIN seen USING (customer_id)
WHERE (FROM cut) IS NOT NULL AND (finding <> 'differs' OR differing_columns <> [])
"""

_DECLARED_FIELDS = ", ".join(
    str(
        (
            spec.name,
            field.name,
            "string" if field.kind in (FieldKind.TEXT, FieldKind.MONEY) else "number",
        )
    )
    for spec in ALL_TABLES
    for field in spec.fields
)

SCHEMA_DRIFT = f"""
SELECT table_name, field_name,
       CASE json_type(image->field_name)
           WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       CASE WHEN declared IS NULL THEN 'new_field'
            WHEN json_type IN ('null', declared) THEN 'none' ELSE 'wrong_type' END AS drift,
       count(*) AS messages, {utc("min(kafka_timestamp)")} AS first_seen,
       {utc("max(kafka_timestamp)")} AS last_seen
FROM (SELECT *, event->'after' AS image, unnest(json_keys(event, 'after')) AS field_name
      FROM {messages()})
LEFT JOIN (VALUES {_DECLARED_FIELDS}) AS d(table_name, field_name, declared) USING (table_name, field_name)
GROUP BY 1, 2, 3, declared
"""

PARTITION_MOVES = "FROM " + union_tables_sql(lambda spec: f"""
    WITH spans AS (
        SELECT record_key, kafka_partition,
               make_timestamp(1000 * min(event_timestamp)) AS first_event_at,
               make_timestamp(1000 * max(event_timestamp)) AS last_event_at,
               count(*) OVER (PARTITION BY record_key) AS partitions
        FROM {timestamped_events_sql(spec)} GROUP BY record_key, kafka_partition)
    SELECT kafka_partition, count(*) AS records, count(*) FILTER (partitions > 1) AS moved_records,
           count(*) FILTER (EXISTS (
               FROM spans AS o
               WHERE o.record_key = s.record_key AND o.last_event_at >= s.first_event_at
                 AND (o.first_event_at, o.kafka_partition) < (s.first_event_at, s.kafka_partition)
           )) AS overlapping_records,
           min(record_key) FILTER (partitions > 1) AS example_key
    FROM spans AS s GROUP BY kafka_partition""")

LATE_PARENTS = " UNION ALL ".join(
    f"""
    SELECT '{spec.name}' AS child_table, c.after.{spec.key} AS child_id,
           '{field.name}' AS column_name, c.after.{field.name} AS parent_id,
           {utc("min(c.processed_at)")} AS child_landed_at,
           {utc("min(p.processed_at)")} AS parent_landed_at,
           (epoch_us(parent_landed_at) - epoch_us(child_landed_at)) // 1000000 AS wait_seconds
    FROM bronze_{spec.name} AS c
    JOIN bronze_{field.parent} AS p ON p.after.{field.name} = c.after.{field.name}
    WHERE c.operation IN ('c', 'u', 'r') AND p.operation IN ('c', 'u', 'r') AND child_id IS NOT NULL
      AND parent_id NOT IN (SELECT {field.name} FROM silver_{field.parent})
    GROUP BY child_id, parent_id HAVING child_landed_at < parent_landed_at"""
    for spec in ALL_TABLES
    for field in spec.references
)


def _serialize_row_sql(spec: TableSpec) -> str:
    values = [
        money(f.name) if f.kind is FieldKind.MONEY else f.name for f in spec.fields
    ]
    return " || ".join(
        f"coalesce(length(({v})::VARCHAR) || ':' || ({v}), '-')" for v in values
    )


RANGE_CHECKSUMS = "FROM " + union_tables_sql(
    lambda spec: f"""
    SELECT (({spec.key}::HUGEINT - if({spec.key} < 0, 999, 0)) // 1000)::BIGINT AS id_range,
           count(*) AS row_count,
           bit_xor(('0x' || md5({_serialize_row_sql(spec)})[:15])::BIGINT) AS checksum
    FROM silver_{spec.name} GROUP BY id_range""",
    SILVER_TABLES,
)
