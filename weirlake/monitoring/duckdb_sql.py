"""DuckDB reference queries for the monitoring jobs that return exact results."""

from weirlake.duckdb_sql import union_tables_sql, event_field_sql, messages, utc
from weirlake.tables import FieldKind

_BRONZE_ROWS_SQL = union_tables_sql(
    lambda spec: f"SELECT * EXCLUDE (before, after) FROM bronze_{spec.name}"
)

HOURLY_METRICS = f"""
SELECT table_name, date_trunc('hour', {utc("processed_at")}) AS landing_hour,
       sum(copies)::BIGINT AS landed_rows, count(DISTINCT processed_at) AS batches,
       count(*) AS events, count(*) FILTER (operation = 'c') AS creates,
       count(*) FILTER (operation = 'u') AS updates, count(*) FILTER (operation = 'd') AS deletes,
       count(*) FILTER (operation = 'r') AS snapshot_reads,
       count(*) FILTER (coalesce(operation, '') NOT IN ('c', 'u', 'd', 'r')) AS other_events,
       max(epoch_us(processed_at) // 1000 - event_timestamp) AS max_lag_ms
FROM (SELECT *, count(*) AS copies FROM {_BRONZE_ROWS_SQL} GROUP BY ALL) GROUP BY ALL
"""

VOLUME_ANOMALIES = f"""
WITH busy AS (
    SELECT table_name, date_trunc('hour', {utc("kafka_timestamp")}) AS hour_start,
           count(DISTINCT (kafka_partition, kafka_offset)) AS events
    FROM {_BRONZE_ROWS_SQL} GROUP BY ALL),
hours AS (
    SELECT table_name, hour_start, coalesce(events, 0) AS events
    FROM (SELECT table_name,
                 unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
                     AS hour_start
          FROM busy GROUP BY table_name)
    LEFT JOIN busy USING (table_name, hour_start)),
usual AS (
    SELECT *, median(events) OVER (PARTITION BY table_name, hour(hour_start)) AS usual_events
    FROM hours)
SELECT *,
       median(abs(events - usual_events)) OVER (PARTITION BY table_name, hour(hour_start))
           AS usual_deviation,
       CASE WHEN events - usual_events > 4 * greatest(usual_deviation, 1) THEN 'high'
            WHEN usual_events - events > 4 * greatest(usual_deviation, 1) THEN 'low'
            ELSE 'normal' END AS verdict
FROM usual
"""

BACKLOG = f"""
SELECT topic, kafka_partition, landed_offset, max(kafka_offset) AS end_offset,
       count(kafka_offset) FILTER (pending) AS pending_messages,
       coalesce(sum(octet_length(kafka_value)) FILTER (pending), 0)::BIGINT AS pending_bytes,
       {utc("min(kafka_timestamp) FILTER (pending)")} AS oldest_pending
FROM (SELECT *, kafka_offset > landed_offset OR landed_offset IS NULL AS pending
      FROM cdc_messages
      FULL JOIN (SELECT topic, kafka_partition, max(kafka_offset) AS landed_offset
                 FROM {_BRONZE_ROWS_SQL} GROUP BY ALL) USING (topic, kafka_partition))
WHERE starts_with(topic, 'shop.public.') GROUP BY ALL
"""

OFFSET_GAPS = f"""
WITH present AS (
    SELECT topic, kafka_partition, kafka_offset, {utc("min(kafka_timestamp)")} AS seen
    FROM (SELECT * EXCLUDE (kafka_key) FROM {_BRONZE_ROWS_SQL} UNION ALL BY NAME FROM cdc_messages)
    GROUP BY ALL)
SELECT topic, kafka_partition, lag(kafka_offset) OVER arrival + 1 AS first_missing,
       kafka_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count,
       lag(seen) OVER arrival AS time_before, seen AS time_after
FROM present WINDOW arrival AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0
"""

SILENCES = f"""
WITH arrivals AS (SELECT topic, {utc("kafka_timestamp")} AS seen FROM cdc_messages),
quiet AS (
    SELECT topic, lag(seen) OVER (PARTITION BY topic ORDER BY seen) AS silent_from,
           seen AS silent_until
    FROM arrivals QUALIFY silent_until > silent_from + INTERVAL 30 MINUTES)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
       (SELECT count(*) FROM arrivals WHERE topic = '__heartbeat.shop'
           AND silent_from < seen AND seen < silent_until) AS heartbeats
FROM quiet
"""

TRANSACTIONS = f"""
WITH changes AS (
    SELECT {event_field_sql("source.txId", FieldKind.ID)} AS transaction_id, table_name, kafka_key, kafka_value,
           {event_field_sql("source.ts_ms", FieldKind.TIME)} AS commit_ms, count(*) AS deliveries,
           {utc("min(kafka_timestamp)")} AS arrival
    FROM {messages()} WHERE {event_field_sql("op", FieldKind.TEXT)} IN ('c', 'u', 'd') GROUP BY ALL)
SELECT transaction_id, sum(deliveries)::BIGINT AS messages, count(*) AS changes,
       list_sort(list(DISTINCT table_name)) AS table_names, min(commit_ms) AS commit_ms,
       min(arrival) AS first_arrival, max(arrival) AS complete_at
FROM changes WHERE transaction_id IS NOT NULL GROUP BY transaction_id
"""
