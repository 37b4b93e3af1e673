"""Reference DuckDB queries for every job that has an exact result."""

from tests.support import assert_matches_sql
from weirlake import bronze, gold, history, live, monitoring, plans, quality, silver
from weirlake.bronze import duckdb_sql as bronze_sql
from weirlake.gold import duckdb_sql as gold_sql
from weirlake.history import duckdb_sql as history_sql
from weirlake.live import duckdb_sql as live_sql
from weirlake.monitoring import duckdb_sql as monitoring_sql
from weirlake.plans import duckdb_sql as plans_sql
from weirlake.quality import duckdb_sql as quality_sql
from weirlake.silver import duckdb_sql as silver_sql

REFERENCE_QUERIES = {
    bronze.backfill_orders_range: bronze_sql.BACKFILLED_ORDER_EVENTS,
    bronze.bronze_compact_files: bronze_sql.COMPACTED_ROW_COUNTS,
    bronze.bronze_ingest_all: bronze_sql.INGESTED_EVENTS,
    bronze.bronze_ingest_customers: bronze_sql.ENVELOPED_CUSTOMER_EVENTS,
    bronze.bronze_ingest_customers_flat: bronze_sql.FLAT_CUSTOMER_EVENTS,
    bronze.change_log_retention: bronze_sql.RETAINED_EVENTS,
    bronze.customer_erasure: bronze_sql.ERASED_CUSTOMER_LOG,
    bronze.dead_letter_messages: bronze_sql.DEAD_LETTERS,
    bronze.topic_peek_customers: bronze_sql.CUSTOMER_TOPIC_FIELDS,
    bronze.union_change_feed: bronze_sql.CHANGE_FEED,
    silver.customer_lookup: silver_sql.LOOKED_UP_CUSTOMER,
    silver.dead_letter_redrive: silver_sql.REDRIVE_OUTCOMES,
    silver.deleted_record_keys: silver_sql.FINAL_DELETES,
    silver.latest_event_per_key: silver_sql.LATEST_INVENTORY_EVENTS,
    silver.merge_actions_orders: silver_sql.ORDER_MERGE_ACTIONS,
    silver.schema_evolution_customers: silver_sql.WIDENED_CUSTOMERS,
    silver.silver_merge_all: silver_sql.MERGED_ROWS,
    silver.silver_merge_customers: silver_sql.CUSTOMERS_FROM_LOG,
    silver.silver_rebuild_products: silver_sql.REBUILT_PRODUCTS,
    silver.silver_replay_offsets: silver_sql.REPLAYED_RECORDS,
    silver.silver_snapshot_resync: silver_sql.UNCONFIRMED_RECORDS,
    silver.silver_version_changes: silver_sql.VERSION_CHANGES,
    silver.silver_typed_products: silver_sql.TYPED_PRODUCTS,
    gold.frequent_product_sets: gold_sql.FREQUENT_PRODUCT_SETS,
    gold.gold_cohort_retention: gold_sql.COHORT_RETENTION,
    gold.gold_customer_lifetime_value: gold_sql.CUSTOMER_LIFETIME_VALUE,
    gold.gold_customer_rfm: gold_sql.CUSTOMER_RFM,
    gold.gold_daily_sales: gold_sql.DAILY_SALES,
    gold.gold_incremental_refresh: gold_sql.ORDER_SUMMARY_CHANGES,
    gold.gold_inventory_position: gold_sql.INVENTORY_POSITION,
    gold.gold_order_lineage: gold_sql.ORDER_LINEAGE,
    gold.gold_order_lines: gold_sql.ORDER_LINES,
    gold.gold_order_payment_balance: gold_sql.ORDER_PAYMENT_BALANCE,
    gold.gold_order_summary: gold_sql.ORDER_SUMMARY,
    gold.gold_payment_methods: gold_sql.PAYMENT_METHODS,
    gold.gold_product_pairs: gold_sql.PRODUCT_PAIRS,
    gold.gold_product_sales: gold_sql.PRODUCT_SALES,
    gold.gold_quality_gate: gold_sql.QUALITY_GATE_RUNS,
    gold.gold_sales_cube: gold_sql.SALES_CUBE,
    gold.gold_stock_cover: gold_sql.STOCK_COVER,
    gold.gold_top_products: gold_sql.TOP_PRODUCTS,
    gold.payment_double_charges: gold_sql.DOUBLE_CHARGES,
    history.customer_history_scd2: history_sql.CUSTOMER_VERSIONS,
    history.inventory_daily_closing: history_sql.CLOSING_STOCK,
    history.inventory_stockout_periods: history_sql.STOCKOUT_PERIODS,
    history.order_fulfilment_times: history_sql.FULFILMENT_TIMES,
    history.order_line_price_as_of: history_sql.PRICES_AT_SALE,
    history.order_status_daily_counts: history_sql.STATUS_DAILY_COUNTS,
    history.order_status_transitions: history_sql.STATUS_TRANSITIONS,
    history.orders_as_of_time: history_sql.ORDERS_AS_OF,
    history.product_column_changes: history_sql.PRODUCT_COLUMN_CHANGES,
    quality.before_image_breaks: quality_sql.BEFORE_IMAGE_BREAKS,
    quality.customer_identity_clusters: quality_sql.IDENTITY_CLUSTERS,
    quality.dq_column_rules: quality_sql.COLUMN_RULE_REPORT,
    quality.dq_duplicate_emails: quality_sql.DUPLICATE_EMAILS,
    quality.dq_foreign_keys: quality_sql.ORPHANS,
    quality.dq_operation_sequences: quality_sql.OPERATION_SEQUENCES,
    quality.dq_order_totals: quality_sql.ORDER_TOTAL_FINDINGS,
    quality.key_partition_moves: quality_sql.PARTITION_MOVES,
    quality.late_parent_arrivals: quality_sql.LATE_PARENTS,
    quality.record_key_conflicts: quality_sql.KEY_CONFLICTS,
    quality.schema_drift_report: quality_sql.SCHEMA_DRIFT,
    quality.silver_range_checksums: quality_sql.RANGE_CHECKSUMS,
    quality.snapshot_reconcile_customers: quality_sql.SNAPSHOT_DIFFERENCES,
    quality.stale_event_audit: quality_sql.STALE_EVENTS,
    monitoring.change_volume_anomalies: monitoring_sql.VOLUME_ANOMALIES,
    monitoring.consumer_backlog: monitoring_sql.BACKLOG,
    monitoring.ingest_hourly_metrics: monitoring_sql.HOURLY_METRICS,
    monitoring.offset_gap_audit: monitoring_sql.OFFSET_GAPS,
    monitoring.source_transactions: monitoring_sql.TRANSACTIONS,
    monitoring.topic_silences: monitoring_sql.SILENCES,
    live.stream_category_demand: live_sql.CATEGORY_DEMAND,
    live.stream_change_counts: live_sql.CHANGE_COUNTS,
    live.stream_daily_revenue: live_sql.DAILY_REVENUE,
    live.stream_drop_redeliveries: live_sql.DISTINCT_CHANGES,
    live.stream_low_stock_watchlist: live_sql.LOW_STOCK_PRODUCTS,
    live.stream_order_payment_match: live_sql.PAYMENT_MATCHES,
    live.stream_order_sessions: live_sql.ORDER_SESSIONS,
    live.stream_stuck_orders: live_sql.STUCK_ORDERS,
    plans.lake_parquet_export: plans_sql.EXPORT_MANIFEST,
    plans.lakehouse_end_to_end: plans_sql.CAUGHT_UP_ORDER_SUMMARY,
}

# Columns that depend on wall-clock time or file layout. Other tests cover them.
NONDETERMINISTIC_COLUMNS = {
    bronze.bronze_compact_files: ["files_after"],
    bronze.bronze_ingest_all: ["processed_at"],
    bronze.bronze_ingest_customers: ["processed_at"],
    live.stream_drop_redeliveries: ["kafka_partition", "kafka_offset"],
}


def assert_job_matches_sql(job, spark, data_dir, **options):
    result_df = job(spark, str(data_dir), **options).drop(
        *NONDETERMINISTIC_COLUMNS.get(job, [])
    )
    assert_matches_sql(result_df, REFERENCE_QUERIES[job], data_dir)
