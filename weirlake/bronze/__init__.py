"""Bronze layer: ingestion and maintenance of the append-only log of parsed change events."""

from weirlake.bronze.backfill import backfill_orders_range
from weirlake.bronze.compaction import bronze_compact_files
from weirlake.bronze.dead_letters import dead_letter_messages
from weirlake.bronze.erasure import customer_erasure
from weirlake.bronze.feed import union_change_feed
from weirlake.bronze.ingest import (
    bronze_ingest_all,
    bronze_ingest_customers,
    bronze_ingest_customers_flat,
)
from weirlake.bronze.peek import topic_peek_customers
from weirlake.bronze.retention import change_log_retention

__all__ = [
    "backfill_orders_range",
    "bronze_compact_files",
    "bronze_ingest_all",
    "bronze_ingest_customers",
    "bronze_ingest_customers_flat",
    "change_log_retention",
    "customer_erasure",
    "dead_letter_messages",
    "topic_peek_customers",
    "union_change_feed",
]
