"""Data quality checks for tables, change logs and their source messages."""

from weirlake.quality.arrival import (
    key_partition_moves,
    late_parent_arrivals,
    stale_event_audit,
)
from weirlake.quality.changelog import (
    before_image_breaks,
    dq_operation_sequences,
    record_key_conflicts,
    snapshot_reconcile_customers,
)
from weirlake.quality.checksums import silver_range_checksums
from weirlake.quality.constraints import (
    dq_column_rules,
    dq_foreign_keys,
    dq_order_totals,
)
from weirlake.quality.drift import schema_drift_report
from weirlake.quality.identity import customer_identity_clusters, dq_duplicate_emails
from weirlake.quality.profile import approx_column_profile, validate_lake_tables

__all__ = [
    "approx_column_profile",
    "before_image_breaks",
    "customer_identity_clusters",
    "dq_column_rules",
    "dq_duplicate_emails",
    "dq_foreign_keys",
    "dq_operation_sequences",
    "dq_order_totals",
    "key_partition_moves",
    "late_parent_arrivals",
    "record_key_conflicts",
    "schema_drift_report",
    "silver_range_checksums",
    "snapshot_reconcile_customers",
    "stale_event_audit",
    "validate_lake_tables",
]
