"""Pipeline health monitoring: volume, lag, data loss and stalls."""

from weirlake.monitoring.cuts import transaction_consistent_cut
from weirlake.monitoring.landing import (
    approx_ingest_lag,
    change_volume_anomalies,
    ingest_hourly_metrics,
)
from weirlake.monitoring.offsets import consumer_backlog, offset_gap_audit
from weirlake.monitoring.topics import (
    approx_hot_keys,
    source_transactions,
    topic_silences,
)

__all__ = [
    "approx_hot_keys",
    "approx_ingest_lag",
    "change_volume_anomalies",
    "consumer_backlog",
    "ingest_hourly_metrics",
    "offset_gap_audit",
    "source_transactions",
    "topic_silences",
    "transaction_consistent_cut",
]
