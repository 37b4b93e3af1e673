"""Silver layer: the current state of every record, updated incrementally from bronze."""

from weirlake.silver.evolution import schema_evolution_customers
from weirlake.silver.maintenance import (
    silver_optimize_and_vacuum,
    silver_rebuild_products,
)
from weirlake.silver.merge import (
    customer_lookup,
    silver_merge_all,
    silver_merge_customers,
)
from weirlake.silver.pending import (
    deleted_record_keys,
    latest_event_per_key,
    merge_actions_orders,
)
from weirlake.silver.redrive import dead_letter_redrive
from weirlake.silver.replay import silver_replay_offsets
from weirlake.silver.resync import silver_snapshot_resync
from weirlake.silver.typed import silver_typed_products
from weirlake.silver.versions import silver_version_changes

__all__ = [
    "customer_lookup",
    "dead_letter_redrive",
    "deleted_record_keys",
    "latest_event_per_key",
    "merge_actions_orders",
    "schema_evolution_customers",
    "silver_merge_all",
    "silver_merge_customers",
    "silver_optimize_and_vacuum",
    "silver_rebuild_products",
    "silver_replay_offsets",
    "silver_snapshot_resync",
    "silver_typed_products",
    "silver_version_changes",
]
