"""End-to-end pipelines across the bronze, silver and gold layers."""

from weirlake.plans.consistent import gold_at_consistent_cut
from weirlake.plans.export import lake_parquet_export
from weirlake.plans.lakehouse import lakehouse_end_to_end, stream_progress_log

__all__ = [
    "gold_at_consistent_cut",
    "lake_parquet_export",
    "lakehouse_end_to_end",
    "stream_progress_log",
]
