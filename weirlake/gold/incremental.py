"""Incremental refresh of the order summary, recomputing only the affected orders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from weirlake.concurrency import run_in_parallel
from weirlake.gold.order_summary import (
    SUMMARY_COLUMNS,
    SUMMARY_INPUTS,
    keyed_order_summary,
)
from weirlake.operators.changes import (
    Tables,
    compute_row_changes,
    union_all,
    apply_row_changes,
)
from weirlake.operators.joins import join_parent
from weirlake.operators.pruning import prune_by_ranges
from weirlake.operators.sizing import reusable
from weirlake.silver.table import SilverTable
from weirlake.sources.dataset import open_dataset
from weirlake.storage.keyed import ResultTable
from weirlake.storage.scratch import job_folder, materialize
from weirlake.storage.versioned import ProgressMarkers
from weirlake.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, TableSpec

_KEY_COLUMNS = ("order_id", "payment_id")
_TABLES_WITH_ORDER_ID = (ORDERS, PAYMENTS, ORDER_ITEMS)
_COPIES_PER_TASK = 100_000


class IncrementalOrderSummary:
    """A persisted order summary that rewrites only the changed rows on each refresh."""

    def __init__(self, spark: SparkSession, path: str):
        columns_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in SUMMARY_COLUMNS.items()
        )
        self.table = ResultTable(
            spark, path, f"{columns_ddl}, payment_id bigint", _KEY_COLUMNS
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("payment_id")

    def build(self, silver: Tables) -> None:
        """Run the initial full load if the summary table does not exist."""
        if not self.table.exists():
            self.table.upsert(
                keyed_order_summary(silver).sortWithinPartitions("order_id")
            )

    def refresh(
        self, silver: Tables, changes: Tables, marks: ProgressMarkers | None = None
    ) -> DataFrame:
        """Sync with ``silver`` in a single commit and return the ``added`` and ``removed`` rows.

        ``changes`` must contain the ``old`` and ``new`` row of every record that may be stale in
        the summary. Reapplying changes is idempotent.
        """
        affected_order_ids = materialize(_find_affected_orders(silver[ORDERS], changes))
        old_df = self.table.read(among=affected_order_ids)
        new_df = keyed_order_summary(
            filter_inputs_by_orders(silver, affected_order_ids)
        )
        diff_df = materialize(_diff_summary_rows(old_df, new_df))
        upsert_df = diff_df.selectExpr(
            "coalesce(new, old) AS row", "new IS NULL AS deleted"
        )
        self.table.upsert(upsert_df.select("row.*", "deleted"), marks)
        return _to_change_rows(diff_df)

    def follow(self, silver: Mapping[TableSpec, SilverTable]) -> DataFrame:
        """Refresh from the changes merged into the silver tables since the last call."""
        processed_versions = self.table.latest().marks
        snapshots = {}
        changes = {}
        marks = {}
        for spec in SUMMARY_INPUTS:
            table = silver[spec]
            previous = table.version(processed_versions.get(spec.name, 0))
            latest = table.latest()
            snapshots[spec] = table.rows(latest)
            changes[spec] = table.changes_between(previous, latest)
            marks[spec.name] = latest.number
        return self.refresh(snapshots, changes, marks)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally apply pending changes to the stored summary and return the changed rows."""
    dataset = open_dataset(spark, data_dir)
    summary = IncrementalOrderSummary(
        spark, job_folder(spark, output_dir, "gold/live_summary")
    )
    before = {spec: dataset.before_log(spec) for spec in SUMMARY_INPUTS}
    summary.build(before)

    def compute_net_changes(spec: TableSpec) -> DataFrame:
        # Drop unchanged rows: a snapshot re-emits every row and would mark all orders as affected.
        changes = compute_row_changes(
            before[spec], dataset.bronze(spec), spec, SUMMARY_INPUTS[spec]
        )
        return materialize(changes.where("NOT old <=> new"))

    changes = run_in_parallel(spark, compute_net_changes, SUMMARY_INPUTS)
    after = {
        spec: apply_row_changes(before[spec], changes[spec], spec)
        for spec in SUMMARY_INPUTS
    }
    return summary.refresh(after, changes)


def _find_affected_orders(orders: DataFrame, changes: Tables) -> DataFrame:
    """Return the IDs of orders that changed or whose payments, items or customer changed."""
    old_and_new_ids = explode(array("old.order_id", "new.order_id")).alias("order_id")
    changed_ids = [
        changes[spec].select(old_and_new_ids) for spec in _TABLES_WITH_ORDER_ID
    ]
    customer_orders = _filter_by_values(
        orders, ORDERS, changes[CUSTOMERS], "customer_id"
    )
    return (
        union_all([*changed_ids, customer_orders.select("order_id")])
        .dropna()
        .distinct()
    )


def filter_inputs_by_orders(silver: Tables, order_ids: DataFrame) -> Tables:
    """Filter the inputs to the given orders ahead of the summary's joins and aggregations."""
    filtered = {
        spec: _filter_by_values(silver[spec], spec, order_ids, "order_id")
        for spec in _TABLES_WITH_ORDER_ID
    }
    orders = reusable(filtered[ORDERS])
    customers = prune_by_ranges(silver[CUSTOMERS], orders, "customer_id")
    return {**filtered, ORDERS: orders, CUSTOMERS: customers}


def _filter_by_values(
    rows: DataFrame, spec: TableSpec, keys_df: DataFrame, join_key: str
) -> DataFrame:
    """Semi-join ``rows`` with ``keys_df``, pushing key range filters down to the Parquet scan."""
    pruned = prune_by_ranges(rows, keys_df, join_key)
    return join_parent(pruned, keys_df, join_key, "semi", spread_by=spec.key)


def _diff_summary_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` summary row for each changed key. A missing side is null."""
    key_exprs = [
        "order_id",
        "payment_id IS NULL AS unpaid",
        "coalesce(payment_id, 0) AS payment",
    ]
    old_df, new_df = (
        df.selectExpr(
            *key_exprs, f"struct({', '.join(SUMMARY_COLUMNS)}, payment_id) AS {alias}"
        )
        for df, alias in ((old_df, "old"), (new_df, "new"))
    )
    joined = old_df.join(new_df, ["order_id", "unpaid", "payment"], "full")
    return joined.where("NOT old <=> new").select("old", "new")


def _to_change_rows(diff_df: DataFrame) -> DataFrame:
    """Convert a diff to net ``added`` and ``removed`` rows in the public summary schema.

    Rows that are identical without ``payment_id`` cancel out. Each remaining row is repeated by
    its net count, in chunks distributed across tasks.
    """
    net_df = (
        diff_df.selectExpr("stack(2, old, -1, new, 1) AS (row, copies)")
        .where("row IS NOT NULL")
        .groupBy(*[f"row.{name}" for name in SUMMARY_COLUMNS])
        .agg(F.sum("copies").alias("copies"))
        .where("copies <> 0")
    )
    return (
        net_df.selectExpr(
            "*", f"explode(sequence(1, abs(copies), {_COPIES_PER_TASK})) AS first"
        )
        .hint("rebalance")
        .selectExpr("*", f"least(first + {_COPIES_PER_TASK - 1}, abs(copies)) AS last")
        .selectExpr("*", "explode(sequence(first, last))")
        .selectExpr(
            "if(copies > 0, 'added', 'removed') AS change_type", *SUMMARY_COLUMNS
        )
    )
