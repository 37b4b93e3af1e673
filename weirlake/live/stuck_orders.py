"""Live alerts for open orders with no recent changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_millis

from weirlake.functions.text import label
from weirlake.functions.times import HOUR_MS, floor_div, millis_to_timestamp
from weirlake.operators.changes import (
    EVENT_ORDER,
    EVENT_ORDER_SCHEMA,
    is_delete,
    get_timestamped_events,
)
from weirlake.sources.dataset import open_dataset
from weirlake.storage.keyed import KeyedTable, ResultTable
from weirlake.storage.scratch import job_folder, materialize
from weirlake.storage.versioned import ProgressMarkers, Version
from weirlake.streaming.runner import UNTIL_CAUGHT_UP
from weirlake.streaming.view import IncrementalView
from weirlake.tables import ORDERS

OPEN_STATUSES = ("pending", "paid")

_STATE_SCHEMA = f"order_id bigint, status string, {EVENT_ORDER_SCHEMA}, deleted boolean"
_RESULT_SCHEMA = "order_id bigint, status string, last_change_at timestamp"


class StuckOrders(IncrementalView):
    """Open orders unchanged for at least ``idle_hours``, from the bronze order stream.

    Idle time is measured against the maximum event time seen, which is committed with the alerts
    as the ``clock`` marker. Each batch evaluates the orders it changed and those that have just
    timed out.
    """

    def __init__(self, spark: SparkSession, folder: str, idle_hours: int = 72):
        state = KeyedTable(
            spark, f"{folder}/open_orders", _STATE_SCHEMA, ["order_id"], EVENT_ORDER
        )
        result = ResultTable(spark, f"{folder}/alerts", _RESULT_SCHEMA, ["order_id"])
        super().__init__(folder, state, result)
        self.idle_ms = idle_hours * HOUR_MS

    def prepare(self, change_log: DataFrame) -> DataFrame:
        status = label("after.status")
        is_open = ~is_delete() & status.isin(*OPEN_STATUSES)
        changes = get_timestamped_events(change_log, ORDERS).where("operation <> 'r'")
        return changes.select(
            col("record_key").alias("order_id"),
            status.alias("status"),
            *EVENT_ORDER,
            (~is_open.eqNullSafe(True)).alias("deleted"),
        )

    def update(self, since: Version, until: Version, markers: ProgressMarkers) -> None:
        prev_max_event_ms = lit(self.result.latest().marks.get("clock"))
        new_rows = self.state.written_between(since, until)
        (max_event_ms,) = new_rows.select(
            greatest(F.max("event_timestamp"), prev_max_event_ms)
        ).first()
        is_overdue = col("event_timestamp") <= lit(max_event_ms) - self.idle_ms

        order_ids = self.state.touched(since, until)
        if order_ids is not None:
            is_newly_overdue = is_overdue & (
                col("event_timestamp") > prev_max_event_ms - self.idle_ms
            )
            stored_rows = self.state.written_between(Version(), until)
            overdue_ids = stored_rows.where(is_newly_overdue & ~col("deleted")).select(
                "order_id"
            )
            order_ids = materialize(order_ids.unionByName(overdue_ids).distinct())
        alerts = (
            self.state.read(until, order_ids)
            .where(is_overdue)
            .select(
                "order_id",
                "status",
                millis_to_timestamp("event_timestamp").alias("last_change_at"),
            )
        )
        self.result.supersede(
            self.result.read(among=order_ids),
            alerts,
            {**markers, "clock": max_event_ms},
        )

    def read(self) -> DataFrame:
        version = self.result.latest()
        idle_ms = lit(version.marks.get("clock")) - unix_millis("last_change_at")
        return self.result.read(version).withColumn(
            "idle_hours", floor_div(idle_ms, HOUR_MS)
        )


def stream_stuck_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Alert on open orders idle for 72 hours of event time, and clear alerts when orders change."""
    alerts = StuckOrders(spark, job_folder(spark, output_dir, "live/stuck_orders"))
    return alerts.run(
        open_dataset(spark, data_dir).bronze_stream(ORDERS), trigger=trigger
    )
