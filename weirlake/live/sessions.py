"""Live sessionization of each customer's orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr, lit

from weirlake.functions.times import MINUTE_US
from weirlake.operators.changes import union_all
from weirlake.operators.joins import join_parent
from weirlake.operators.ordered import OrderedGroups, max_before, previous_non_null
from weirlake.operators.sizing import reusable
from weirlake.sources.dataset import open_dataset
from weirlake.storage.keyed import DistinctTable, ResultTable
from weirlake.storage.scratch import job_folder, materialize
from weirlake.storage.versioned import ProgressMarkers, Version
from weirlake.streaming.runner import UNTIL_CAUGHT_UP
from weirlake.streaming.view import IncrementalView
from weirlake.tables import ORDERS

SESSION_GAP_US = 30 * MINUTE_US

_PLACEMENT_COLUMNS = ("order_id", "customer_id", "order_date")
_STATE_SCHEMA = "order_id bigint, customer_id bigint, order_date bigint"
_RESULT_SCHEMA = "customer_id bigint, first bigint, last bigint, placements bigint, order_count bigint"


class OrderSessions(IncrementalView):
    """Per-customer sessions of orders at most 30 minutes apart, from the bronze order stream.

    New placements are merged with adjacent stored sessions as intervals, so a session's earlier
    orders are never re-read, even if it grows indefinitely. Placement counts are additive, but
    distinct order counts are not when an order was placed with multiple dates. Those rare
    placements are stored in ``redated`` and used to correct the count.
    """

    def __init__(self, spark: SparkSession, folder: str):
        state = DistinctTable(
            spark, f"{folder}/placements", _STATE_SCHEMA, _PLACEMENT_COLUMNS
        )
        result = ResultTable(
            spark, f"{folder}/sessions", _RESULT_SCHEMA, ["customer_id", "first"]
        )
        super().__init__(folder, state, result)
        self.redated = DistinctTable(
            spark, f"{folder}/redated", _STATE_SCHEMA, _PLACEMENT_COLUMNS
        )

    def prepare(self, change_log: DataFrame) -> DataFrame:
        return (
            change_log.where("operation = 'c'")
            .select("after.*")
            .select(*_PLACEMENT_COLUMNS)
            .dropna()
        )

    def update(self, since: Version, until: Version, markers: ProgressMarkers) -> None:
        new_placements = self.state.added_between(since, until)
        self.redated.absorb(
            _filter_multi_date_orders(self.state.read(until, near=new_placements))
        )

        stored_sessions = self.result.read()
        multi_date_orders = self.redated.read()
        if since.segments:
            time_bounds = materialize(
                new_placements.groupBy("customer_id").agg(
                    (F.min("order_date") - SESSION_GAP_US).alias("earliest"),
                    (F.max("order_date") + SESSION_GAP_US).alias("latest"),
                )
            )
            stored_sessions = self.result.read(among=time_bounds.select("customer_id"))
            candidates = join_parent(
                stored_sessions, time_bounds, "customer_id", "inner", spread_by="first"
            )
            candidates = candidates.where("last >= earliest AND first <= latest")
            stored_sessions = materialize(candidates.select(*stored_sessions.columns))
            multi_date_orders = join_parent(
                multi_date_orders,
                time_bounds,
                "customer_id",
                "semi",
                spread_by="order_date",
            )

        intervals = [
            _to_intervals(new_placements, placements=1),
            _to_intervals(multi_date_orders, placements=0),
            stored_sessions.drop("order_count").withColumn("order_id", lit(None)),
        ]
        # Intervals built only from ``redated`` rows belong to sessions unaffected by this batch.
        sessions = _merge_intervals(reusable(union_all(intervals))).where(
            "placements > 0"
        )
        self.result.supersede(stored_sessions, sessions, markers)

    def read(self) -> DataFrame:
        return self.result.read().selectExpr(
            "customer_id",
            "timestamp_micros(first) AS session_start",
            "timestamp_micros(last) AS session_end",
            "order_count",
        )


def stream_order_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Sessionize each customer's orders to find duplicate submissions and combinable shipments."""
    sessions = OrderSessions(
        spark, job_folder(spark, output_dir, "live/order_sessions")
    )
    return sessions.run(
        open_dataset(spark, data_dir).bronze_stream(ORDERS), trigger=trigger
    )


def _filter_multi_date_orders(placements: DataFrame) -> DataFrame:
    join_keys = ["order_id", "customer_id"]
    duplicate_keys = placements.groupBy(*join_keys).count().where("count > 1")
    return join_parent(
        placements, duplicate_keys, join_keys, "semi", spread_by="order_date"
    )


def _to_intervals(df: DataFrame, placements: int) -> DataFrame:
    return df.selectExpr(
        "customer_id",
        "order_date AS first",
        "order_date AS last",
        f"{placements}L AS placements",
        "order_id",
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each customer's intervals that are at most ``SESSION_GAP_US`` apart."""
    session_start = expr(f"if(first - reach <= {SESSION_GAP_US}, NULL, first)")
    multi_date_order_id = expr("if(placements = 0, order_id, NULL)")
    duplicate_count = count(multi_date_order_id) - count_distinct(multi_date_order_id)
    return (
        OrderedGroups.of(
            intervals, ["customer_id"], ["first", "order_id", "placements"]
        )
        .scan(reach=max_before("last"))
        .scan(opened=previous_non_null(session_start))
        .rows.groupBy("customer_id", coalesce(session_start, "opened").alias("first"))
        .agg(
            F.max("last").alias("last"),
            F.sum("placements").alias("placements"),
            (F.sum("placements") - duplicate_count).alias("order_count"),
        )
    )
