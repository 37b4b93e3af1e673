"""Live matching of new orders with their payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

from weirlake.functions.text import label
from weirlake.functions.times import HOUR_US, SECOND_US, floor_div
from weirlake.operators.changes import union_all
from weirlake.operators.joins import join_many_to_many
from weirlake.operators.sizing import reusable
from weirlake.sources.dataset import open_dataset
from weirlake.storage.keyed import DistinctTable, ResultTable
from weirlake.storage.scratch import job_folder
from weirlake.storage.versioned import ProgressMarkers, Version
from weirlake.streaming.runner import UNTIL_CAUGHT_UP
from weirlake.streaming.view import IncrementalView
from weirlake.tables import ORDERS, PAYMENTS

PAYMENT_WINDOW_US = HOUR_US

_STATE_SCHEMA = "order_id bigint, payment_id bigint, at bigint"
_RESULT_SCHEMA = (
    "order_id bigint, order_date timestamp, payment_id bigint, paid_at timestamp"
)
_PLACEMENT_COLUMNS = ["order_id", "order_date"]
_MATCH_COLUMNS = [*_PLACEMENT_COLUMNS, "payment_id", "paid_at"]


class PaymentMatches(IncrementalView):
    """Orders joined to payments made within an hour of placement, from two bronze streams.

    This is a stream-stream left join in which either side may arrive arbitrarily late. An
    unmatched order is emitted as unpaid immediately, and that row is retracted if a matching
    payment arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        state = DistinctTable(
            spark, f"{folder}/facts", _STATE_SCHEMA, ["order_id", "payment_id", "at"]
        )
        super().__init__(
            folder,
            state,
            ResultTable(spark, f"{folder}/matches", _RESULT_SCHEMA, _MATCH_COLUMNS),
        )

    def prepare(self, order_log: DataFrame, payment_log: DataFrame) -> DataFrame:
        """Union order placements and settled payments; placements have a null ``payment_id``."""
        inserts = order_log.where("operation = 'c'")
        placements = inserts.selectExpr(
            "after.order_id", "after.order_date AS at"
        ).dropna()
        payments = (
            payment_log.where("operation IN ('c', 'u')")
            .where(label("after.payment_status") == "paid")
            .selectExpr("after.order_id", "after.payment_id", "after.paid_at AS at")
            .dropna()
        )
        return payments.unionByName(placements, allowMissingColumns=True)

    def update(self, since: Version, until: Version, markers: ProgressMarkers) -> None:
        new_events = self.state.added_between(since, until)
        new_orders = _select_order_placements(new_events)
        paid = _match_payments(new_orders, self.state.read(until, near=new_events))
        unpaid = new_orders.join(
            paid.select(*_PLACEMENT_COLUMNS).distinct(), _PLACEMENT_COLUMNS, "anti"
        )
        updates = [_to_result_rows(paid), _to_result_rows(unpaid)]
        if since.segments:
            late_matches = _match_payments(
                _select_order_placements(self.state.read(since, near=new_events)),
                new_events,
            )
            retractions = late_matches.select(*_PLACEMENT_COLUMNS).distinct()
            updates += [
                _to_result_rows(late_matches),
                _to_result_rows(retractions, deleted=True),
            ]
        self.result.upsert(union_all(updates), markers)

    def read(self) -> DataFrame:
        time_to_pay_us = unix_micros("paid_at") - unix_micros("order_date")
        return self.result.read().withColumn(
            "seconds_to_pay", floor_div(time_to_pay_us, SECOND_US)
        )


def stream_order_payment_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Join the order and payment streams to show which new orders were paid within an hour."""
    dataset = open_dataset(spark, data_dir)
    matches = PaymentMatches(
        spark, job_folder(spark, output_dir, "live/payment_matches")
    )
    return matches.run(
        dataset.bronze_stream(ORDERS), dataset.bronze_stream(PAYMENTS), trigger=trigger
    )


def _select_order_placements(events: DataFrame) -> DataFrame:
    return events.where("payment_id IS NULL").selectExpr("order_id", "at AS order_date")


def _match_payments(placements: DataFrame, events: DataFrame) -> DataFrame:
    """Range-join orders to payments with an equi-join on the order's hour bucket and the next."""
    hour_bucket = floor_div("order_date", PAYMENT_WINDOW_US)
    bucketed_orders = placements.withColumn(
        "hour", explode(array(hour_bucket, hour_bucket + 1))
    )
    payments = events.where("payment_id IS NOT NULL").withColumnRenamed("at", "paid_at")
    payments = payments.withColumn("hour", floor_div("paid_at", PAYMENT_WINDOW_US))
    candidates = join_many_to_many(
        payments, bucketed_orders, ["order_id", "hour"], "payment_id", "order_date"
    )
    in_window = (col("paid_at") - col("order_date")).between(0, PAYMENT_WINDOW_US)
    return reusable(candidates.where(in_window).select(*_MATCH_COLUMNS))


def _to_result_rows(df: DataFrame, deleted: bool = False) -> DataFrame:
    missing_columns = {
        name: lit(None).cast("bigint")
        for name in _MATCH_COLUMNS
        if name not in df.columns
    }
    timestamp_columns = {
        name: timestamp_micros(name) for name in ("order_date", "paid_at")
    }
    return df.withColumns({**missing_columns, "deleted": lit(deleted)}).withColumns(
        timestamp_columns
    )
