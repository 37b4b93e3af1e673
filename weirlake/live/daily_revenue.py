"""Live daily revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from weirlake.functions.money import decode_money, sum_money
from weirlake.functions.text import is_cancelled
from weirlake.functions.times import micros_to_date
from weirlake.operators.changes import (
    EVENT_ORDER,
    EVENT_ORDER_SCHEMA,
    is_delete,
    get_valid_events,
)
from weirlake.sources.dataset import open_dataset
from weirlake.storage.keyed import KeyedTable, ResultTable
from weirlake.storage.scratch import job_folder
from weirlake.storage.versioned import ProgressMarkers, Version
from weirlake.streaming.runner import UNTIL_CAUGHT_UP
from weirlake.streaming.view import IncrementalView
from weirlake.tables import ORDERS

_STATE_SCHEMA = (
    f"order_id bigint, sales_date date, amount decimal(15,2), {EVENT_ORDER_SCHEMA},"
    " deleted boolean"
)
_RESULT_SCHEMA = "sales_date date, order_count bigint, revenue decimal(25,2)"


class DailyRevenue(IncrementalView):
    """Order count and revenue per day, from the bronze order stream.

    Before images are unreliable, so the state stores each order's contribution. A change retracts
    the previous contribution and adds the new one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        state = KeyedTable(
            spark, f"{folder}/orders", _STATE_SCHEMA, ["order_id"], EVENT_ORDER
        )
        result = ResultTable(spark, f"{folder}/days", _RESULT_SCHEMA, ["sales_date"])
        super().__init__(folder, state, result)

    def seed(self, orders: DataFrame) -> None:
        """Initialize the state with the orders that predate the stream."""
        self.state.seed(orders.select("order_id", *_revenue_columns()))

    def prepare(self, change_log: DataFrame) -> DataFrame:
        events = get_valid_events(change_log, ORDERS).select("*", "after.*")
        return events.select(
            col("record_key").alias("order_id"),
            *_revenue_columns(),
            *EVENT_ORDER,
            is_delete().alias("deleted"),
        )

    def update(self, since: Version, until: Version, markers: ProgressMarkers) -> None:
        changed_keys = self.state.touched(since, until)
        additions = self.state.read(until, changed_keys).withColumn("sign", lit(1))
        retractions = self.state.read(since, changed_keys).withColumn("sign", lit(-1))
        deltas = (
            additions.unionByName(retractions)
            .where("sales_date IS NOT NULL")
            .groupBy("sales_date")
            .agg(
                F.sum("sign").alias("order_count"),
                sum_money(col("sign") * col("amount")).alias("revenue"),
            )
        )
        self.result.add(deltas, "order_count", markers)


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain daily revenue, applying retractions for updates, cancellations and deletes."""
    dataset = open_dataset(spark, data_dir)
    revenue = DailyRevenue(spark, job_folder(spark, output_dir, "live/daily_revenue"))
    revenue.seed(dataset.before_log(ORDERS))
    return revenue.run(dataset.bronze_stream(ORDERS), trigger=trigger)


def _revenue_columns() -> list[Column]:
    sales_date = when(~is_cancelled(), micros_to_date("order_date"))
    return [
        sales_date.alias("sales_date"),
        decode_money("total_amount").alias("amount"),
    ]
