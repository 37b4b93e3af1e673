"""Live demand per product category."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, zeroifnull

from weirlake.functions.money import decode_money, sum_money
from weirlake.functions.text import label
from weirlake.functions.times import HOUR_MS, floor_to, millis_to_timestamp
from weirlake.operators.changes import get_timestamped_events
from weirlake.sources.dataset import open_dataset
from weirlake.storage.keyed import DistinctTable, ResultTable
from weirlake.storage.scratch import job_folder
from weirlake.storage.versioned import ProgressMarkers, Version
from weirlake.streaming.runner import UNTIL_CAUGHT_UP
from weirlake.streaming.view import IncrementalView
from weirlake.tables import ORDER_ITEMS, PRODUCTS

WINDOW_HOURS = 24
SLIDE_HOURS = 6

_LINE_COLUMNS = ("event_timestamp", *ORDER_ITEMS.columns)
_STATE_SCHEMA = f"event_timestamp bigint, {ORDER_ITEMS.row_ddl}"
_RESULT_SCHEMA = (
    "window_start timestamp, category string, line_count bigint, units bigint,"
    " revenue decimal(25,2)"
)


class CategoryDemand(IncrementalView):
    """Sliding-window totals of new order lines per category, from the bronze order item stream.

    ``catalogue`` returns the product table and is called for every batch. Lines are pre-aggregated
    by product and slide interval, so a best-selling product can't skew the join.
    """

    def __init__(
        self, spark: SparkSession, folder: str, catalogue: Callable[[], DataFrame]
    ):
        state = DistinctTable(spark, f"{folder}/lines", _STATE_SCHEMA, _LINE_COLUMNS)
        result = ResultTable(
            spark, f"{folder}/windows", _RESULT_SCHEMA, ["window_start", "category"]
        )
        super().__init__(folder, state, result)
        self.catalogue = catalogue

    def prepare(self, change_log: DataFrame) -> DataFrame:
        inserts = get_timestamped_events(change_log, ORDER_ITEMS).where(
            "operation = 'c'"
        )
        return inserts.select("event_timestamp", "after.*")

    def update(self, since: Version, until: Version, markers: ProgressMarkers) -> None:
        slide_start = millis_to_timestamp(
            floor_to("event_timestamp", SLIDE_HOURS * HOUR_MS)
        )
        product_totals = (
            self.state.added_between(since, until)
            .groupBy(slide_start.alias("slide"), "product_id")
            .agg(
                count("*").alias("line_count"),
                F.sum("quantity").alias("units"),
                F.sum(decode_money("subtotal")).alias("revenue"),
            )
        )
        window = F.window("slide", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours")
        deltas = (
            product_totals.join(self.catalogue(), "product_id", "left")
            .groupBy(
                window["start"].alias("window_start"),
                coalesce(label("category"), lit("unknown")).alias("category"),
            )
            .agg(
                F.sum("line_count").alias("line_count"),
                zeroifnull(F.sum("units")).alias("units"),
                sum_money("revenue").alias("revenue"),
            )
        )
        self.result.add(deltas, "line_count", markers)


def stream_category_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Track demand per product category in sliding 24-hour windows."""
    dataset = open_dataset(spark, data_dir)
    folder = job_folder(spark, output_dir, "live/category_demand")
    demand = CategoryDemand(spark, folder, partial(dataset.silver, PRODUCTS))
    return demand.run(dataset.bronze_stream(ORDER_ITEMS), trigger=trigger)
