"""A live watchlist of low-stock products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from weirlake.bronze.ingest import parse_changes
from weirlake.operators.changes import (
    EVENT_ORDER,
    EVENT_ORDER_SCHEMA,
    is_delete,
    get_valid_events,
)
from weirlake.sources.dataset import open_dataset
from weirlake.storage.keyed import KeyedTable, ResultTable
from weirlake.storage.scratch import job_folder, materialize
from weirlake.storage.versioned import ProgressMarkers, Version
from weirlake.streaming.runner import UNTIL_CAUGHT_UP
from weirlake.streaming.view import IncrementalView
from weirlake.tables import INVENTORY

_STATE_SCHEMA = f"inventory_id bigint, product_id bigint, quantity int, {EVENT_ORDER_SCHEMA}, deleted boolean"
_PRODUCT_INDEX_SCHEMA = (
    "product_id bigint, inventory_id bigint, quantity int, event_timestamp bigint"
)
_RESULT_SCHEMA = (
    "product_id bigint, on_hand bigint, inventory_rows bigint, last_event_ms bigint"
)


class LowStockWatchlist(IncrementalView):
    """Products with fewer than ``threshold`` units on hand, from raw inventory messages.

    Each batch is reduced to one row per inventory record before the shuffle, so hot keys don't
    cause skew. Only the current and previous products of those records are re-aggregated, using
    a secondary index of the state keyed by product.
    """

    def __init__(self, spark: SparkSession, folder: str, threshold: int = 10):
        state = KeyedTable(
            spark, f"{folder}/inventory", _STATE_SCHEMA, ["inventory_id"], EVENT_ORDER
        )
        result = ResultTable(
            spark, f"{folder}/watchlist", _RESULT_SCHEMA, ["product_id"]
        )
        super().__init__(folder, state, result)
        self.threshold = threshold
        self.by_product = ResultTable(
            spark,
            f"{folder}/by_product",
            _PRODUCT_INDEX_SCHEMA,
            ["product_id", "inventory_id"],
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return get_valid_events(parse_changes(messages, INVENTORY), INVENTORY).select(
            col("record_key").alias("inventory_id"),
            "after.product_id",
            "after.quantity",
            *EVENT_ORDER,
            is_delete().alias("deleted"),
        )

    def update(self, since: Version, until: Version, markers: ProgressMarkers) -> None:
        self._index_by_product(until)
        affected_products = None
        changed_keys = self.state.touched(since, until)
        if changed_keys is not None:
            changed_rows = self.state.read(since, changed_keys).unionByName(
                self.state.read(until, changed_keys)
            )
            affected_products = materialize(
                changed_rows.select("product_id").distinct()
            )
        inventory = self.by_product.read(among=affected_products)
        stock_levels = inventory.groupBy("product_id").agg(
            zeroifnull(F.sum("quantity")).alias("on_hand"),
            count("*").alias("inventory_rows"),
            F.max("event_timestamp").alias("last_event_ms"),
        )
        low_stock = stock_levels.where(col("on_hand") < self.threshold)
        self.result.supersede(
            self.result.read(among=affected_products), low_stock, markers
        )

    def _index_by_product(self, until: Version) -> None:
        """Sync the product index with the state, using its own progress marker for crash safety."""
        since = self.state.version(self.by_product.latest().marks.get("state", 0))
        changed_keys = self.state.touched(since, until)
        columns = self.by_product.read(Version()).columns
        old_rows, new_rows = (
            self.state.read(version, changed_keys)
            .where("product_id IS NOT NULL")
            .select(*columns)
            for version in (since, until)
        )
        self.by_product.supersede(old_rows, new_rows, {"state": until.number})


def stream_low_stock_watchlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain a watchlist of low-stock products directly from raw inventory messages."""
    watchlist = LowStockWatchlist(
        spark, job_folder(spark, output_dir, "live/low_stock")
    )
    broker = open_dataset(spark, data_dir).broker
    messages = broker.stream([broker.topics.bind(INVENTORY).topic])
    return watchlist.run(messages, trigger=trigger)
