"""Tests that incremental jobs scan only a small fraction of their tables after one change."""

import pytest
from pyspark.sql.functions import col

from tests.support import make_df, make_messages_df, get_query_plan, collect_sorted_rows
from weirlake.gold import incremental
from weirlake.gold.order_summary import SUMMARY_INPUTS
from weirlake.live.low_stock import LowStockWatchlist
from weirlake.operators.sizing import SMALL_INPUT_BYTES
from weirlake.tables import INVENTORY

NUM_ROWS = 400_000


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    settings = {SMALL_INPUT_BYTES: 0, "parquet.page.row.count.limit": 1000}
    for name, value in {**settings, "spark.sql.adaptive.enabled": False}.items():
        session.conf.set(name, value)
    return session


def count_scanned_rows(df):
    """Execute the query and return the total number of rows output by its scan nodes."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [
        scans.apply(i).metrics().get("numOutputRows") for i in range(scans.size())
    ]
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


def test_single_order_change_scans_few_rows_per_input(session, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "reusable", lambda df: df)
    silver = {}
    for spec in SUMMARY_INPUTS:
        columns = [
            col("id").cast(field.dataType).alias(field.name)
            for field in spec.row_schema
        ]
        session.range(NUM_ROWS).select(columns).write.parquet(f"{tmp_path}/{spec.name}")
        silver[spec] = session.read.parquet(f"{tmp_path}/{spec.name}")
    changed_orders_df = make_df(session, [(7777,)], "order_id bigint")
    for df in incremental.filter_inputs_by_orders(silver, changed_orders_df).values():
        assert "LessThanOrEqual(" in get_query_plan(df)
        assert 0 < count_scanned_rows(df) < NUM_ROWS / 100


def test_single_inventory_change_scans_few_state_rows(session, tmp_path, monkeypatch):
    watchlist = LowStockWatchlist(session, str(tmp_path))
    ids_df = session.range(NUM_ROWS)
    watchlist.state.seed(
        ids_df.selectExpr("id AS inventory_id", "id AS product_id", "50 AS quantity")
    )
    watchlist.catch_up()

    scanned_row_counts = []
    original_supersede = watchlist.result.supersede

    def supersede_spy(old_df, new_df, marks):
        scanned_row_counts.append(count_scanned_rows(new_df))
        original_supersede(old_df, new_df, marks)

    monkeypatch.setattr(watchlist.result, "supersede", supersede_spy)
    change = {
        "op": "u",
        "ts_ms": 1,
        "after": {"inventory_id": 7, "product_id": 7, "quantity": 2},
    }
    watchlist.apply(
        watchlist.prepare(make_messages_df(session, INVENTORY.topic, [change]))
    )
    assert collect_sorted_rows(watchlist.read()) == [(7, 2, 1, 1)]
    assert 0 < scanned_row_counts[0] < NUM_ROWS / 20
