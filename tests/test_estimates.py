"""Tests that sketch-based jobs match exact results within their error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from tests.support import query
from weirlake import gold, monitoring, quality
from weirlake.gold.buyers import rolling_distinct_buyers
from weirlake.monitoring.topics import find_hot_message_keys
from weirlake.sources.stored import read_table
from weirlake.tables import ALL_TABLES

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.fixture(params=["large_shop", "odd_shop", "empty_shop"])
def tables(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_column_profile(spark, tables):
    profile = quality.approx_column_profile(spark, tables).collect()
    assert len(profile) == 33
    for table, column, *metrics, estimate in profile:
        max_length_sql = (
            f"max(length({column}::VARCHAR)) FILTER (typeof({column}) = 'VARCHAR')"
        )
        exact_sql = f"count(*), count(*) - count({column}), {max_length_sql}, count(DISTINCT {column})"
        ((*expected, distinct_count),) = query(
            tables, f"SELECT {exact_sql} FROM silver_{table}"
        )
        assert (metrics, estimate) == (expected, approx_count(distinct_count))


def test_distinct_buyers_over_arbitrary_rolling_windows(spark, tables, tmp_path):
    buyers = defaultdict(list)
    orders_sql = (
        "SELECT make_timestamp(order_date)::DATE, customer_id FROM silver_orders"
    )
    for day, customer_id in query(
        tables, f"FROM ({orders_sql}) WHERE COLUMNS(*) IS NOT NULL"
    ):
        buyers[day].append(customer_id)

    def get_expected(*windows):
        def count_distinct(end, window):
            return len(
                {
                    b
                    for day in buyers
                    if 0 <= (end - day).days < window
                    for b in buyers[day]
                }
            )

        return {
            day: [
                len(buyers[day]),
                *[approx_count(count_distinct(day, window)) for window in windows],
            ]
            for day in buyers
        }

    report_df = gold.approx_distinct_buyers(spark, tables, str(tmp_path))
    assert {day: metrics for day, *metrics in report_df.collect()} == get_expected(
        1, 7, 30
    )
    sketches_df = read_table(spark, str(tmp_path / "gold/daily_buyer_sketches"))
    assert {
        day: metrics
        for day, *metrics in rolling_distinct_buyers(sketches_df, [3]).collect()
    } == get_expected(3)


def test_ingest_lag_percentiles(spark, tables):
    lags = defaultdict(list)
    for spec in ALL_TABLES:
        events = f"(SELECT DISTINCT * FROM bronze_{spec.name} WHERE event_timestamp IS NOT NULL)"
        lag = "epoch_us(processed_at) // 1000 - event_timestamp"
        for day, ms in query(
            tables, f"SELECT processed_at::DATE, {lag} FROM {events} ORDER BY 2"
        ):
            lags[spec.name, day].append(ms)

    report = monitoring.approx_ingest_lag(spark, tables).collect()
    assert sorted(row[:2] for row in report) == sorted(lags)
    for table, day, events, *estimates, max_lag in report:
        sorted_lags = lags[table, day]
        assert (events, max_lag, estimates) == (
            len(sorted_lags),
            sorted_lags[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * events), 1)
            assert (
                estimate
                in sorted_lags[min_rank - 1 : math.ceil((quantile + 0.005) * events)]
            )


def test_hot_keys(spark, tables):
    keys_sql = (
        "SELECT topic, decode(kafka_key) FROM cdc_messages WHERE kafka_key IS NOT NULL"
    )
    counts = Counter(query(tables, keys_sql))
    totals = Counter(topic for topic, _ in counts.elements())

    report = monitoring.approx_hot_keys(spark, tables).collect()
    hot_keys = {
        entry for entry, count in counts.items() if count >= 0.01 * totals[entry[0]]
    }
    assert hot_keys <= {row[:2] for row in report}
    for topic, key, estimate, total in report:
        assert total == totals[topic] and counts[topic, key] >= 0.005 * total
        assert abs(estimate - counts[topic, key]) <= 0.005 * total


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END"
    messages_df = spark.range(400_000).selectExpr(
        "'topic' AS topic", f"binary({key}) AS kafka_key"
    )
    ((_, hot_key, estimate, _),) = find_hot_message_keys(messages_df).collect()
    assert (hot_key, estimate) == ("hot", pytest.approx(4000, abs=2000))
