"""Model performance against baselines on held-out data, data leakage, and edge-case inputs."""

import math
from collections import Counter, defaultdict
from statistics import mean
from unittest.mock import Mock

import numpy as np
import pytest

from tests.support import (
    make_df,
    query,
    copy_dataset_with_overrides,
    collect_sorted_rows,
)
from weirlake import ml
from weirlake.ml.recommendations import recommend_popular, rank_by_popularity
from weirlake.ml.segments import segment_buyers
from weirlake.ml.top_products import top_products
from weirlake.sources.stored import read_table

pytestmark = pytest.mark.usefixtures("side_by_side")

PAYMENT_LABELS_SQL = """
    SELECT payment_id, (lower(trim(payment_status)) = 'failed')::INTEGER FROM silver_payments
    WHERE lower(trim(payment_status)) IN ('failed', 'paid')"""
BUYER_LABELS_SQL = """
    SELECT customer_id, bool_or(placed >= '2024-08-01' AND placed < '2024-10-01')::INTEGER
    FROM (SELECT *, make_timestamp(order_date) AS placed FROM silver_orders)
    WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING min(placed) < '2024-08-01'"""
FIRST_PURCHASES_SQL = """
    SELECT customer_id, product_id, make_timestamp(min(order_date)) < '2024-09-01'
    FROM silver_order_items JOIN silver_orders USING (order_id)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL"""
DAILY_UNITS_SQL = """
    SELECT lower(trim(category, ' ')), make_timestamp(order_date)::DATE, sum(quantity)
    FROM silver_order_items JOIN silver_orders USING (order_id)
    JOIN silver_products USING (product_id)
    WHERE category IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL"""

parametrize_classifiers = pytest.mark.parametrize(
    ("job", "labels_sql", "folder"),
    [
        (ml.payment_failure_model, PAYMENT_LABELS_SQL, "payment_failure"),
        (ml.repeat_purchase_model, BUYER_LABELS_SQL, "repeat_purchase"),
    ],
    ids=["payment_failure", "repeat_purchase"],
)
parametrize_edge_case_datasets = pytest.mark.parametrize(
    "tables", ["odd_shop", "empty_shop"], indirect=True
)


@pytest.fixture
def tables(request):
    return request.getfixturevalue(request.param)


def log_loss(predictions):
    return -mean(
        math.log(probability if label else 1 - probability)
        for label, probability in predictions
    )


def validate_and_collect_scores(scored_df, labels):
    """Assert that exactly the held-out IDs are scored and return ``(label, probability)`` pairs."""
    rows = scored_df.collect()
    assert sorted((row[0], row.label) for row in rows) == sorted(
        pair for pair in labels if pair[0] % 5 == 0
    )
    assert all(0 < row[-1] < 1 for row in rows)
    return [(row.label, row[-1]) for row in rows]


@parametrize_classifiers
def test_classifier_beats_the_base_rate(
    spark, large_shop, tmp_path, job, labels_sql, folder
):
    labels = query(large_shop, labels_sql)
    predictions = validate_and_collect_scores(
        job(spark, large_shop, str(tmp_path)), labels
    )
    base_rate = mean(label for key, label in labels if key % 5)
    loss = log_loss(predictions)
    baseline_loss = log_loss((label, base_rate) for label, _ in predictions)
    assert loss <= 0.95 * baseline_loss

    (metrics,) = read_table(
        spark, str(tmp_path / "ml" / folder / "evaluation")
    ).collect()
    assert metrics[1:3] == pytest.approx((loss, baseline_loss), rel=1e-3)


@parametrize_classifiers
@parametrize_edge_case_datasets
def test_classifier_scores_every_held_out_example(
    huge, tables, job, labels_sql, folder
):
    validate_and_collect_scores(job(huge, tables), query(tables, labels_sql))


def test_held_out_labels_do_not_leak_into_classifier(spark, shop, tmp_path):
    is_example = "lower(trim(payment_status)) IN ('failed', 'paid')"
    status_expr = f"if(payment_id % 5 = 0 AND {is_example}, 'failed', payment_status) AS payment_status"
    payments_sql = (
        f"SELECT * REPLACE ({status_expr}, 1::BIGINT AS paid_at) FROM silver_payments"
    )
    relabelled_dir = copy_dataset_with_overrides(
        shop, tmp_path / "relabelled", silver_payments=payments_sql
    )
    before, after = (
        dict(ml.payment_failure_model(spark, data_dir).drop("label").collect())
        for data_dir in (shop, relabelled_dir)
    )
    assert after == pytest.approx(before)


def evaluate_recommendations(spark, data_dir):
    """Validate the recommendations and return hit counts for the model and popularity baseline."""
    train_purchases = defaultdict(set)
    held_out_purchases = set()
    for customer, product, is_train in query(data_dir, FIRST_PURCHASES_SQL):
        if is_train:
            train_purchases[customer].add(product)
        else:
            held_out_purchases.add((customer, product))
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    for customer, rank, product, score in collect_sorted_rows(
        ml.product_recommendations(spark, data_dir)
    ):
        recommendations[customer].append((-score, product))
        assert rank == len(recommendations[customer]) and math.isfinite(score)
        assert product in buyer_counts and product not in train_purchases[customer]
    hits = baseline_hits = 0
    for customer, products in train_purchases.items():
        popular = [
            candidate
            for candidate in popularity_ranking[: 10 + len(products)]
            if candidate not in products
        ][:10]
        assert recommendations[customer] == sorted(recommendations[customer])
        assert len({product for _, product in recommendations[customer]}) == len(
            popular
        )
        hits += sum(
            (customer, product) in held_out_purchases
            for _, product in recommendations[customer]
        )
        baseline_hits += sum(
            (customer, product) in held_out_purchases for product in popular
        )
    return hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, large_shop):
    hits, baseline_hits = evaluate_recommendations(spark, large_shop)
    assert hits > baseline_hits


@parametrize_edge_case_datasets
def test_recommendations_are_valid_on_edge_case_data(huge, tables):
    evaluate_recommendations(huge, tables)


def test_top_products_are_exact_with_early_termination(spark):
    rng = np.random.default_rng(2)
    user_factors = rng.normal(size=(30, 3))
    item_factors = rng.normal(size=(2000, 3)) / np.arange(1, 2001)[:, None]
    is_purchased = rng.random((30, 2000)) < 0.2
    recommendations_df = top_products(
        make_df(
            spark,
            enumerate(user_factors.tolist()),
            "customer_id bigint, vector array<double>",
        ),
        make_df(
            spark,
            enumerate(item_factors.tolist()),
            "product_id bigint, vector array<double>",
        ),
        make_df(
            spark,
            np.argwhere(is_purchased).tolist(),
            "customer_id bigint, product_id bigint",
        ),
        count=3,
        block_size=16,
    )
    expected = np.argsort(
        np.where(is_purchased, np.inf, -user_factors @ item_factors.T), axis=1
    )[:, :3]
    assert [
        row[2] for row in collect_sorted_rows(recommendations_df)
    ] == expected.ravel().tolist()


def search_recommendations(spark, user_factors, item_factors, is_purchased, **options):
    recommendations_df = top_products(
        make_df(
            spark,
            enumerate(user_factors.tolist()),
            "customer_id bigint, vector array<double>",
        ),
        make_df(
            spark,
            enumerate(item_factors.tolist()),
            "product_id bigint, vector array<double>",
        ),
        make_df(
            spark,
            np.argwhere(is_purchased).tolist(),
            "customer_id bigint, product_id bigint",
        ),
        **options,
    )
    return [row[2] for row in collect_sorted_rows(recommendations_df)]


def test_bias_term_does_not_prevent_early_termination_for_small_user_factors(
    spark, monkeypatch
):
    block_search_spy = Mock(wraps=ml.top_products._best_of_block)
    monkeypatch.setattr(ml.top_products, "_best_of_block", block_search_spy)
    user_factors = np.array([[0.01, 1.0], [0.02, 1.0]])
    item_factors = np.column_stack([np.linspace(1, 0.1, 40), np.full(40, 0.001)])
    assert search_recommendations(
        spark, user_factors, item_factors, np.eye(2, 40), count=2, block_size=10
    ) == [1, 2, 0, 2]
    assert block_search_spy.call_count == 1


@pytest.mark.parametrize("block_size", [700, 1500])
def test_top_products_distinguish_close_scores_and_break_ties_by_lowest_id(
    spark, block_size
):
    rng = np.random.default_rng(3)
    user_factors = np.column_stack([rng.integers(-3, 4, size=(20, 3)), np.ones(20)])
    item_factors = (
        rng.integers(-1, 2, size=(1500, 4)) + rng.integers(3, size=(1500, 4)) * 1e-9
    )
    user_factors[0], item_factors[-1] = (0, 0, 0, 1), (0, 0, 0, 50)
    is_purchased = rng.random((20, 1500)) < 0.1
    negated_scores = np.where(
        is_purchased, np.inf, -(user_factors @ item_factors.T).round(10)
    )
    expected = np.argsort(negated_scores, axis=1, kind="stable")[:, :5].ravel().tolist()
    assert (
        search_recommendations(
            spark,
            user_factors,
            item_factors,
            is_purchased,
            count=5,
            block_size=block_size,
        )
        == expected
    )


def test_popular_recommendations_find_unpurchased_products_for_heavy_buyer(spark):
    purchases = [(1, product) for product in range(100) if product not in (40, 98)]
    purchases_df = make_df(
        spark, [*purchases, (2, 40), (2, 98)], "customer_id bigint, product_id bigint"
    )
    recommendations_df = recommend_popular(
        purchases_df, rank_by_popularity(purchases_df), count=3
    ).drop("popularity")
    assert collect_sorted_rows(recommendations_df) == [
        (1, 40),
        (1, 98),
        (2, 0),
        (2, 1),
        (2, 2),
    ]


def evaluate_forecast(spark, data_dir):
    """Validate the forecast and return total absolute errors for it and the four-week mean."""
    units = defaultdict(Counter)
    for category, day, total in query(data_dir, DAILY_UNITS_SQL):
        units[category][(day - day.fromisoformat("2024-09-16")).days] = total
    train_categories = sorted(
        category for category, days in units.items() if min(days) <= 0
    )
    expected = [
        (category, days_ahead)
        for category in train_categories
        for days_ahead in range(1, 15)
    ]

    rows = collect_sorted_rows(ml.category_demand_forecast(spark, data_dir))
    assert [(row[0], row[1].day - 16) for row in rows] == expected
    error = baseline_error = 0
    for category, day, actual, forecast in rows:
        assert actual == units[category][day.day - 16] and 0 <= forecast < math.inf
        error += abs(forecast - actual)
        baseline_error += abs(mean(units[category][-lag] for lag in range(28)) - actual)
    return error, baseline_error


def test_forecast_beats_the_recent_mean(spark, large_shop):
    error, baseline_error = evaluate_forecast(spark, large_shop)
    assert error < baseline_error


@parametrize_edge_case_datasets
def test_forecast_covers_every_category_on_edge_case_data(huge, tables):
    evaluate_forecast(huge, tables)


@pytest.mark.parametrize(
    ("job", "first_unseen_day"),
    [
        (ml.product_recommendations, "2024-09-01"),
        (ml.category_demand_forecast, "2024-09-17"),
    ],
)
def test_orders_after_training_cutoff_do_not_leak_into_model(
    spark, shop, tmp_path, job, first_unseen_day
):
    train_orders_sql = (
        f"FROM silver_orders WHERE make_timestamp(order_date) < '{first_unseen_day}'"
    )
    train_dir = copy_dataset_with_overrides(
        shop, tmp_path / "earlier", silver_orders=train_orders_sql
    )
    full_result, train_only_result = (
        job(spark, data_dir).drop("actual_units") for data_dir in (shop, train_dir)
    )
    assert collect_sorted_rows(full_result) == collect_sorted_rows(train_only_result)


def test_segments_explain_most_of_the_variance(spark, large_shop, tmp_path):
    buyers = ml.customer_segments(spark, large_shop, str(tmp_path)).collect()
    log_features = np.log1p(np.array([row[1:4] for row in buyers], dtype=float))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    segments = np.array([row.segment for row in buyers])
    clusters = [scaled_features[segments == segment] for segment in range(5)]
    assert (
        sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)
        <= 0.4 * (scaled_features**2).sum()
    )

    profiles = collect_sorted_rows(
        read_table(spark, str(tmp_path / "ml/segment_profiles"))
    )
    assert [row[1:3] for row in profiles] == [
        (len(cluster), pytest.approx(tuple(cluster.mean(axis=0))))
        for cluster in clusters
    ]


@parametrize_edge_case_datasets
def test_every_buyer_has_rfm_features_and_a_segment(huge, tables):
    expected_sql = """
        SELECT customer_id, max(max(day)) OVER () - max(day), count(*)
        FROM (SELECT customer_id, make_timestamp(order_date)::DATE AS day FROM silver_orders)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY customer_id"""
    buyers = collect_sorted_rows(ml.customer_segments(huge, tables))
    assert [row[:3] for row in buyers] == sorted(query(tables, expected_sql))
    assert all(spend >= 0 and segment in range(5) for *_, spend, segment in buyers)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_identical_buyers_share_a_segment_and_outliers_get_separate_segments(
    spark, kinds
):
    typical_orders = [(customer, 0, None) for customer in range(100, 400)]
    outlier_orders = [
        (order_count, 0, None)
        for order_count in range(2, kinds + 1)
        for _ in range(order_count)
    ]
    schema = "customer_id bigint, order_date bigint, total_amount string"
    orders_df = make_df(spark, typical_orders + outlier_orders, schema)
    pairs = collect_sorted_rows(
        segment_buyers(orders_df).select("frequency", "segment").distinct()
    )
    assert len(pairs) == len({segment for _, segment in pairs}) == kinds
