"""Test co-occurrence counts, PageRank and connected components against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from tests.support import make_df, query, collect_sorted_rows
from weirlake import gold
from weirlake.operators.basket_graph import (
    BasketGraph,
    NotConvergedError,
    count_neighbours,
    pagerank,
)
from weirlake.operators.baskets import find_frequent_itemsets
from weirlake.operators.graph import connected_components

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, rows, "basket bigint, item bigint")


def make_random_baskets(sizes, items):
    rng = random.Random(5)
    return [sorted(rng.sample(range(items), size)) for size in sizes]


def compute_edge_weights(baskets):
    return Counter(pair for basket in baskets for pair in permutations(basket, 2))


def exact_pagerank(baskets):
    weights = compute_edge_weights(baskets)
    index = {item: i for i, item in enumerate({item for item, _ in weights})}
    adjacency = np.zeros((len(index), len(index)))
    for (item, neighbour), weight in weights.items():
        adjacency[index[item], index[neighbour]] = weight
    coefficients = np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            index, np.linalg.solve(coefficients, np.full(len(index), 0.15 / len(index)))
        )
    )


def test_itemsets_are_exact_without_enumerating_large_baskets(spark):
    baskets = make_random_baskets([1, 2, 3, 4] * 15 + [7, 8, 9, 12, 12, 15], items=16)
    itemsets_by_size = find_frequent_itemsets(
        make_basket_items_df(spark, baskets), 4, max_size=4, large_basket=5
    )
    for size, itemsets_df in itemsets_by_size.items():
        counts = Counter(
            items for basket in baskets for items in combinations(basket, size)
        )
        expected = sorted(entry for entry in counts.items() if entry[1] >= 4)
        assert expected and collect_sorted_rows(itemsets_df) == expected


def test_pair_counts_are_exact_with_many_overlapping_large_baskets(spark):
    baskets = make_random_baskets([150] * 100 + [3] * 500, items=3000)
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = sorted(entry for entry in counts.items() if entry[1] >= 3)
    assert (
        collect_sorted_rows(
            find_frequent_itemsets(make_basket_items_df(spark, baskets), 3, max_size=2)[
                2
            ]
        )
        == expected
    )


def test_very_large_basket_avoids_pair_explosion(spark):
    large_basket_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    singletons_df = spark.range(400_000).selectExpr(
        "id + 10 AS basket", "id DIV 2 AS item"
    )
    basket_items_df = large_basket_df.union(singletons_df).union(
        make_basket_items_df(spark, [[1, 2, 3], [1, 2, -7]])
    )
    assert collect_sorted_rows(
        find_frequent_itemsets(basket_items_df, 3, max_size=2)[2]
    ) == [((1, 2), 3)]
    counts_df = (
        count_neighbours(BasketGraph.of(basket_items_df)).groupBy("neighbours").count()
    )
    assert collect_sorted_rows(counts_df) == [(2, 1), (199_999, 199_998), (200_000, 2)]


@pytest.mark.parametrize("large_baskets", [0, 3, 70])
def test_neighbour_counts(huge, large_baskets):
    baskets = make_random_baskets([1, 2, 3] * 30 + [6] * large_baskets, items=120)
    expected = Counter(item for item, _ in compute_edge_weights(baskets))
    counts_df = count_neighbours(
        BasketGraph.of(make_basket_items_df(huge, baskets), large_basket=5)
    )
    assert dict(counts_df.collect()) == expected


def test_overlapping_large_baskets_are_not_expanded_into_edges(spark):
    baskets = [*make_random_baskets([300] * 100, items=20_000), [0, 1], [1, 30_000]]
    cooccurring_items = defaultdict(set)
    for basket in baskets:
        for item in basket:
            cooccurring_items[item].update(basket)
    graph = BasketGraph.of(make_basket_items_df(spark, baskets))
    assert graph.links.count() == 2
    assert dict(count_neighbours(graph).collect()) == {
        k: len(v) - 1 for k, v in cooccurring_items.items()
    }


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        pagerank(
            BasketGraph.of(make_basket_items_df(spark, pairwise(range(30)))),
            max_steps=2,
        )


def test_pagerank_on_graphs_that_converge_slowly(spark):
    star = [[0, leaf] for leaf in range(1, 40)]
    chain = [list(edge) for edge in pairwise(range(100, 130))]
    baskets = [
        *star,
        *chain,
        *[[100, 101]] * 20,
        list(range(129, 150)),
        list(range(140, 170)),
    ]
    scores_df = pagerank(
        BasketGraph.of(make_basket_items_df(spark, [*baskets, [999]]), large_basket=5)
    )
    assert dict(scores_df.collect()) == pytest.approx(exact_pagerank(baskets), rel=1e-3)


@pytest.mark.parametrize(
    ("session", "tables"), [("spark", "shop"), ("huge", "odd_shop")]
)
def test_copurchase_rank(request, session, tables):
    session, tables = map(request.getfixturevalue, (session, tables))
    baskets = defaultdict(set)
    order_items_sql = "SELECT order_id, product_id FROM silver_order_items"
    for order_id, product_id in query(
        tables, f"FROM ({order_items_sql}) WHERE COLUMNS(*) IS NOT NULL"
    ):
        baskets[order_id].add(product_id)

    ranked_rows = gold.product_copurchase_rank(session, tables).collect()
    scores = {row.product_id: row.score for row in ranked_rows}
    assert scores == pytest.approx(exact_pagerank(baskets.values()), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)
    neighbour_counts = Counter(
        item for item, _ in compute_edge_weights(baskets.values())
    )
    assert {row.product_id: row.neighbours for row in ranked_rows} == neighbour_counts


def test_copurchase_rank_is_empty_without_edges(spark, empty_shop):
    assert gold.product_copurchase_rank(spark, empty_shop).isEmpty()


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(6).sample(range(10, 300), 290)
    star = [(1000, leaf) for leaf in range(900, 950)]
    edges_df = make_df(
        spark, [*pairwise(chain), *star, *star, (5, 5)], "a bigint, b bigint"
    )
    expected = dict.fromkeys(range(11, 300), 10) | dict.fromkeys(
        [*range(901, 950), 1000], 900
    )
    assert dict(connected_components(edges_df).collect()) == expected
