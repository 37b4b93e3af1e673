"""Market basket analysis: product pairs, frequent itemsets and co-purchase ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from weirlake.operators.basket_graph import BasketGraph, count_neighbours, pagerank
from weirlake.operators.baskets import find_frequent_itemsets
from weirlake.operators.changes import union_all
from weirlake.operators.joins import join_parent
from weirlake.operators.sizing import reusable
from weirlake.sources.dataset import open_dataset
from weirlake.storage.versioned import publish
from weirlake.tables import ORDER_ITEMS


def distinct_basket_items(order_items: DataFrame) -> DataFrame:
    """Return the distinct products in each order as non-null ``(basket, item)`` rows."""
    basket_items = order_items.selectExpr("order_id AS basket", "product_id AS item")
    return reusable(
        basket_items.where("basket IS NOT NULL AND item IS NOT NULL").distinct()
    )


def product_pairs(order_items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` orders, with confidence and lift."""
    basket_items = distinct_basket_items(order_items)
    itemsets = find_frequent_itemsets(basket_items, min_baskets, max_size=2)
    pair_counts = itemsets[2].selectExpr(
        "items",
        "items[0] AS product_a",
        "items[1] AS product_b",
        "baskets AS baskets_both",
    )
    pairs = pair_counts
    for side in ("a", "b"):
        join_key = f"product_{side}"
        support = itemsets[1].selectExpr(
            f"items[0] AS {join_key}", f"baskets AS baskets_{side}"
        )
        pairs = join_parent(
            pairs, support, join_key, spread_by="items", hot=pair_counts
        )
    total_baskets = basket_items.select(count_distinct("basket")).scalar()
    confidence = col("baskets_both") / col("baskets_a")
    return pairs.select(
        "product_a",
        "product_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        (confidence * total_baskets / col("baskets_b")).alias("lift"),
    )


def product_sets(
    order_items: DataFrame, min_baskets: int = 5, max_size: int = 4
) -> DataFrame:
    """Return frequent itemsets of two to ``max_size`` products.

    An itemset is ``maximal`` if no larger itemset in the result contains it.
    """
    sets_by_size = find_frequent_itemsets(
        distinct_basket_items(order_items), min_baskets, max_size
    )
    itemsets = union_all(sets_by_size[size] for size in range(2, max_size + 1))
    subsets = (
        itemsets.where("size(items) > 2")
        .selectExpr(
            "explode(transform(items, item -> array_remove(items, item))) AS items"
        )
        .distinct()
        .withColumn("contained", lit(True))
    )
    return itemsets.join(subsets, "items", "left").selectExpr(
        "items AS product_ids",
        "size(items) AS set_size",
        "baskets",
        "contained IS NULL AS maximal",
    )


def copurchase_rank(order_items: DataFrame) -> DataFrame:
    """Return the degree and PageRank of each connected product in the co-purchase graph."""
    graph = BasketGraph.of(distinct_basket_items(order_items))
    ranked = pagerank(graph).join(count_neighbours(graph), "item")
    return ranked.selectExpr("item AS product_id", "neighbours", "score")


def gold_product_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find products bought together, with confidence and lift, for cross-selling."""
    order_items = open_dataset(spark, data_dir).silver(ORDER_ITEMS)
    return publish(product_pairs(order_items), output_dir, "gold/product_pairs")


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to four products as bundle candidates."""
    return product_sets(open_dataset(spark, data_dir).silver(ORDER_ITEMS))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph."""
    return copurchase_rank(open_dataset(spark, data_dir).silver(ORDER_ITEMS))
