"""Exact co-occurrence counts that scale to very large baskets.

All functions take *members*: distinct, non-null ``(basket, item)`` rows. Combinations are
enumerated within regular baskets, where their number per member is bounded. Large baskets, such
as a bulk import recorded as one order, are handled with lookups instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from weirlake.operators.changes import top_per_key
from weirlake.operators.joins import HotKeys, join_parent
from weirlake.operators.sizing import is_auto_broadcast, reusable
from weirlake.storage.scratch import materialize

LARGE_BASKET_THRESHOLD = 128


def find_frequent_itemsets(
    members: DataFrame,
    min_support: int,
    max_size: int,
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> dict[int, DataFrame]:
    """Return the itemsets that occur in at least ``min_support`` baskets, keyed by itemset size.

    Each row has the ``items`` in ascending order and their support count, ``baskets``.

    Candidates extend frequent itemsets one item at a time, as in Apriori. Each item is *withheld*
    from its ``min_support - 1`` biggest large baskets during candidate generation. No frequent
    itemset is missed, because its smallest basket can't be among those for any of its items.
    Support from the withheld baskets is then added with a bounded number of lookups per itemset.
    """
    is_frequent = col("baskets") >= min_support
    support = count("*").alias("baskets")
    frequent_items = materialize(
        members.groupBy("item").agg(support).where(is_frequent)
    )
    itemsets_by_size = {
        1: frequent_items.select(array("item").alias("items"), "baskets")
    }
    occurrences = reusable(
        join_parent(members, frequent_items, "item", "semi", spread_by="basket")
    )

    occurrences, large_members = split_large_baskets(occurrences, large_basket)
    if large_members is not None:
        largest_first = [desc("size"), desc("basket")]
        withheld = materialize(
            top_per_key(large_members, ["item"], largest_first, min_support - 1)
        )
        remaining_members = materialize(
            large_members.join(withheld, ["basket", "item"], "anti")
        )
        if not remaining_members.isEmpty():
            occurrences = occurrences.unionByName(
                remaining_members, allowMissingColumns=True
            )

    occurrences = occurrences.withColumn("prefix", array().cast("array<bigint>"))
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(occurrences)
        counts = candidates.groupBy("items").agg(support)
        if large_members is not None:
            counts = _add_withheld_support(
                materialize(counts), withheld, large_members, min_support
            )
        itemsets = itemsets_by_size[size] = materialize(counts.where(is_frequent))
        if size < max_size:
            can_broadcast = is_auto_broadcast(itemsets)
            hot_keys = (
                HotKeys()
                if can_broadcast
                else HotKeys.of_counts(itemsets, "items", "baskets")
            )
            frequent_candidates = join_parent(
                candidates, itemsets, "items", "semi", spread_by="basket", hot=hot_keys
            )
            occurrences = materialize(frequent_candidates.drop("items"))
    return itemsets_by_size


def split_large_baskets(
    members: DataFrame, threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return regular-basket members, and large-basket members with their ``size`` (or ``None``)."""
    basket_sizes = members.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = reusable(basket_sizes.where(col("size") > threshold))
    if large_baskets.isEmpty():
        return members, None
    with_size = materialize(
        join_parent(members, large_baskets, "basket", spread_by="item")
    )
    return with_size.where("size IS NULL").drop("size"), with_size.where(
        "size IS NOT NULL"
    )


def generate_item_pairs(members: DataFrame, group_cols: list[str]) -> DataFrame:
    """Pair each ``item`` with every greater ``later_item`` in the same group.

    Groups with a ``size`` are large, so their self-join is salted on both sides to avoid skew.
    """
    left = members
    right = members.withColumnRenamed("item", "later_item")
    if "size" in members.columns:
        num_salts = coalesce(ceil(sqrt("size") / 16), lit(1))
        all_salts = explode(sequence(lit(0), num_salts - 1))
        left = left.withColumn("row", pmod(xxhash64("item"), num_salts))
        right = right.withColumn("col", pmod(xxhash64("later_item"), num_salts))
        left = left.withColumn("col", all_salts)
        right = right.withColumn("row", all_salts)
        group_cols = [*group_cols, "row", "col"]
    pairs = left.join(right.select(*group_cols, "later_item"), group_cols)
    return pairs.where("item < later_item").drop("row", "col")


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Merge itemsets within a basket that share a ``prefix`` and differ in their last ``item``."""
    return (
        generate_item_pairs(occurrences, ["basket", "prefix"])
        .withColumn("prefix", array_append("prefix", col("item")))
        .drop("item")
        .withColumnRenamed("later_item", "item")
        .withColumn("items", array_append("prefix", col("item")))
    )


def _add_withheld_support(
    counts: DataFrame, withheld: DataFrame, large_members: DataFrame, min_support: int
) -> DataFrame:
    """Add support from baskets that contain the whole itemset but had one of its items withheld."""
    max_extra_support = withheld.select("basket").distinct().count()
    counts = counts.where(col("baskets") >= min_support - max_extra_support)
    # An item is withheld from fewer than ``min_support`` baskets, which bounds these lists.
    withheld_baskets = withheld.groupBy("item").agg(
        collect_list("basket").alias("to_probe")
    )
    exploded_itemsets = counts.select("items", explode("items").alias("item"))
    probes = reusable(
        join_parent(
            exploded_itemsets, withheld_baskets, "item", "inner", spread_by="items"
        )
        .select("items", explode("to_probe").alias("basket"))
        .distinct()
        .withColumn("item", explode("items"))
    )
    matches = join_parent(
        probes, large_members, ["basket", "item"], "semi", spread_by="items"
    )
    full_matches = (
        matches.groupBy("items", "basket").count().where("count = size(items)")
    )
    combined_counts = counts.unionByName(
        full_matches.select("items", lit(1).alias("baskets"))
    )
    return combined_counts.groupBy("items").agg(F.sum("baskets").alias("baskets"))
