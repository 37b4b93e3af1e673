"""Depth-first ordering of reply trees, for conversations of any size and depth.

An Euler tour enters and exits each message once, and each step's predecessor can be derived from
parent and sibling links alone. Steps are numbered by list ranking with pointer jumping, which takes
a logarithmic number of self-joins with at most one match per step. No conversation or root path is
ever materialized in a single task. Conversations known to be short can instead be sorted by root
path, which needs no join.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    isnotnull,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from weirlake.llm.cluster import checkpoint
from weirlake.operators.joins import join_parent
from weirlake.operators.ordered import OrderedGroups, previous_non_null

# Parents have smaller numbers, so one pass over the links in descending order reaches the root.
_PATH_FROM_ROOT = """
    aggregate(links, array(number),
              (path, link) -> if(link.number = path[0], concat(array(link.parent), path), path))"""


def order_replies(messages: DataFrame) -> DataFrame:
    """Add each message's depth-first ``position`` and ``depth``, both zero-based.

    Within a ``conversation``, ``number`` must be consecutive from 0. Every message except the first
    must have a smaller number as its ``parent``. Siblings are ordered by number.
    """
    tree_stats = expr("any(parent <> number - 1)").alias("branches"), count("*").alias(
        "size"
    )
    branching_trees = checkpoint(
        messages.groupBy("conversation").agg(*tree_stats).where("branches")
    )
    edges = messages.select("conversation", "number", "parent")
    tree_edges = join_parent(
        edges, branching_trees, "conversation", "inner", spread_by="number"
    )
    max_tree_size = branching_trees.select(F.max("size")).first()[0] or 0
    entry_steps = _rank_euler_tour(
        _build_euler_tour(checkpoint(tree_edges)), max_tree_size
    ).where("step % 2 = 0")
    ranks = entry_steps.selectExpr(
        "conversation", "step DIV 2 AS number", "entered", "left"
    )
    # Conversations without branches are already in order.
    return (
        messages.join(ranks, ["conversation", "number"], "left")
        .withColumn("position", expr("coalesce(entered - 1, number)"))
        .withColumn("depth", expr("coalesce(entered - 1 - left, number)"))
        .drop("entered", "left")
    )


def order_short_replies(messages: DataFrame, key: str = "conversation") -> DataFrame:
    """Like ``order_replies``, but partitioned by ``key``. Callers must bound conversation size."""
    window = Window.partitionBy(key)
    edge = when(isnotnull("parent"), struct("number", "parent"))
    return (
        messages.withColumn("links", sort_array(collect_list(edge).over(window), False))
        .withColumn("path", expr(_PATH_FROM_ROOT))
        .withColumn(
            "position", row_number().over(window.orderBy("path")).cast("long") - 1
        )
        .withColumn("depth", size("path").cast("long") - 1)
        .drop("links", "path")
    )


def _build_euler_tour(messages: DataFrame) -> DataFrame:
    """Emit steps ``2n`` (entry) and ``2n + 1`` (exit) per message; ``before`` is the prior step."""
    siblings = OrderedGroups.of(messages, ["conversation", "parent"], ["number"])
    entry_steps = siblings.scan(sibling=previous_non_null("number")).rows.selectExpr(
        "conversation",
        "size",
        "2 * number",
        "coalesce(2 * sibling + 1, 2 * parent)",
        "1L",
        "0L",
    )
    last_replies = messages.groupBy("conversation", "parent").agg(F.max("number"))
    exit_steps = messages.join(
        last_replies.toDF("conversation", "number", "reply"),
        ["conversation", "number"],
        "left",
    ).selectExpr(
        "conversation",
        "size",
        "2 * number + 1",
        "coalesce(2 * reply + 1, 2 * number)",
        "0L",
        "1L",
    )
    return entry_steps.union(exit_steps).toDF(
        "conversation", "size", "step", "before", "entered", "left"
    )


def _rank_euler_tour(steps: DataFrame, max_tree_size: int) -> DataFrame:
    """Compute running totals of ``entered`` and ``left``. Short conversations finish early."""
    steps = checkpoint(steps)
    finished = []
    jump_distance = 1
    while jump_distance < 2 * max_tree_size:
        finished.append(steps.where(f"2 * size <= {jump_distance}"))
        active = steps.where(f"2 * size > {jump_distance}")
        join_condition = expr(
            "own.conversation = far.conversation AND own.before = far.step"
        )
        joined = active.alias("own").join(active.alias("far"), join_condition, "left")
        steps = checkpoint(
            joined.selectExpr(
                "own.conversation",
                "own.size",
                "own.step",
                "far.before",
                "own.entered + coalesce(far.entered, 0) AS entered",
                "own.left + coalesce(far.left, 0) AS left",
            )
        )
        jump_distance *= 2
    return reduce(DataFrame.union, finished, steps)
