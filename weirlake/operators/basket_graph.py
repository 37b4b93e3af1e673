"""Item co-occurrence graph, with edges weighted by the number of baskets containing both items."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_count,
    bitmap_or_agg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from weirlake.operators.baskets import (
    LARGE_BASKET_THRESHOLD,
    split_large_baskets,
    generate_item_pairs,
)
from weirlake.operators.joins import HotKeys, Salt, join_many_to_many, join_parent
from weirlake.operators.ordered import OrderedGroups, count_before
from weirlake.operators.sizing import is_auto_broadcast, shuffle_partitions
from weirlake.storage.scratch import materialize, materialize_buckets

_CHECKPOINT_INTERVAL = 2


class NotConvergedError(RuntimeError):
    """Raised when the scores do not converge within the iteration limit."""


@dataclass(frozen=True)
class BasketGraph:
    """Weighted edges (``links``) from regular baskets, plus the members of any ``large`` baskets.

    A large basket forms a clique with too many edges to enumerate.
    """

    links: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls, members: DataFrame, large_basket: int = LARGE_BASKET_THRESHOLD
    ) -> BasketGraph:
        """Build the graph from distinct, non-null ``(basket, item)`` rows."""
        regular_members, large_members = split_large_baskets(members, large_basket)
        return cls(materialize(_build_edges(regular_members)), large_members)


def count_neighbours(graph: BasketGraph) -> DataFrame:
    """Count the distinct ``neighbours`` of each ``item`` that has at least one.

    Pairs are not enumerated for large baskets. An item's neighbours in those are counted from the
    union of their membership bitmaps, then explicit edges to any other items are added.
    """
    if graph.large is None:
        return _compute_degrees(graph.links)
    # Items in the same large baskets have equal hash sums, so they share one bitmap union.
    hash_sums = [
        F.sum(xxhash64("basket", lit(seed)).cast("decimal(38,0)")) for seed in range(2)
    ]
    item_classes = materialize(
        graph.large.groupBy("item").agg(
            array(*hash_sums).alias("class"), count("*").alias("held")
        )
    )
    large_counts = join_parent(
        item_classes,
        _count_class_neighbours(graph.large, item_classes),
        "class",
        spread_by="item",
    )
    remaining_edges = graph.links.join(
        _find_edges_in_large_baskets(graph, item_classes),
        ["item", "later_item"],
        "anti",
    )
    counts = _compute_degrees(remaining_edges).union(
        large_counts.select("item", "neighbours")
    )
    return counts.groupBy("item").agg(F.sum("neighbours").alias("neighbours"))


def pagerank(
    graph: BasketGraph,
    damping: float = 0.85,
    tolerance: float = 0.0009,
    max_steps: int = 200,
) -> DataFrame:
    """Compute each connected ``item``'s weighted PageRank ``score`` within a relative ``tolerance``.

    Let degree_share be an item's share of the total weighted degree. If every residual is at most
    m * (1 - damping) * (1 / items + degree_share), then every score's error is at most
    m * (score + degree_share). Iteration stops once this bound meets the tolerance.
    """
    propagator = _ScorePropagator(graph)
    if propagator.item_count == 0:
        return propagator.items.select("item", lit(0.0).alias("score"))
    uniform_share = 1 / propagator.item_count
    degree_share = col("degree") / propagator.total_degree
    power_update = (1 - damping) * uniform_share + damping * col("inflow")
    residual = F.abs(power_update - col("score")) / (
        (1 - damping) * (uniform_share + degree_share)
    )
    error_bound = F.max("misfit") * (1 + F.max(degree_share / F.abs("last")))

    # Edges are symmetric, so momentum provably accelerates the slowest-converging components. The
    # first steps skip it, as plain power iteration removes most of the initial error faster.
    momentum = 1.0
    optimal_momentum = 2 / (1 + (1 - damping**2) ** 0.5)
    initial_score = (1 - damping) * uniform_share + damping * degree_share
    scores = propagator.items.select(
        "item", "degree", initial_score.alias("score"), initial_score.alias("last")
    )
    for _ in range(0, max_steps, _CHECKPOINT_INTERVAL):
        next_score = (momentum * power_update + (1 - momentum) * col("last")).alias(
            "score"
        )
        output_cols = [
            "item",
            "degree",
            next_score,
            col("score").alias("last"),
            residual.alias("misfit"),
        ]
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = propagator.with_inflow(scores).select(*output_cols)
        observation = Observation()
        scores = materialize(scores.observe(observation, error_bound.alias("error")))
        if observation.get["error"] <= tolerance:
            return scores.select("item", col("last").alias("score"))
        momentum = optimal_momentum
    raise NotConvergedError(
        f"PageRank is not within {tolerance} after {max_steps} steps"
    )


class _ScorePropagator:
    """Propagates scores along the edges of a graph.

    A large basket acts as a hub: each member contributes once and receives the total, so the cost
    is linear in basket size. Each item also has a self-loop that cancels its own contributions
    and passes its columns through the iteration, keeping the multi-iteration query plan linear.
    Unless the scores are small enough to broadcast, the edges are bucketed once to avoid
    shuffling them in every iteration.
    """

    def __init__(self, graph: BasketGraph):
        bidirectional_expr = (
            "stack(2, item, later_item, later_item, item) AS (item, target)"
        )
        edges = graph.links.selectExpr(
            bidirectional_expr, "false AS pooled", "weight", "weight AS degree"
        )
        if graph.large is not None:
            edges = edges.union(
                graph.large.selectExpr("item", "basket", "true", "1", "size - 1")
            )
        self.items = materialize(
            edges.groupBy("item").agg(
                F.sum("degree").alias("degree"), count_if("pooled").alias("pools")
            )
        )
        self.item_count, self.total_degree = self.items.agg(
            count("*"), F.sum("degree")
        ).first()

        self_loops = self.items.selectExpr(
            "item", "item AS target", "false AS pooled", "-pools AS weight"
        )
        self._routes = edges.drop("degree").unionByName(self_loops)
        self._salt = None
        if not is_auto_broadcast(self.items):
            num_buckets = shuffle_partitions(edges.sparkSession)
            self._salt = Salt(["item"], HotKeys.of(edges, "item"), 4 * num_buckets)
            salted_edges = self._routes.withColumn("salt", self._salt.one("target"))
            self._routes = materialize_buckets(
                salted_edges, ["item", "salt"], num_buckets
            )
        self._collectors = self._hot_targets = None
        if graph.large is not None:
            members = graph.large.selectExpr(
                "item", "basket AS target", "true AS pooled"
            )
            self._collectors = members.unionByName(self_loops.drop("weight"))
            self._hot_targets = HotKeys.of(members, "target", "pooled")

    def with_inflow(self, scores: DataFrame) -> DataFrame:
        """Sum neighbour contributions into ``inflow``, keeping ``degree``, ``score`` and ``last``."""
        target_key = ["target", "pooled"]
        passthrough_cols = ["degree", "score", "last"]
        if self._salt is None:
            contributions = self._routes.join(broadcast(scores), "item")
        else:
            contributions = self._routes.join(
                scores.withColumn("salt", self._salt.each()), ["item", "salt"]
            )
        target_inflows = contributions.groupBy(*target_key).agg(
            expr("sum(weight * score / degree) AS inflow"),
            *[
                expr(f"max(if(item = target AND NOT pooled, {c}, NULL)) AS {c}")
                for c in passthrough_cols
            ],
        )
        if self._collectors is None:
            return target_inflows.withColumnRenamed("target", "item")
        item_inflows = join_parent(
            self._collectors,
            target_inflows,
            target_key,
            "inner",
            spread_by="item",
            hot=self._hot_targets,
        )
        return item_inflows.groupBy("item").agg(
            F.sum("inflow").alias("inflow"),
            *[F.max(name).alias(name) for name in passthrough_cols],
        )


def _build_edges(members: DataFrame) -> DataFrame:
    pairs = generate_item_pairs(members, ["basket"])
    return pairs.groupBy("item", "later_item").agg(count("*").alias("weight"))


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(explode(array("item", "later_item")).alias("item"))
    return endpoints.groupBy("item").agg(count("*").alias("neighbours"))


def _count_class_neighbours(
    large_members: DataFrame, item_classes: DataFrame
) -> DataFrame:
    """For each ``class``, count the other distinct items in any of its large baskets."""
    item_indices = (
        OrderedGroups.of(item_classes.select("item"), [], ["item"])
        .scan(place=count_before())
        .rows
    )
    bitmaps = materialize(
        join_parent(large_members, item_indices, "item", "inner", spread_by="basket")
        .groupBy("basket", expr("bitmap_bucket_number(place + 1) AS chunk"))
        .agg(expr("bitmap_construct_agg(bitmap_bit_position(place + 1)) AS bitmap"))
    )
    representatives = item_classes.groupBy("class").agg(F.min("item").alias("item"))
    class_baskets = materialize(
        join_parent(large_members, representatives, "item", "inner", spread_by="basket")
    )
    return (
        join_many_to_many(class_baskets, bitmaps, ["basket"], "item", "chunk")
        .groupBy("class", "chunk")
        .agg(bitmap_count(bitmap_or_agg("bitmap")).alias("items"))
        .groupBy("class")
        .agg((F.sum("items") - 1).alias("neighbours"))
    )


def _find_edges_in_large_baskets(
    graph: BasketGraph, item_classes: DataFrame
) -> DataFrame:
    """Return edges whose endpoints share a large basket, probing from the one in fewer baskets."""
    endpoint_cols = ["item", "later_item"]
    edges = graph.links
    edge = struct(*endpoint_cols)
    for endpoint in endpoint_cols:
        basket_counts = item_classes.selectExpr(
            f"item AS {endpoint}", f"held AS {endpoint}_held"
        )
        edges = join_parent(
            edges, basket_counts, endpoint, "inner", spread_by=edge, hot=graph.links
        )
    is_rarer = "item_held <= later_item_held"
    oriented_edges = edges.select(
        edge.alias("link"),
        expr(f"if({is_rarer}, item, later_item) AS item"),
        expr(f"if({is_rarer}, later_item, item) AS other"),
    )
    probes = join_many_to_many(
        materialize(oriented_edges), graph.large, ["item"], "other", "basket"
    )
    probes = materialize(probes.selectExpr("link", "basket", "other AS item"))
    matches = join_parent(
        probes, graph.large, ["basket", "item"], "semi", spread_by="link"
    )
    return matches.select("link.*").distinct()
