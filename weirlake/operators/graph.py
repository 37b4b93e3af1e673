"""Connected components. Each iteration is written to shared storage to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from weirlake.operators.joins import join_parent
from weirlake.operators.sizing import reusable
from weirlake.storage.scratch import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component. Roots are omitted.

    ``edges`` has two columns of node ids. The large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), alternate until every component is a
    star. This takes a logarithmic number of steps even for chains, and never adds edges.
    """
    oriented_edges = edges.select(greatest(*edges.columns), least(*edges.columns))
    edges = materialize(
        oriented_edges.toDF("node", "root").where("node <> root").distinct()
    )
    while not _is_star_forest(edges):
        large_star_edges = reusable(_large_star(edges))
        previous_edges = edges
        edges = materialize(_small_star(large_star_edges))
        discard(previous_edges, large_star_edges)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    violation_flags = endpoints.groupBy("id").agg(
        expr("any(has_root) AND count(*) > 1").alias("tangled")
    )
    return violation_flags.where("tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = join_parent(edges, min_neighbours, "root", spread_by="node")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        join_parent(edges, min_neighbours, "node", "inner", spread_by="root")
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )
