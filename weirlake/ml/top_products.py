"""Each customer's best products by inner product, exactly, without scoring the whole catalogue.

A score is at most the product of the lengths of its two vectors. Products are therefore searched
from the longest vector down, and a customer drops out once nothing left could enter their list.
The many rarely bought products have short vectors, and few customers ever get to them.

The last dimension is bounded apart from the others, as it usually holds a bias: 1 for a customer
and next to nothing for a product. As part of the length, that 1 would keep everyone searching.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
)

from weirlake.operators.changes import union_all
from weirlake.operators.joins import join_parent
from weirlake.operators.ordered import OrderedGroups, count_before
from weirlake.storage.scratch import materialize

# Ascending order of these puts the best first, and the lesser id first among equals.
_RECOMMENDATIONS_SCHEMA = "array<struct<minus_score double, product_id bigint>>"
_NORM_SQL = (
    "sqrt(aggregate(slice(vector, 1, size(vector) - 1), 0D, (sum, x) -> sum + x * x))"
)
_ABS_BIAS_SQL = "abs(element_at(vector, -1))"

# Rounding hides the last bits of a score, which depend on the order of its sum.
_DECIMALS = 10
_ROUNDING_TOLERANCE = 10.0**-_DECIMALS

_CUSTOMER_BATCH_SIZE = 2048
_PRODUCT_BATCH_SIZE = 512


def top_products(
    customers: DataFrame,
    products: DataFrame,
    owned: DataFrame,
    count: int,
    block_size: int = 262_144,
) -> DataFrame:
    """The ``count`` best products that a customer doesn't own, ranked from 1, with their ``score``.

    ``customers`` and ``products`` have their id and a ``vector`` of doubles. Only ``block_size``
    products are broadcast at a time.
    """
    measured = materialize(products.withColumn("minus_length", -expr(_NORM_SQL)))
    by_length = OrderedGroups.of(measured, [], ["minus_length", "product_id"])
    ranked = materialize(by_length.scan(place=count_before()).rows)
    searching = customers.withColumn("picks", array().cast(_RECOMMENDATIONS_SCHEMA))
    to_beat = coalesce(-get("picks", count - 1)["minus_score"], lit(-np.inf))
    finished = [searching.limit(0)]
    for first in range(0, ranked.count(), block_size):
        block = ranked.where(col("place").between(first, first + block_size - 1))
        barred = (
            join_parent(owned, block, "product_id", "inner", spread_by="customer_id")
            .groupBy("customer_id")
            .agg(collect_list(col("place") - first).alias("barred"))
        )
        found = _best_of_block(block, to_beat, count)
        searched = materialize(
            searching.repartition("customer_id")
            .join(barred, "customer_id", "left")
            .withColumn("picks", F.slice(sort_array(concat("picks", found)), 1, count))
            .drop("barred")
        )
        rest = ranked.where(col("place") >= first + block_size)
        length, bias = rest.selectExpr(
            "max(-minus_length)", f"max({_ABS_BIAS_SQL})"
        ).first()
        is_final = (
            to_beat
            > expr(_NORM_SQL) * length
            + expr(_ABS_BIAS_SQL) * bias
            + _ROUNDING_TOLERANCE
        )
        finished.append(searched.where(is_final))
        searching = searched.where(~is_final.eqNullSafe(True))
        if searching.isEmpty():
            break
    return (
        union_all([*finished, searching])
        .select("customer_id", posexplode("picks"))
        .selectExpr(
            "customer_id",
            "pos + 1 AS recommendation_rank",
            "col.product_id",
            "-col.minus_score AS score",
        )
    )


def _best_of_block(block: DataFrame, to_beat: Column, count: int) -> Column:
    """A customer's best picks in a block, of those that score at least ``to_beat``."""
    table = block.toArrow().sort_by("place")
    context = block.sparkSession.sparkContext
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    biases = np.maximum.accumulate(abs(vectors[::-1, -1]))[::-1]
    greatest_left = np.column_stack([-table["minus_length"].to_numpy(), biases])
    shared = context.broadcast((table["product_id"].to_numpy(), vectors, greatest_left))

    def contenders(
        tastes: np.ndarray, floors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Tile by tile, the rows and places that may reach ``floors``, which the caller raises.

        Single precision is enough to rule out the others, given ``slack`` for its worst error.
        """
        _, traits, limits = shared.value
        sizes = np.column_stack(
            [np.linalg.norm(tastes[:, :-1], axis=1), abs(tastes[:, -1])]
        )
        slack = (sizes @ limits[0]) * (tastes.shape[1] + 2) * np.finfo(
            "f4"
        ).eps + _ROUNDING_TOLERANCE
        singles = tastes.astype("f4")
        rows = np.arange(len(tastes))
        first = 0
        while first < len(traits) and len(rows):
            needed = floors - slack
            rows = rows[sizes[rows] @ limits[first] >= needed[rows]]
            # Tiles start small, since at first every product contends.
            tile = traits[
                first : first + min(first + 2 * count + 1, _PRODUCT_BATCH_SIZE)
            ]
            rough = tile.astype("f4") @ singles[rows].T
            reached = np.flatnonzero(rough >= needed[rows].astype("f4"))
            places, among = np.unravel_index(reached, rough.shape)
            yield rows[among], first + places
            first += len(tile)

    def best(wanted: pa.Array, barred: pa.Array, at_least: pa.Array) -> pa.Array:
        ids, traits, _ = shared.value
        tastes = wanted.flatten().to_numpy().reshape(len(wanted), -1)
        floors = np.array(at_least)
        bars = (
            barred.value_parent_indices().to_numpy() * len(ids)
            + barred.flatten().to_numpy()
        )
        bars = np.append(np.sort(bars), len(tastes) * len(ids))
        minus = np.full((len(tastes), count), np.inf)
        picked = np.zeros(minus.shape, ids.dtype)
        for rows, places in contenders(tastes, floors):
            pairs = rows * len(ids) + places
            is_free = bars[bars.searchsorted(pairs)] != pairs
            rows, places = rows[is_free], places[is_free]
            scores = np.einsum("ij,ij->i", tastes[rows], traits[places]).round(
                _DECIMALS
            )
            changed = np.unique(rows)
            holders = np.append(changed.repeat(count), rows)
            all_minus = np.append(minus[changed], -scores)
            all_ids = np.append(picked[changed], ids[places])
            order = np.lexsort([all_ids, all_minus, holders])
            kept = order[
                holders[order].searchsorted(changed)[:, None] + np.arange(count)
            ]
            minus[changed], picked[changed] = all_minus[kept], all_ids[kept]
            np.maximum(floors, -minus.max(axis=1, initial=-np.inf), out=floors)
        is_filled = np.isfinite(minus)
        fields = [minus[is_filled], picked[is_filled]]
        picks = pa.StructArray.from_arrays(fields, ["minus_score", "product_id"])
        return pa.ListArray.from_arrays(
            np.append(0, is_filled.sum(axis=1).cumsum()), picks
        )

    def in_portions(tastes: pa.Array, barred: pa.Array, floors: pa.Array) -> pa.Array:
        starts = range(0, len(tastes), _CUSTOMER_BATCH_SIZE)
        portions = [slice(start, start + _CUSTOMER_BATCH_SIZE) for start in starts]
        return pa.concat_arrays(
            [best(tastes[p], barred[p], floors[p]) for p in portions]
        )

    return arrow_udf(in_portions, _RECOMMENDATIONS_SCHEMA)("vector", "barred", to_beat)
