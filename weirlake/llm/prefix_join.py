"""Sort-merge range join that matches strings to their prefixes.

In sort order, the strings that start with a prefix form one interval, and any two such intervals
are either nested or disjoint. A sorted scan over both inputs therefore only needs a stack of open
intervals, whose depth is bounded by the key length. Neither input is broadcast.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    explode,
    isnull,
    struct,
    substring,
    xxhash64,
)

from weirlake.llm.cluster import ship_library
from weirlake.operators.sizing import shuffle_partitions

_SAMPLED_KEYS_PER_RANGE = 40

# Any string works as a range boundary, so sampled keys can be truncated before they are collected.
_BOUNDARY_CHARACTERS = 256


def join_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``matches`` to each row: the ``value`` of every prefix of its key, shortest first.

    Both DataFrames must have a non-null string column ``key``. In ``prefixes``, keys must be unique
    and ``value`` must be non-null. The key space is split into balanced range partitions. A hot key
    spans several partitions, and its rows are salted across them. Each prefix is replicated to
    every partition that its interval overlaps.
    """
    ship_library(df.sparkSession)
    salted = df.select("key", struct("*").alias("point"), xxhash64("*").alias("salt"))
    combined = salted.unionByName(
        prefixes.select("key", "value"), allowMissingColumns=True
    )
    boundaries = _sample_range_boundaries(combined)
    output_schema = combined.select("point", array("value").alias("matches")).schema
    return (
        combined.select(
            "key", "value", "point", explode(_assign_ranges(boundaries)).alias("range")
        )
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key", isnull("value"))
        .mapInArrow(_match_sorted_prefixes, output_schema.toNullable())
        .select("point.*", "matches")
    )


def _sample_range_boundaries(df: DataFrame) -> list[str]:
    sample_size = _SAMPLED_KEYS_PER_RANGE * shuffle_partitions(df.sparkSession)
    keys = df.select(substring("key", 1, _BOUNDARY_CHARACTERS))
    sample = keys.sample(sample_size / max(keys.count(), sample_size), seed=1).collect()
    return sorted(key for (key,) in sample)[
        _SAMPLED_KEYS_PER_RANGE::_SAMPLED_KEYS_PER_RANGE
    ]


def _assign_ranges(boundaries: list[str]) -> Column:
    """Return partition ids: one for a salted input row, or all overlapping ranges for a prefix."""

    def get_range_ids(key: str, salt: int | None) -> list[int]:
        first = bisect_left(boundaries, key)
        if salt is not None:
            return [first + salt % (bisect_right(boundaries, key, first) - first + 1)]
        last = bisect_right(
            boundaries, key, first, key=lambda boundary: boundary[: len(key)]
        )
        return list(range(first, last + 1))

    def get_batch_range_ids(keys: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(
            map(get_range_ids, keys.to_pylist(), salts.to_pylist()),
            pa.list_(pa.int32()),
        )

    return arrow_udf(get_batch_range_ids, "array<int>")("key", "salt")


def _match_sorted_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    prefix_stack, value_stack = [], []
    for batch in batches:
        matches = []
        for key, value in zip(batch["key"].to_pylist(), batch["value"].to_pylist()):
            while prefix_stack and not key.startswith(prefix_stack[-1]):
                del prefix_stack[-1], value_stack[-1]
            if value is None:
                matches.append(value_stack.copy())
            else:
                prefix_stack.append(key)
                value_stack.append(value)
        input_rows = batch["point"].filter(pc.is_null(batch["value"]))
        matches_array = pa.array(matches, pa.list_(batch["value"].type))
        yield pa.record_batch({"point": input_rows, "matches": matches_array})
