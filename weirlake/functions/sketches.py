"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnotnull, when, xxhash64

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch for ``hll_sketch_estimate``.

    Values are hashed first to support all data types and to count empty strings, which Spark's
    sketch would otherwise skip.
    """
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)
