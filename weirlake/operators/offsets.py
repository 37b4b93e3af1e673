"""Bitmap encoding of Kafka offsets to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright


def aggregate_offset_bitmaps(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute an offset bitmap (``bits``) and ``extra_aggs`` per group and 64-offset ``block``.

    Offsets are dense, so partial aggregation emits about one row per 64 offsets and removes
    duplicates before the shuffle.
    """
    bitmap = expr("bit_or(shiftleft(1L, int(pmod(kafka_offset, 64)))) AS bits")
    return df.groupBy(*keys, shiftright("kafka_offset", 6).alias("block")).agg(
        bitmap, *extra_aggs
    )
