"""Size estimates and thresholds for skew handling, bucketing and joins."""

import math

from pyspark.sql import DataFrame, SparkSession

from weirlake.storage.scratch import materialize

SMALL_INPUT_BYTES = "spark.weirlake.smallInputBytes"
HOT_KEY_ROWS = "spark.weirlake.hotKeyRows"
BUCKET_ROWS = "spark.weirlake.bucketRows"

# Maximum number of keys to broadcast. Callers always check it against an exact count first.
MAX_BROADCAST_KEYS = 2_000_000

_BUCKET_BYTES = 64 * 2**20


def is_small_input(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` fit easily in one task. Unknown sizes count as large."""
    threshold = int(df.sparkSession.conf.get(SMALL_INPUT_BYTES, str(16 * 2**20)))
    return _source_bytes(df) < threshold


def bucket_count(df: DataFrame, row_count: int) -> int:
    """Choose enough buckets to sort each in memory, rounded so that similar inputs share a count.

    File size accounts for wide rows, but narrow rows take tens of times more space in a sort than
    in Parquet. Rows per bucket are therefore also capped, regardless of shuffle partition count.
    """
    spark = df.sparkSession
    estimated_files = _source_bytes(df) // _BUCKET_BYTES
    by_bytes = min(2 ** max(estimated_files.bit_length(), 1), shuffle_partitions(spark))
    by_rows = 2 ** (row_count // max_rows_per_bucket(spark)).bit_length()
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(by_bytes, by_rows), max_buckets)


def max_rows_per_bucket(spark: SparkSession) -> int:
    """Return the limit on a table's average rows per bucket at write time."""
    return int(spark.conf.get(BUCKET_ROWS, "500000"))


def join_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the join partition count, or ``None`` to defer to Spark if the rows fit in one bucket.

    Spark sizes partitions by compressed bytes and never exceeds its shuffle partition count.
    """
    max_rows = max_rows_per_bucket(spark)
    if row_count <= max_rows:
        return None
    return max(math.ceil(row_count / max_rows), spark.sparkContext.defaultParallelism)


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return _estimated_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and worth splitting."""
    return int(spark.conf.get(HOT_KEY_ROWS, "100000"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def reusable(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame for repeated reads; leave a small one to be recomputed."""
    return df if is_small_input(df) else materialize(df)


def _source_bytes(df: DataFrame) -> int:
    sources = df._jdf.queryExecution().analyzed().collectLeaves().distinct()
    return sum(
        _estimated_bytes(sources.apply(index)) for index in range(sources.size())
    )


def _estimated_bytes(plan) -> int:
    """Return the size estimate shown by ``explain("cost")``; PySpark has no accessor for it."""
    return int(str(plan.stats().sizeInBytes()))
