"""Read and write bucketed Parquet folders to avoid shuffles in joins and window functions.

Spark only reads bucketing metadata from its catalog, so the folder is registered as an external
table for the duration of each call. Dropping an external table leaves its files intact.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_buckets(
    rows: DataFrame, path: str, keys: Sequence[str], buckets: int
) -> None:
    """Write one sorted file per bucket. Apply ``repartition(buckets, *keys)`` to ``rows`` first."""
    with _temp_table_name(rows.sparkSession) as name:
        rows.write.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(
            name, "parquet", path=path
        )


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    buckets: int,
) -> DataFrame:
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"weirlake_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
