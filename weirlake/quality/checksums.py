"""Range checksums for reconciling a table with its source or a replica without transferring rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    conv,
    count,
    length,
    lit,
    md5,
)

from weirlake.functions.money import decode_money
from weirlake.functions.times import floor_div
from weirlake.operators.changes import union_tables
from weirlake.sources.dataset import open_dataset
from weirlake.tables import Field, FieldKind, TableSpec


def compute_range_checksums(
    df: DataFrame, spec: TableSpec, ids_per_range: int
) -> DataFrame:
    """Return the row count and checksum of each non-empty ID range.

    The algorithm uses only plain SQL so that the source database can reproduce it. Each field is
    serialized as ``<length>:<text>``, or ``-`` for null, with money as a decimal and timestamps
    in epoch microseconds. The checksum is the XOR of the first 60 bits of each row's MD5 hash.
    """
    row_hash = conv(
        md5(concat(*map(_serialize_field, spec.fields))).substr(1, 15), 16, 10
    )
    return df.groupBy(floor_div(spec.key, ids_per_range).alias("id_range")).agg(
        count("*").alias("row_count"),
        bit_xor(row_hash.cast("bigint")).alias("checksum"),
    )


def find_mismatched_ranges(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Compare two ``compute_range_checksums`` results and return the ranges that need a resync."""
    match_counts = left_df.unionByName(right_df).groupBy(*left_df.columns).count()
    return (
        match_counts.where("count = 1")
        .drop("row_count", "checksum", "count")
        .distinct()
    )


def silver_range_checksums(
    spark: SparkSession, data_dir: str, ids_per_range: int = 1000
) -> DataFrame:
    """Checksum every silver table by ID range to locate drift from its source."""
    silver = open_dataset(spark, data_dir).silver_tables()
    return union_tables(
        silver, lambda df, spec: compute_range_checksums(df, spec, ids_per_range)
    )


def _serialize_field(field: Field) -> Column:
    text = (decode_money if field.kind is FieldKind.MONEY else col)(field.name).cast(
        "string"
    )
    return coalesce(concat(length(text).cast("string"), lit(":"), text), lit("-"))
