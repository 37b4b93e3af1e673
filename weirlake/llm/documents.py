"""Shared helpers for operators that work on document tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnotnull, max_by, struct

from weirlake.operators.sizing import is_small_input


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it across all cores if it is too small to be split."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if is_small_input(df):
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, for operators that split documents and regroup them by id.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept.
    Only the ids are shuffled unless there are duplicates.
    """
    docs = docs.where(isnotnull("doc_id")).withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    max_text_row = max_by(struct("*"), struct("text")).alias("row")
    return docs.groupBy("doc_id").agg(max_text_row).select("row.*")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting columns with the same names."""
    temp_name = "_" * (1 + max(map(len, df.columns)))
    with_struct = df.withColumn(temp_name, struct_col)
    field_names = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {name: col(temp_name)[name] for name in field_names}
    ).drop(temp_name)


def assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
