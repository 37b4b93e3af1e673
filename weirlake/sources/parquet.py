"""Structured Streaming helpers for Parquet sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirlake.storage.files import Folder

MAX_BATCH_BYTES = "spark.weirlake.maxBatchBytes"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Stream a Parquet folder or a single file, inferring the schema if none is given.

    A backlog is split into micro-batches of ``spark.weirlake.maxBatchBytes`` to limit reprocessing
    after a failure. ``options`` are passed to Spark's file source.
    """
    schema = schema or spark.read.parquet(path).schema
    if "maxFilesPerTrigger" not in options:
        options = {
            "maxBytesPerTrigger": spark.conf.get(MAX_BATCH_BYTES, str(2**39)),
            **options,
        }
    if Folder(spark, path).is_file():
        # The file source only accepts folders and glob patterns, so match the file with a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def is_stream_sink(folder: Folder) -> bool:
    """Return whether the folder is a streaming file sink, where Spark reads only committed files."""
    return folder.exists("_spark_metadata")
