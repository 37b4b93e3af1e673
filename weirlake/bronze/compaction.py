"""Compact the small files written by streaming ingestion into larger ones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    every,
    expr,
)

from weirlake.concurrency import run_in_parallel
from weirlake.functions.times import timestamp_to_date
from weirlake.operators.changes import POSITION_COLUMNS, union_tables
from weirlake.operators.joins import deduplicate_hot_rows
from weirlake.operators.offsets import aggregate_offset_bitmaps
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import job_folder, materialize
from weirlake.storage.versioned import VersionedTable
from weirlake.tables import ALL_TABLES, TableSpec

# Number of consecutive offsets co-located in the same file.
_OFFSETS_PER_BLOCK = 2**20


class CompactionError(RuntimeError):
    """The compacted files don't contain every source (partition, offset) exactly once."""


def compact_log(log_df: DataFrame, target: VersionedTable) -> DataFrame:
    """Publish the deduplicated log partitioned by landing date; return one report row per date.

    The new files are audited against the source log before they become visible to readers.
    """
    source_df = log_df.withColumn("landing_date", timestamp_to_date("processed_at"))
    # Partitioning by offset block avoids the sampling pass of range partitioning. It also
    # co-locates duplicates, so distinct() needs no extra shuffle.
    repartitioned_df = (
        deduplicate_hot_rows(source_df, *POSITION_COLUMNS)
        .withColumn("block", expr(f"kafka_offset DIV {_OFFSETS_PER_BLOCK}"))
        .repartition("landing_date", "kafka_partition", "block")
    )
    draft = target.draft(
        repartitioned_df.distinct().drop("block"), partition_by=["landing_date"]
    )

    report_df = materialize(audit_rewrite(source_df, target.read_draft(draft)))
    if not report_df.where("NOT intact").isEmpty():
        raise CompactionError(
            f"positions were lost or repeated; {target.folder.path} is unchanged"
        )
    target.replace(draft)
    return report_df.drop("intact")


def audit_rewrite(source_df: DataFrame, compacted_df: DataFrame) -> DataFrame:
    """Reconcile the offsets in the source log with the compacted files, per landing date."""
    partition_cols = ["landing_date", "kafka_partition"]
    source_bitmaps_df = aggregate_offset_bitmaps(
        source_df, partition_cols, count("*").alias("reads")
    )
    compacted_bitmaps_df = aggregate_offset_bitmaps(
        compacted_df.withColumn("file", col("_metadata.file_name")),
        [*partition_cols, "file"],
        count("*").alias("writes"),
        F.min("event_timestamp").alias("earliest"),
        F.max("event_timestamp").alias("latest"),
    )
    # Each block's window has one row from the source and one per file containing part of the block.
    block_window = Window.partitionBy("block", *partition_cols)
    expected_bits, actual_bits = (
        bit_or(name).over(block_window) for name in ("read_bits", "bits")
    )
    is_intact = expected_bits.eqNullSafe(actual_bits) & (
        bit_count(actual_bits) == F.sum("writes").over(block_window)
    )
    blocks_df = (
        source_bitmaps_df.withColumnRenamed("bits", "read_bits")
        .unionByName(compacted_bitmaps_df, allowMissingColumns=True)
        .withColumn("intact", is_intact)
    )
    return blocks_df.groupBy("landing_date").agg(
        F.sum("reads").alias("rows_before"),
        F.sum("writes").alias("rows_after"),
        F.min("earliest").alias("min_event_timestamp"),
        F.max("latest").alias("max_event_timestamp"),
        count_distinct("file").alias("files_after"),
        every("intact").alias("intact"),
    )


def bronze_compact_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact all six bronze logs and report row and file counts per table and landing date."""
    dataset = open_dataset(spark, data_dir)
    job_dir = job_folder(spark, output_dir, "bronze_compacted")

    def compact_table(spec: TableSpec) -> DataFrame:
        return compact_log(
            dataset.bronze(spec), VersionedTable(spark, f"{job_dir}/{spec.name}")
        )

    return union_tables(run_in_parallel(spark, compact_table, ALL_TABLES))
