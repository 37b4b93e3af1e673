"""Apply retention to bronze logs while keeping the events needed to rebuild current state."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from weirlake.concurrency import run_in_parallel
from weirlake.functions.times import duration_to_micros
from weirlake.operators.changes import (
    POSITION_COLUMNS,
    key_from_either_image,
    latest_per_key,
    union_tables,
    get_valid_events,
)
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import job_folder
from weirlake.storage.versioned import publish
from weirlake.tables import ALL_TABLES, TableSpec


def apply_retention(
    log_df: DataFrame, spec: TableSpec, retention_window: timedelta
) -> DataFrame:
    """Keep all events in the retention window, plus each key's latest event if it is older.

    The window ends at the log's maximum Kafka timestamp. A key's latest event is retained even
    if it is a delete, since a replay would otherwise restore the deleted row.
    """
    cutoff_micros = unix_micros(F.max("kafka_timestamp")) - duration_to_micros(
        retention_window
    )
    is_recent = (
        col("kafka_timestamp")
        >= log_df.select(timestamp_micros(cutoff_micros)).scalar()
    )
    recent_df = log_df.where(is_recent).distinct().withColumn("kept_as", lit("recent"))
    latest_df = (
        latest_per_key(get_valid_events(log_df, spec))
        .where(~is_recent)
        .drop("record_key")
    )
    return recent_df.unionByName(latest_df.withColumn("kept_as", lit("latest")))


def change_log_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_hours: int = 168,
) -> DataFrame:
    """Write the bronze logs with a retention window applied and return the retained events."""
    dataset = open_dataset(spark, data_dir)
    job_dir = job_folder(spark, output_dir, "bronze_trimmed")

    def prune_log(spec: TableSpec) -> DataFrame:
        retained_df = apply_retention(
            dataset.bronze(spec), spec, timedelta(hours=window_hours)
        )
        return publish(retained_df, job_dir, spec.name).select(
            *POSITION_COLUMNS,
            key_from_either_image(spec).alias("record_key"),
            "operation",
            "kept_as"
        )

    return union_tables(run_in_parallel(spark, prune_log, ALL_TABLES))
