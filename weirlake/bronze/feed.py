"""A unified change feed across all tables for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from weirlake.functions.rows import with_json_images
from weirlake.operators.changes import Tables, union_tables
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import job_folder
from weirlake.streaming.runner import UNTIL_CAUGHT_UP, await_all, start_append_stream
from weirlake.tables import ALL_TABLES

_FEED_COLUMNS = (
    "before_json",
    "after_json",
    "operation",
    "event_timestamp",
    "kafka_offset",
)


def union_changes(logs: Tables) -> DataFrame:
    """Union bronze tables or streams with different schemas, serializing row images as JSON."""
    return union_tables(
        logs, lambda log_df, _: with_json_images(log_df).select(*_FEED_COLUMNS)
    )


def union_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Stream the six bronze tables into one feed, tagged by table, using a single checkpoint."""
    dataset = open_dataset(spark, data_dir)
    job_dir = job_folder(spark, output_dir, "change_feed")
    feed_df = union_changes({spec: dataset.bronze_stream(spec) for spec in ALL_TABLES})
    await_all(
        [
            start_append_stream(
                feed_df, f"{job_dir}/events", f"{job_dir}/checkpoint", trigger
            )
        ]
    )
    return spark.read.schema(feed_df.schema).parquet(f"{job_dir}/events")
