"""Silver table maintenance: rebuild, checkpoint recovery, compaction and vacuum."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from weirlake.operators.changes import POSITION_COLUMNS
from weirlake.reporting import create_report_df
from weirlake.silver.table import SilverTable
from weirlake.sources.dataset import open_dataset
from weirlake.sources.parquet import stream_parquet
from weirlake.storage.files import Folder
from weirlake.storage.lease import sole_writer
from weirlake.storage.scratch import job_folder
from weirlake.storage.versioned import RETENTION
from weirlake.streaming.runner import UNTIL_CAUGHT_UP, await_all
from weirlake.tables import ORDER_ITEMS, PRODUCTS

_MAINTENANCE_REPORT_SCHEMA = (
    "table_name string, version bigint, stored_rows_before bigint, stored_rows_after bigint,"
    " files_before bigint, files_after bigint, bytes_before bigint, bytes_after bigint,"
    " files_freed bigint, bytes_freed bigint, files_reclaimable bigint, bytes_reclaimable bigint,"
    " files_retained bigint, bytes_retained bigint, expired_folders_left array<string>"
)


def replay_log(
    table: SilverTable, log_path: str, checkpoint: str, **options: object
) -> None:
    """Recover from a lost checkpoint by replaying the full change log with a new checkpoint.

    The latest files are processed first, so the table is up to date well before the replay ends.
    Previously applied events have no effect. ``options`` are passed to Spark's file source.
    """
    if Folder(table.spark, checkpoint).exists():
        raise ValueError(f"{checkpoint} exists; resume from it instead of replaying")
    schema = table.spec.bronze_schema
    events = stream_parquet(table.spark, log_path, schema, latestFirst=True, **options)
    await_all([table.start_merging(events, checkpoint, UNTIL_CAUGHT_UP)])


def optimize_and_vacuum(
    table: SilverTable, retention: timedelta = RETENTION
) -> DataFrame:
    """Compact a table, vacuum its expired files and return a single-row report.

    Safe to run concurrently with readers and with merges in this process. Compaction is skipped if
    the table is already compacted. Files written by earlier runs are never deleted: once expired,
    they are reported as *reclaimable*, along with their folders. Superseded files still within the
    retention period are reported as *retained*.
    """
    version_before = table.latest()
    usage_before = table.usage()
    version_after = table.compact()
    usage_after = table.usage()
    freed = table.vacuum(retention)
    expired = table.expired_segments(retention)
    superseded = table.expired_segments(timedelta(0))
    reclaimable = table.usage(expired)
    retained = table.usage(superseded.keys() - expired.keys())
    report_row = (
        table.spec.name,
        version_after.number,
        version_before.stored_rows,
        version_after.stored_rows,
        usage_before.files,
        usage_after.files,
        usage_before.bytes,
        usage_after.bytes,
        freed.files,
        freed.bytes,
        reclaimable.files,
        reclaimable.bytes,
        retained.files,
        retained.bytes,
        sorted(map(table.folder.child, expired)),
    )
    return create_report_df(table.spark, [report_row], _MAINTENANCE_REPORT_SCHEMA)


def silver_optimize_and_vacuum(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_hours: int = 168,
) -> DataFrame:
    """Merge pending order items, compact and vacuum the table, and report files and bytes freed."""
    dataset = open_dataset(spark, data_dir)
    folder = job_folder(spark, output_dir, "silver")
    table = SilverTable(spark, ORDER_ITEMS, f"{folder}/{ORDER_ITEMS.name}")
    events = dataset.bronze_stream(ORDER_ITEMS)
    checkpoint = f"{folder}/checkpoints/order_items"
    with sole_writer(spark, folder):
        table.seed(dataset.before_log(ORDER_ITEMS))
        await_all([table.start_merging(events, checkpoint, UNTIL_CAUGHT_UP)])
        return optimize_and_vacuum(table, timedelta(hours=retention_hours))


def silver_rebuild_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver product table in a single batch using only its bronze log."""
    table = SilverTable(
        spark, PRODUCTS, job_folder(spark, output_dir, "silver_rebuilt/products")
    )
    version = table.rebuild(open_dataset(spark, data_dir).bronze(PRODUCTS))
    return table.read(version).select(
        *PRODUCTS.columns, "operation", "event_timestamp", *POSITION_COLUMNS
    )
