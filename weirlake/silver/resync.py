"""Remove rows whose delete events were missed while the connector was down.

After a restart, the connector sends a snapshot of every row that still exists. A key that appears
in no message since the restart was therefore deleted at the source, unless the snapshot is
incomplete.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, explode, lit, struct
from pyspark.sql.types import StructType

from weirlake.concurrency import run_in_parallel
from weirlake.functions.rows import to_compact_json
from weirlake.functions.times import epoch_micros, timestamp_literal
from weirlake.operators.changes import union_tables
from weirlake.operators.envelope import with_parsed_json
from weirlake.silver.stored import changing_silver
from weirlake.silver.table import SilverTable
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import job_folder, materialize
from weirlake.tables import TableSpec


def get_seen_ids(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the distinct IDs in the row images and message keys of all events, valid or not."""
    parsed_df = with_parsed_json(
        events, "named", col("kafka_key"), StructType().add(spec.key, "long")
    )
    ids = array(
        *[f"{struct_col}.{spec.key}" for struct_col in ("before", "after", "named")]
    )
    return parsed_df.select(explode(array_distinct(ids)).alias(spec.key)).distinct()


def resync(
    table: SilverTable,
    change_log: DataFrame,
    restart: datetime | str,
    limit_percent: int,
) -> DataFrame:
    """Reconcile records absent from ``change_log`` since ``restart`` and report the ``action``.

    They are ``removed`` if a snapshot was received and they make up at most ``limit_percent`` of
    the table. Otherwise they are ``held``, as a larger share suggests an incomplete snapshot.
    """
    spec, silver_df = table.spec, table.rows()
    recent_events = change_log.where(
        col("kafka_timestamp") >= timestamp_literal(restart)
    )
    unmatched_df = materialize(
        silver_df.join(get_seen_ids(recent_events, spec), spec.key, "anti")
    )
    unmatched_count = unmatched_df.count()
    row_count = silver_df.count()
    has_snapshot = not recent_events.where("operation = 'r'").isEmpty()
    should_remove = (
        has_snapshot and 0 < 100 * unmatched_count <= limit_percent * row_count
    )
    if should_remove:
        table.remove(
            unmatched_df.select(spec.key), before_ms=epoch_micros(restart) // 1000
        )
        row_count = table.rows().count()
    return unmatched_df.select(
        col(spec.key).alias("record_key"),
        to_compact_json(struct(*spec.columns)).alias("row_json"),
        lit("removed" if should_remove else "held").alias("action"),
        lit(row_count).cast("bigint").alias("rows_after"),
    )


def silver_snapshot_resync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart: str = "2024-10-08 13:05",
    limit_percent: int = 10,
) -> DataFrame:
    """Remove silver rows missing from a connector snapshot, unless it appears incomplete."""
    dataset = open_dataset(spark, data_dir)
    with changing_silver(
        spark, dataset, job_folder(spark, output_dir, "resync")
    ) as tables:

        def resync_table(spec: TableSpec) -> DataFrame:
            return resync(tables[spec], dataset.bronze(spec), restart, limit_percent)

        return union_tables(run_in_parallel(spark, resync_table, tables))
