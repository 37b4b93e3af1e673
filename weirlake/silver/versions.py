"""Compute the changes between two silver versions for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, isnull, when

from weirlake.concurrency import run_in_parallel
from weirlake.functions.rows import to_compact_json, differing_fields
from weirlake.functions.times import timestamp_literal
from weirlake.operators.changes import union_tables
from weirlake.silver.stored import build_silver_tables
from weirlake.silver.table import SilverTable
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import job_folder
from weirlake.tables import ALL_TABLES, TableSpec


def diff_versions(table: SilverTable, old: int, new: int) -> DataFrame:
    """Return the net inserts, updates and deletes between versions ``old`` and ``new``."""
    is_update = isnotnull("old") & isnotnull("new")
    change_type = (
        when(is_update, "update").when(isnull("old"), "insert").otherwise("delete")
    )
    changed = when(is_update, differing_fields("old", "new", table.spec.columns))
    return table.changes_between(table.version(old), table.version(new)).select(
        col(table.spec.key).alias("record_key"),
        change_type.alias("change_type"),
        changed.otherwise(array()).alias("changed_columns"),
        to_compact_json("old").alias("old_json"),
        to_compact_json("new").alias("new_json"),
    )


def table_changes(
    spark: SparkSession, path: str, table: str, old: int = 0, new: int = 0
) -> DataFrame:
    """List the net changes between two versions of a silver table; ``new=0`` means the latest.

    ``table`` is the name of the source table, such as orders.
    """
    silver_table = SilverTable(
        spark, {spec.name: spec for spec in ALL_TABLES}[table], path
    )
    return diff_versions(silver_table, old, new or silver_table.latest().number)


def silver_version_changes(
    spark: SparkSession, data_dir: str, landed_before: str = "2024-10-08"
) -> DataFrame:
    """List the net changes between silver as of an ingestion time and its latest version."""
    dataset = open_dataset(spark, data_dir)
    before_cutoff = col("processed_at") < timestamp_literal(landed_before)
    folder = job_folder(spark, None, "silver_versions")
    tables = build_silver_tables(
        spark, dataset, folder, lambda spec: dataset.bronze(spec).where(before_cutoff)
    )

    def merge_and_diff(spec: TableSpec) -> DataFrame:
        table = tables[spec]
        old_version = table.latest().number
        table.merge(dataset.bronze(spec).where(~before_cutoff))
        return diff_versions(table, old_version, table.latest().number)

    return union_tables(run_in_parallel(spark, merge_and_diff, tables))
