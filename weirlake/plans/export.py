"""Export silver and gold as plain Parquet for tools that cannot read versioned tables.

Each export is a new directory with one Parquet directory per table and a ``manifest``. On
completion, a commit marker ``_complete/<number>`` is written containing the directory name. Readers
use the highest number, so they never see a partial export or tables from different exports.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    unix_micros,
    zeroifnull,
)

from weirlake.concurrency import run_in_parallel
from weirlake.functions.rows import decoded_columns
from weirlake.gold.order_summary import SUMMARY_INPUTS, refresh_order_summary
from weirlake.operators.changes import union_all
from weirlake.settings import session_setting
from weirlake.silver.stored import stored_silver
from weirlake.sources.dataset import open_dataset
from weirlake.storage.files import Folder
from weirlake.storage.scratch import job_folder
from weirlake.storage.versioned import VersionedTable

# Value summed in the control total, by type: cents, epoch microseconds, bytes or the number itself.
_CONTROL_VALUES = {
    "decimal(15,2)": lambda name: col(name) * 100,
    "timestamp": unix_micros,
    "string": octet_length,
}


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str
) -> DataFrame:
    """Write a new export under ``root``; return its manifest, computed from the written files."""
    folder = Folder(spark, root)
    export_name = folder.new_name("export-")

    def export_table(table: str) -> DataFrame:
        path = folder.child(f"{export_name}/{table}")
        tables[table].write.parquet(path)
        return _build_manifest(
            table, spark.read.schema(tables[table].schema).parquet(path)
        )

    with session_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        manifest = union_all(run_in_parallel(spark, export_table, tables).values())
    manifest.write.parquet(folder.child(f"{export_name}/manifest"))
    while not folder.write_once(
        f"_complete/{_latest_export_number(spark, root) + 1:012d}", export_name
    ):
        continue
    return spark.read.schema(manifest.schema).parquet(
        folder.child(f"{export_name}/manifest")
    )


def find_latest_export(spark: SparkSession, root: str) -> str | None:
    """Return the path of the latest complete export, or ``None`` if there is none."""
    folder = Folder(spark, root)
    number = _latest_export_number(spark, root)
    return (
        folder.child(folder.read_text(f"_complete/{number:012d}")) if number else None
    )


def lake_parquet_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export current silver and its order summary as plain, typed Parquet; return the manifest."""
    job_dir = job_folder(spark, output_dir, "parquet_export")
    silver_tables = stored_silver(spark, open_dataset(spark, data_dir), job_dir)
    silver = {spec: table.rows() for spec, table in silver_tables.items()}
    tables = {
        spec.name: df.select(decoded_columns(spec)) for spec, df in silver.items()
    }
    input_rows = sum(
        silver_tables[spec].latest().stored_rows for spec in SUMMARY_INPUTS
    )
    summary_table = VersionedTable(spark, f"{job_dir}/gold/order_summary")
    gold = refresh_order_summary(silver, summary_table, input_rows)
    return export_tables(
        spark, {**tables, "gold_order_summary": gold}, f"{job_dir}/exports"
    )


def _latest_export_number(spark: SparkSession, root: str) -> int:
    markers = Folder(spark, f"{root}/_complete").modification_times()
    return max(map(int, filter(str.isdigit, markers)), default=0)


def _build_manifest(table_name: str, df: DataFrame) -> DataFrame:
    def build_entry(position: int, name: str, dtype: str) -> Column:
        control_value = _CONTROL_VALUES.get(dtype, col)(name).cast("decimal(38,0)")
        return struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(dtype).alias("column_type"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            zeroifnull(F.sum(control_value)).alias("control_total"),
        )

    entries = [
        build_entry(position, *column) for position, column in enumerate(df.dtypes, 1)
    ]
    return df.agg(array(*entries).alias("lines")).select(inline("lines"))
