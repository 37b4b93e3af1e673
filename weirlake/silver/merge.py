"""Streaming jobs that merge bronze change events into silver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from weirlake.concurrency import run_in_parallel
from weirlake.functions.rows import to_compact_json
from weirlake.operators.changes import key_by_operation, union_tables
from weirlake.silver.table import SilverTable
from weirlake.sources.dataset import Dataset, LakeDataset, open_dataset
from weirlake.storage.lease import sole_writer
from weirlake.storage.scratch import job_folder
from weirlake.streaming.runner import UNTIL_CAUGHT_UP, await_all
from weirlake.tables import ALL_TABLES, CUSTOMERS, TableSpec


def silver_merge_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Merge the six bronze streams into persisted silver tables and return their rows as JSON."""
    dataset = open_dataset(spark, data_dir)
    folder = job_folder(spark, output_dir, "silver")
    tables = {
        spec: SilverTable(spark, spec, f"{folder}/{spec.name}") for spec in ALL_TABLES
    }
    initial_tables = dataset.tables_before_log()
    with sole_writer(spark, folder):
        run_in_parallel(
            spark, lambda spec: tables[spec].seed(initial_tables[spec]), initial_tables
        )
        await_all(
            table.start_merging(
                dataset.bronze_stream(s), f"{folder}/checkpoints/{s.name}", trigger
            )
            for s, table in tables.items()
        )
    return union_tables(
        {spec: table.rows() for spec, table in tables.items()}, _to_json_rows
    )


def silver_merge_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Stream customer changes into a new silver table and return its rows with event timestamps."""
    folder = job_folder(spark, output_dir, "silver_customers")
    table = _customer_table(spark, folder)
    _merge_customers(table, open_dataset(spark, data_dir), folder, trigger)
    return table.read().select(*CUSTOMERS.columns, "event_timestamp")


def customer_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customer_id: int = 9,
) -> DataFrame:
    """Look up a customer in the persisted silver table to confirm that a change was applied.

    For a pipeline, read the current state of its silver table. For a dataset folder, read the
    ``silver_merge_customers`` table, building it only if it does not exist.
    """
    dataset = open_dataset(spark, data_dir)
    if isinstance(dataset, LakeDataset):
        table = SilverTable(spark, CUSTOMERS, dataset.config.silver_path(CUSTOMERS))
    else:
        folder = job_folder(spark, output_dir, "silver_customers")
        table = _customer_table(spark, folder)
        if not table.exists():
            _merge_customers(table, dataset, folder, UNTIL_CAUGHT_UP)
    return table.lookup(customer_id).select(
        "customer_id", "first_name", "city", "event_timestamp"
    )


def _customer_table(spark: SparkSession, folder: str) -> SilverTable:
    return SilverTable(spark, CUSTOMERS, f"{folder}/table", key_by_operation)


def _merge_customers(
    table: SilverTable, dataset: Dataset, folder: str, trigger: str
) -> None:
    events = dataset.bronze_stream(CUSTOMERS, infer_schema=True)
    await_all([table.start_merging(events, f"{folder}/checkpoint", trigger)])


def _to_json_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.select(spec.key, to_compact_json(struct("*"))).toDF(
        "record_key", "row_json"
    )
