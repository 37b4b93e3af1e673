"""Open or build the stored silver tables used by repair and export jobs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from weirlake.concurrency import run_in_parallel
from weirlake.silver.table import SilverTable
from weirlake.sources.dataset import Dataset, LakeDataset
from weirlake.storage.lease import sole_writer
from weirlake.tables import ALL_TABLES, TableSpec

SilverTables = Mapping[TableSpec, SilverTable]
LogReader = Callable[[TableSpec], DataFrame]


def stored_silver(
    spark: SparkSession, data: Dataset, folder: str, log: LogReader | None = None
) -> SilverTables:
    """Open a pipeline's silver tables, or build them under ``folder`` for a folder dataset.

    Built tables are seeded from the dataset's silver and then merged with ``log``, which defaults
    to the full bronze change log.
    """
    if isinstance(data, LakeDataset):
        return {
            s: SilverTable(spark, s, data.config.silver_path(s)) for s in ALL_TABLES
        }
    return build_silver_tables(spark, data, folder, log or data.bronze)


def build_silver_tables(
    spark: SparkSession, data: Dataset, folder: str, log: LogReader
) -> SilverTables:
    initial_tables = data.tables_before_log()

    def build_table(spec: TableSpec) -> SilverTable:
        table = SilverTable(spark, spec, f"{folder}/silver/{spec.name}")
        if spec in initial_tables:
            table.seed(initial_tables[spec])
        table.merge(log(spec))
        return table

    return run_in_parallel(spark, build_table, ALL_TABLES)


@contextmanager
def changing_silver(
    spark: SparkSession, data: Dataset, folder: str, log: LogReader | None = None
) -> Iterator[SilverTables]:
    """Yield ``stored_silver`` under an exclusive write lease; fail if another process holds it."""
    root = (
        data.config.silver_dir if isinstance(data, LakeDataset) else f"{folder}/silver"
    )
    with sole_writer(spark, root):
        yield stored_silver(spark, data, folder, log)
