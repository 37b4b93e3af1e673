"""Table validation and column profiling."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, hll_sketch_estimate, inline

from weirlake.concurrency import run_in_parallel
from weirlake.functions.sketches import distinct_sketch
from weirlake.gold.order_summary import SUMMARY_INPUTS, order_summary
from weirlake.operators.changes import Tables, union_tables
from weirlake.reporting import create_report_df, log_table_summary
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import job_folder
from weirlake.storage.versioned import MissingTableError, VersionedTable
from weirlake.tables import ALL_TABLES

log = logging.getLogger(__name__)

_VALIDATION_REPORT_SCHEMA = (
    "table_name string, readable boolean, column_names array<string>, row_count bigint,"
    " error string"
)
_READ_ERRORS = (PySparkException, Py4JError, MissingTableError, OSError, ValueError)


def validate_tables(
    spark: SparkSession, table_readers: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Read, count and sample each table. If a read fails, report the error instead of statistics."""

    def validate_table(name: str) -> tuple:
        try:
            df = table_readers[name]()
            row_count = df.count()
            log_table_summary(name, df, row_count, sample_rows=5)
        except _READ_ERRORS as error:
            reason = f"{type(error).__name__}: {error}".splitlines()[0]
            log.warning("%s can't be read: %s", name, reason)
            return name, False, None, None, reason
        return name, True, df.columns, row_count, None

    results = run_in_parallel(spark, validate_table, table_readers)
    return create_report_df(spark, list(results.values()), _VALIDATION_REPORT_SCHEMA)


def profile_columns(tables: Tables) -> DataFrame:
    """Compute null counts, max lengths and approximate distinct counts in one scan per table."""
    return union_tables(tables, lambda df, _: _profile_table(df))


def validate_lake_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report columns and row counts for every silver table and a rebuilt gold order summary."""
    dataset = open_dataset(spark, data_dir)
    gold_table = VersionedTable(
        spark, job_folder(spark, output_dir, "gold/order_summary")
    )

    def rebuild_summary() -> DataFrame:
        gold_table.replace(
            order_summary({spec: dataset.silver(spec) for spec in SUMMARY_INPUTS})
        )
        return gold_table.read()

    table_readers = {
        spec.name: partial(dataset.stored_silver, spec) for spec in ALL_TABLES
    }
    return validate_tables(
        spark, {**table_readers, "gold_order_summary": rebuild_summary}
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every silver column: null count, approximate distinct count and max string length."""
    return profile_columns(open_dataset(spark, data_dir).silver_tables())


def _profile_table(df: DataFrame) -> DataFrame:
    stats = array(*[_column_stats(name, dtype) for name, dtype in df.dtypes])
    return df.agg(stats.alias("figures")).select(inline("figures"))


def _column_stats(name: str, dtype: str) -> Column:
    max_length_sql = (
        f"max(length({name}))" if dtype == "string" else "CAST(NULL AS int)"
    )
    exact_stats = expr(
        f"('{name}' AS column_name, count(*) AS row_count,"
        f" count(*) - count({name}) AS null_count, {max_length_sql} AS max_length)"
    )
    return exact_stats.withField(
        "approx_distinct", hll_sketch_estimate(distinct_sketch(name))
    )
