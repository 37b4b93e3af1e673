"""Helpers for logging table summaries and creating small report DataFrames."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def log_table_summary(
    name: str, df: DataFrame, row_count: int, sample_rows: int
) -> None:
    """Log a table's row count, schema and first rows, untruncated."""
    log.info("%s: %d rows of %s", name, row_count, df.schema.simpleString())
    for (row_json,) in df.selectExpr("to_json(struct(*))").take(sample_rows):
        log.info("%s: %s", name, row_json)


def create_report_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small report DataFrame via Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
