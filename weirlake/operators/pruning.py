"""Scan pruning by key range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull
from pyspark.sql.types import IntegralType

from weirlake.operators.sizing import is_small_input

_MAX_RANGES = 64


def prune_by_ranges(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter a scan to ranges covering the given integer keys, enabling Parquet data skipping."""
    if is_small_input(df) or not isinstance(df.schema[column].dataType, IntegralType):
        return df
    keys_df = keys_df.where(isnotnull(column))
    bounds = [F.min(column), F.max(column)]
    min_key, max_key = keys_df.agg(*bounds).first()
    ranges = []
    if min_key is not None:
        width = (max_key - min_key) // _MAX_RANGES + 1
        ranges = keys_df.groupBy(expr(f"{column} DIV {width}")).agg(*bounds).collect()
    predicates = [
        f"({column} >= {low} AND {column} <= {high})" for _, low, high in ranges
    ]
    return df.where(" OR ".join([*predicates, f"{column} IS NULL"]))
