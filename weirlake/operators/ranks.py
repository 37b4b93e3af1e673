"""Exact ranks and medians without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, isnotnull

from weirlake.operators.joins import join_parent
from weirlake.operators.ordered import OrderedGroups, sum_before
from weirlake.operators.sizing import reusable


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each distinct value of ``value_col`` per group with its ``count``."""
    return reusable(df.groupBy(*keys, value_col).count())


def with_count_below(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``below`` to value counts: the number of rows in the group with a smaller value."""
    return (
        OrderedGroups.of(counts, keys, [value_col]).scan(below=sum_before("count")).rows
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``median`` per non-null key, averaging the middle two values for even counts."""
    counts = value_counts(df.where(isnotnull(value_col)), keys, value_col)
    group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    ranked = with_count_below(counts, keys, value_col)
    with_sizes = join_parent(
        ranked, group_sizes, keys, "inner", spread_by=value_col, hot=counts
    )
    middle_values = with_sizes.where(
        "2 * below <= size AND size <= 2 * (below + count)"
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))
