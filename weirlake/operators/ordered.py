"""Skew-resistant window functions.

A standard window sorts each group in one task, which fails when one key accounts for a large share
of a change log, or when the group is the whole table. ``OrderedGroups`` splits such groups into
slices at sampled range boundaries, evaluates the window within each slice, and combines the results
using one summary row per slice. Results are exact regardless of the boundaries. Without a hot key
there are no boundaries, and the plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from weirlake.operators.joins import null_safe_join
from weirlake.operators.sizing import hot_key_rows, is_small_input, shuffle_partitions
from weirlake.storage.scratch import materialize

# Boundaries are collected and broadcast. Capping them enlarges slices without affecting results.
_MAX_BOUNDARIES = 32_768
_SAMPLED_ROWS_PER_SLICE = 96
# Spark adds the partition index to the seed, so nearby seeds produce correlated samples.
_SECOND_SEED = 2**30


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    ``window`` is evaluated over the rows of a slice, and again over the slice summaries.
    ``summary`` aggregates a slice, given each row's sort key. ``combine`` merges the result within
    a slice with the result from the other slices.
    """

    value: Column | str
    window: Callable[[Column | str, WindowSpec], Column]
    summary: Callable[[Column | str, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_non_null(value: Column | str) -> SlicedWindowFunction:
    """Return the last non-null value among the preceding rows of the group."""
    return SlicedWindowFunction(
        value,
        window=lambda v, window: last(v, ignorenulls=True).over(_earlier(window)),
        summary=lambda v, sort_key: max_by(v, when(isnotnull(v), sort_key)),
        combine=coalesce,
    )


def next_value(value: Column | str) -> SlicedWindowFunction:
    """Return the value in the next row of the group. Only a group's first value may be null."""
    return SlicedWindowFunction(
        value,
        window=lambda v, window: lead(v).over(window),
        summary=min_by,
        combine=coalesce,
    )


def sum_before(value: Column | str) -> SlicedWindowFunction:
    """Return the sum over the preceding rows of the group, or 0 for its first row."""
    return SlicedWindowFunction(
        value,
        window=lambda v, window: coalesce(F.sum(v).over(_earlier(window)), lit(0)),
        summary=lambda v, _: F.sum(v),
        combine=lambda slice_sum, prefix_sum: slice_sum + coalesce(prefix_sum, lit(0)),
    )


def count_before() -> SlicedWindowFunction:
    """Return the number of preceding rows in the group."""
    return sum_before(lit(1))


def max_before(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum value among the preceding rows of the group."""
    return SlicedWindowFunction(
        value,
        window=lambda v, window: F.max(v).over(_earlier(window)),
        summary=lambda v, _: F.max(v),
        combine=greatest,
    )


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls first."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        distinct: bool = False,
    ) -> OrderedGroups:
        """Group the rows; with no keys, all rows form one group.

        A large input is read more than once, so pass a scan or a ``reusable`` DataFrame.
        ``distinct`` deduplicates rows, usually within the shuffle the window already requires.
        """
        sort_cols = [*keys, *order]
        boundaries = [] if is_small_input(df) else _sample_boundaries(df, keys, order)
        if distinct and len(set(boundaries)) < len(boundaries):
            # Duplicates of a single row fill entire slices, so deduplicate before the shuffle.
            df = df.distinct()
        boundaries_df = None
        if boundaries:
            boundaries_df = df.sparkSession.range(1).select(
                inline(_boundary_array(df, sort_cols, boundaries))
            )
            df = _with_slice_id(df, sort_cols, boundaries)
        groups = cls(df, tuple(keys), tuple(order), boundaries_df)
        if distinct:
            groups = replace(
                groups, sliced=df.repartition(*groups._slice_key).distinct()
            )
        return groups

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    @property
    def _slice_key(self) -> tuple[str, ...]:
        return self.keys if self.cuts is None else (*self.keys, "_slice")

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter rows. Later ``scan`` calls see only matching rows and need no extra shuffle."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **window_funcs: SlicedWindowFunction) -> OrderedGroups:
        """Add one column per window function."""
        slice_window = Window.partitionBy(*self._slice_key).orderBy(*self.order)
        result = self.sliced.withColumns(
            {
                name: func.window(func.value, slice_window)
                for name, func in window_funcs.items()
            }
        )
        if self.cuts is not None:
            same_slice = [
                col(name).eqNullSafe(col(f"_outside.{name}"))
                for name in self._slice_key
            ]
            combined = {
                name: func.combine(col(name), col(f"_outside.{name}"))
                for name, func in window_funcs.items()
            }
            # At most two rows per boundary are broadcast, regardless of input size.
            cross_slice = broadcast(self._across_slices(window_funcs))
            result = (
                result.join(cross_slice, same_slice, "left")
                .withColumns(combined)
                .drop("_outside")
            )
        return replace(self, sliced=result)

    def _across_slices(
        self, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        hot_df = self.sliced
        if self.keys:
            hot_df = null_safe_join(hot_df, broadcast(self.cuts), self.keys, "semi")
        sort_key = struct(*self.order)
        summaries = hot_df.groupBy(*self._slice_key).agg(
            *[
                func.summary(func.value, sort_key).alias(name)
                for name, func in window_funcs.items()
            ]
        )
        group_window = Window.partitionBy(*self.keys).orderBy("_slice")
        window_cols = {
            name: func.window(name, group_window) for name, func in window_funcs.items()
        }
        return summaries.withColumns(window_cols).select(struct("*").alias("_outside"))


def _sample_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[str]:
    """Return ascending boundaries, as JSON, that split hot groups into roughly equal slices.

    Each slice is estimated from the same number of sampled rows, or from all of its rows if it has
    fewer, so slice sizes vary by about 10% at any scale.
    """
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / hot_key_rows(spark))
    sample = materialize(df.select(*keys, *order).sample(fraction, seed=1))
    num_slices = min(4 * shuffle_partitions(spark), _MAX_BOUNDARIES)
    sampled_per_slice = max(
        round(fraction * hot_key_rows(spark)), sample.count() // num_slices
    )
    stride = min(_SAMPLED_ROWS_PER_SLICE, sampled_per_slice)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    boundaries_df = (
        sample.sample(stride / sampled_per_slice, seed=_SECOND_SEED)
        .withColumn("_place", row_number)
        .where(col("_place") % stride == 0)
        .orderBy(*keys, *order)
        .select(to_json(struct(*keys, *order)))
    )
    return [boundary for (boundary,) in boundaries_df.take(_MAX_BOUNDARIES)]


def _with_slice_id(
    df: DataFrame, sort_cols: list[str], boundaries: list[str]
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or below each row, by unrolled binary search."""
    sliced = df.withColumn("_slice", lit(0))
    for depth in reversed(range(len(boundaries).bit_length())):
        midpoints = _boundary_array(
            df, sort_cols, boundaries[2**depth - 1 :: 2 ** (depth + 1)]
        )
        in_upper_half = get(midpoints, "_slice") <= struct(*sort_cols)
        sliced = sliced.withColumn(
            "_slice", 2 * col("_slice") + when(in_upper_half, 1).otherwise(0)
        )
    return sliced


def _boundary_array(
    df: DataFrame, sort_cols: list[str], boundaries: list[str]
) -> Column:
    return from_json(
        lit(f"[{','.join(boundaries)}]"), ArrayType(df.select(*sort_cols).schema)
    )
