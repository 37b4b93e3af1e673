"""Equi-joins that salt hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
never on the nullable side of an outer join. These joins have neither limitation. Hot keys are
detected by sampling; their rows are distributed across partitions by hashing another column, and
the matching row on the other side is replicated for each salt. Sampling affects only partitioning,
never the result, and the salt is deterministic, so a retried task sends each row to the same
partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from weirlake.operators.sizing import (
    hot_key_rows,
    is_auto_broadcast,
    is_small_input,
    shuffle_partitions,
)

_SAMPLED_ROWS_PER_HOT_KEY = 50

# Hot keys to track per shuffle partition. Any lower-ranked key has under half an average task's rows.
_HOT_KEYS_PER_PARTITION = 2
_MIN_HOT_KEY_LIMIT = 1024


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent values of a join key, including null."""

    hashes: tuple[int, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, *keys: Column | str) -> HotKeys:
        """Detect hot keys in a single sampled pass over only the key columns."""
        if is_small_input(df):
            return cls()
        threshold = hot_key_rows(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        sample = df.select(xxhash64(*keys).alias("hash")).sample(fraction, seed=1)
        return cls._hottest(sample.groupBy("hash").count(), threshold * fraction)

    @classmethod
    def of_counts(cls, counts: DataFrame, key_col: str, count_col: str) -> HotKeys:
        """Detect hot keys from precomputed counts with one row per key."""
        hash_counts = counts.select(
            xxhash64(key_col).alias("hash"), col(count_col).alias("count")
        )
        return cls._hottest(hash_counts, hot_key_rows(counts.sparkSession))

    @classmethod
    def _hottest(cls, counts: DataFrame, min_count: float) -> HotKeys:
        hot_counts = counts.where(col("count") >= min_count).orderBy(desc("count"))
        limit = _HOT_KEYS_PER_PARTITION * shuffle_partitions(counts.sparkSession)
        return cls(
            tuple(row.hash for row in hot_counts.take(max(limit, _MIN_HOT_KEY_LIMIT)))
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain(self, keys: Sequence[str]) -> Column:
        if not self:
            return lit(False)
        return expr(
            f"xxhash64({', '.join(keys)}) IN ({', '.join(map(str, self.hashes))})"
        )


@dataclass(frozen=True)
class Salt:
    """An extra join column that splits each hot key across ``ways`` salt values."""

    key: Sequence[str]
    hot: HotKeys
    ways: int

    def one(self, spread_by: Column | str) -> Column:
        """Return a deterministic salt for each row on the skewed side."""
        return pmod(xxhash64(spread_by), self._parts()).cast("int")

    def each(self) -> Column:
        """Explode each row on the replicated side into one row per salt value."""
        return explode(sequence(lit(0), self._parts() - 1))

    def _parts(self) -> Column:
        return when(self.hot.contain(self.key), self.ways).otherwise(1)


def join_with_partitions(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    parts: int | None,
) -> DataFrame:
    """Join using ``parts`` partitions if a shuffle is needed. With ``None``, Spark chooses."""
    if parts and not is_auto_broadcast(right):
        left = left.repartition(parts, *join_keys)
        right = right.repartition(parts, *join_keys)
    return left.join(right, list(join_keys), how)


def join_parent(
    children: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: Column | str,
    hot: HotKeys | DataFrame | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Join children to their parents (many-to-one): ``inner``, ``left``, ``semi`` or ``anti``.

    ``spread_by`` is hashed for the salt and should vary among a parent's children, e.g. their id.
    ``hot`` is the known hot keys, or a DataFrame cheaper to sample for them than ``children``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if how in ("semi", "anti"):
        parents = parents.select(*join_keys)
    if not isinstance(hot, HotKeys):
        sample_source = children if hot is None else hot
        skip_salting = is_small_input(sample_source) or is_auto_broadcast(parents)
        hot = HotKeys() if skip_salting else HotKeys.of(sample_source, *join_keys)
    if not hot:
        return join_with_partitions(children, parents, join_keys, how, parts)
    children, parents = _salt_join_inputs(
        children, parents, join_keys, spread_by, hot, parts
    )
    return join_with_partitions(
        children, parents, [*join_keys, "_salt"], how, parts
    ).drop("_salt")


def join_children(
    parents: DataFrame,
    children: DataFrame,
    on: str,
    *,
    spread_by: str,
    parts: int | None = None,
) -> DataFrame:
    """Left join parents to their children (one-to-many) on an integer key."""
    children = children.where(isnotnull(on))
    hot_keys = HotKeys.of(children, on)
    if not hot_keys:
        return join_with_partitions(parents, children, [on], "left", parts)
    children, parents = _salt_join_inputs(
        children, parents, [on], spread_by, hot_keys, parts
    )
    children = children.withColumn("_matched", lit(True))
    joined = join_with_partitions(parents, children, [on, "_salt"], "left", parts)
    # A hot parent is known to have children, so its unmatched replicas can be dropped.
    return joined.where(col("_matched") | ~hot_keys.contain([on])).drop(
        "_salt", "_matched"
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Inner join on keys that may be skewed on either or both sides.

    Hot keys get a two-dimensional salt: each side is split by its id along one dimension, if the
    key is hot on that side, and replicated along the other.
    """
    num_salts = math.isqrt(4 * shuffle_partitions(left.sparkSession))
    hot_left = HotKeys.of(left, *join_keys)
    hot_right = HotKeys.of(right, *join_keys)
    if not hot_left and not hot_right:
        return left.join(right, list(join_keys))
    left_salt, right_salt = (
        Salt(join_keys, hot_keys, num_salts) for hot_keys in (hot_left, hot_right)
    )
    left = left.withColumn("_row", left_salt.one(left_id)).withColumn(
        "_column", right_salt.each()
    )
    right = right.withColumn("_row", left_salt.each()).withColumn(
        "_column", right_salt.one(right_id)
    )
    return left.join(right, [*join_keys, "_row", "_column"]).drop("_row", "_column")


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a ``semi`` or ``anti`` join using null-safe equality."""
    right_keys = right.select(
        *[col(name).alias(f"_other_{name}") for name in join_keys]
    )
    return left.join(
        right_keys,
        [col(name).eqNullSafe(col(f"_other_{name}")) for name in join_keys],
        how,
    )


def repartition_for_grouping(
    df: DataFrame, *keys: str, parts: int | None = None
) -> DataFrame:
    """Repartition for chained aggregations that all group by ``keys``, such as a distinct count.

    Without hot keys, one shuffle by ``keys`` serves the whole chain. Otherwise ``df`` is returned
    unchanged, so that each step pre-aggregates and shuffles by its own finer-grained key.
    """
    if HotKeys.of(df, *keys):
        return df
    return df.repartition(parts, *keys) if parts else df.repartition(*keys)


def deduplicate_hot_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate rows repeated often enough to overload a task, leaving other rows unchanged.

    Salting can't distribute identical rows, but they can be collapsed before the shuffle. Rows
    with the same ``keys`` are assumed to be exact duplicates.
    """
    hot_keys = HotKeys.of(df, *keys)
    if not hot_keys:
        return df
    return df.where(~hot_keys.contain(keys)).union(
        df.where(hot_keys.contain(keys)).distinct()
    )


def _salt_join_inputs(
    children: DataFrame,
    parents: DataFrame,
    join_keys: list[str],
    spread_by: Column | str,
    hot: HotKeys,
    parts: int | None,
) -> tuple[DataFrame, DataFrame]:
    salt = Salt(
        join_keys, hot, 4 * (parts or shuffle_partitions(children.sparkSession))
    )
    salted_children = children.withColumn("_salt", salt.one(spread_by))
    return salted_children, parents.withColumn("_salt", salt.each())
