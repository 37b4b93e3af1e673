"""Incrementally updated tables whose write cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, struct
from pyspark.sql.types import StructType

from weirlake.operators.changes import earliest_per_key, latest_per_key
from weirlake.operators.joins import HotKeys, join_parent, null_safe_join
from weirlake.operators.pruning import prune_by_ranges
from weirlake.operators.sizing import (
    MAX_BROADCAST_KEYS,
    bucket_count,
    max_rows_per_bucket,
    is_small_input,
)
from weirlake.storage.buckets import read_buckets, write_buckets
from weirlake.storage.scratch import materialize
from weirlake.storage.versioned import (
    StagedSegment,
    ProgressMarkers,
    Version,
    VersionedTable,
)

# Small segments are compacted into one when a table exceeds this segment count.
MAX_SEGMENTS = 16

# Reads repartition the table once the stored buckets exceed this multiple of their target size.
_MAX_BUCKET_FILL = 3


class SortedTable(VersionedTable):
    """A table that compacts small appended segments into larger ones sorted by ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def append(
        self, rows: DataFrame | StagedSegment, marks: ProgressMarkers | None = None
    ) -> Version:
        version = super().append(rows, marks)
        if len(version.segments) > MAX_SEGMENTS:
            self._fold(version, _small_segments(version))
            self.vacuum()
        return version

    def compact(self) -> Version:
        """Compact the table into one sorted segment if needed, preserving concurrent appends."""
        version = self.latest()
        if (
            len(version.segments) <= 1
            and version.segments.keys() <= version.buckets.keys()
        ):
            return version
        return self._fold(version, version.segments)

    def written_between(self, since: Version, until: Version) -> DataFrame:
        """Read the segments in ``until`` that are not in ``since``, including compacted ones."""
        return self._scan(
            until, [name for name in until.segments if name not in since.segments]
        )

    def _fold(self, version: Version, segments: Mapping[str, int]) -> Version:
        """Compact ``segments`` into one, unless a concurrent writer has replaced any of them."""
        staged = self._sorted_draft(
            self._scan(version, segments), sum(segments.values())
        )

        def swap_segments(current: Version) -> Version:
            if not segments.keys() <= current.segments.keys():
                return current
            return current.with_draft(staged, current.segments.keys() - segments.keys())

        committed = self._commit("compact", swap_segments)
        if staged.segments and staged.name not in committed.segments:
            self.folder.remove_own(staged.name)
        return committed

    def _sorted_draft(self, rows: DataFrame, row_count: int) -> StagedSegment:
        staged = self.draft(
            rows.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)
        )
        return replace(staged, buckets=dict.fromkeys(staged.segments, 1))


class KeyedTable(SortedTable):
    """A merge-on-read table that returns the latest row per key, as determined by ``order``.

    Deletes are tombstones: rows with ``deleted`` set. They are retained so that a late-arriving
    older row can't restore the key. The merge doesn't depend on write order, so batches may be
    replayed or written out of order. Rows with a null ``deleted`` hold writer metadata and are
    excluded from reads.

    The seed and all compacted segments are bucketed by key, so a read shuffles only the rows
    upserted since the last compaction. A full shuffle happens only when the table has outgrown its
    buckets, which bounds the number of rows each task sorts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        super().__init__(spark, path, schema, keys)
        self.order = list(order)
        self._merge_rule = {"keys": self.keys, "order": self.order}

    def upsert(self, rows: DataFrame, marks: ProgressMarkers | None = None) -> Version:
        """Upsert a batch, which must have at most one row per key."""
        return self.append(rows, marks)

    def absorb(self, rows: DataFrame) -> Version:
        """Deduplicate a batch to the latest row per key and upsert it."""
        return self.upsert(self._condense(rows))

    def seed(self, rows: DataFrame) -> None:
        """Load the initial rows once. Missing columns are null, so later rows take precedence."""
        if "seed" not in self.latest().marks:
            seed_df = rows.withColumn("deleted", lit(False))
            empty_df = self.records(Version())
            aligned_df = empty_df.unionByName(seed_df, allowMissingColumns=True)
            staged = self._sorted_draft(aligned_df, rows.count())
            self.append(staged, {"seed": staged.name})

    def touched(self, since: Version, until: Version) -> DataFrame | None:
        """Return an ``among`` filter covering keys changed between versions; ``None`` means all."""
        if since.segments.keys().isdisjoint(until.segments):
            return None
        return self.written_between(since, until).select(self.keys[0]).distinct()

    def records(
        self, version: Version | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, including tombstones.

        ``among`` holds distinct values of the first key column and restricts the result to them.
        """
        version = version or self.latest()
        if among is None and len(version.segments) > 1:
            return self._overlay(version)
        return self._resolve(version, version.segments, among)

    def read(
        self, version: Version | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, excluding deleted keys."""
        return self.records(version, among).where("NOT deleted").drop("deleted")

    def _overlay(self, version: Version) -> DataFrame:
        """Merge delta segments with the base (largest) one. Small deltas avoid sorting the base."""
        *deltas, base = sorted(version.segments, key=version.segments.get)
        delta_row_count = version.stored_rows - version.segments[base]
        is_seed = base == version.marks.get("seed")
        prefer_broadcast = is_seed or 10 * delta_row_count <= version.stored_rows
        if delta_row_count > MAX_BROADCAST_KEYS or not prefer_broadcast:
            return self._condense(self._by_key(version))

        base_df = self._scan(version, [base])
        updates_df = self._scan(version, deltas)
        changed_keys_df = broadcast(updates_df.select(*self.keys))
        unchanged_df = null_safe_join(base_df, changed_keys_df, self.keys, "anti")
        if is_seed:
            return unchanged_df.unionByName(self._resolve(version, deltas))
        matched_df = null_safe_join(base_df, changed_keys_df, self.keys, "semi")
        return unchanged_df.unionByName(
            self._condense(matched_df.unionByName(updates_df))
        )

    def _by_key(self, version: Version) -> DataFrame:
        """Read all stored rows partitioned by key, reusing on-disk bucketing where possible."""
        if not version.buckets:
            return self._scan(version, version.segments).repartition(*self.keys)
        num_buckets = version.buckets[max(version.buckets, key=version.segments.get)]
        if version.stored_rows > _MAX_BUCKET_FILL * num_buckets * max_rows_per_bucket(
            self.spark
        ):
            stored_df = self._scan(version, version.segments)
            return stored_df.repartition(
                bucket_count(stored_df, version.stored_rows), *self.keys
            )
        co_bucketed = [
            name for name, buckets in version.buckets.items() if buckets == num_buckets
        ]
        schema = self._schema(version)
        segment_dfs = [
            read_buckets(
                self.spark, self.folder.qualified(name), schema, self.keys, num_buckets
            )
            for name in co_bucketed
        ]
        if to_shuffle := [name for name in version.segments if name not in co_bucketed]:
            segment_dfs.append(
                self._scan(version, to_shuffle).repartition(num_buckets, *self.keys)
            )
        return reduce(DataFrame.union, segment_dfs)

    def _resolve(
        self,
        version: Version,
        segments: Collection[str],
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per key in ``segments``. A single segment needs no merge shuffle."""
        stored_df = self._scan(version, segments)
        join_key = self.keys[0]
        if among is not None:
            # Keys are unique within a segment, so only part of a composite key can be skewed.
            hot_keys = HotKeys() if len(self.keys) == 1 else None
            pruned_df = prune_by_ranges(stored_df, among, join_key)
            full_key = struct(*self.keys)
            if num_partitions := self._lookup_parts(version, segments, among):
                keys_df = among.repartition(num_partitions, join_key).hint(
                    "shuffle_hash"
                )
                matched_df = pruned_df.repartition(num_partitions, join_key).join(
                    keys_df, join_key, "semi"
                )
                matched_df = matched_df.select(*stored_df.columns)
                return self._condense(matched_df) if len(segments) > 1 else matched_df
            matched_df = join_parent(
                pruned_df, among, join_key, "semi", spread_by=full_key, hot=hot_keys
            )
            stored_df = matched_df.select(*stored_df.columns)
        return (
            self._condense(stored_df.repartition(*self.keys))
            if len(segments) > 1
            else stored_df
        )

    def _lookup_parts(
        self, version: Version, segments: Collection[str], among: DataFrame
    ) -> int | None:
        """Return the partition count for a full-key lookup larger than one bucket, else ``None``.

        Spark would size the partitions by compressed bytes, putting millions of rows in each.
        """
        row_count = sum(version.segments[name] for name in segments)
        limit = max_rows_per_bucket(self.spark)
        if (
            len(self.keys) > 1
            or row_count <= limit
            or (key_count := among.count()) <= limit
        ):
            return None
        return bucket_count(self._scan(version, segments), max(row_count, key_count))

    def _sorted_draft(self, rows: DataFrame, row_count: int) -> StagedSegment:
        num_buckets = bucket_count(rows, row_count)
        write_fn = partial(write_buckets, keys=self.keys, buckets=num_buckets)
        staged = self._draft(
            self._condense(rows.repartition(num_buckets, *self.keys)), write_fn
        )
        return replace(staged, buckets=dict.fromkeys(staged.segments, num_buckets))

    def _scan(self, version: Version, segments: Collection[str]) -> DataFrame:
        return super()._scan(version, segments).where("deleted IS NOT NULL")

    def _condense(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, self.order)

    def _counters(self) -> dict[str, Column]:
        change_counts = {
            "upserts": count_if(~col("deleted")),
            "deletes": count_if("deleted"),
        }
        return super()._counters() | change_counts


class ResultTable(KeyedTable):
    """A single-writer keyed table with last-write-wins semantics."""

    def __init__(
        self, spark: SparkSession, path: str, columns: str, keys: Sequence[str]
    ):
        schema = f"{columns}, deleted boolean, revision bigint"
        super().__init__(spark, path, schema, keys, order=["revision"])

    def upsert(self, rows: DataFrame, marks: ProgressMarkers | None = None) -> Version:
        if "deleted" not in rows.columns:
            rows = rows.withColumn("deleted", lit(False))
        return super().upsert(rows.withColumn("revision", _next_revision(self)), marks)

    def supersede(
        self, old_df: DataFrame, new_df: DataFrame, marks: ProgressMarkers
    ) -> Version:
        """Upsert ``new_df`` and delete the keys that appear only in the stored rows ``old_df``."""
        changes_df = new_df.withColumn("deleted", lit(False))
        if self.latest().segments:
            combined_df = changes_df.unionByName(
                old_df.withColumn("deleted", lit(True))
            )
            changes_df = earliest_per_key(combined_df, self.keys, ["deleted"])
        return self.upsert(changes_df, marks)

    def add(self, changes: DataFrame, count: str, marks: ProgressMarkers) -> Version:
        """Add one delta row per key to the stored totals, deleting keys whose ``count`` is 0."""
        if self.latest().segments:
            changes = materialize(changes)
            stored_df = self.read(among=changes.select(self.keys[0]).distinct())
            sums = [
                F.sum(name).alias(name)
                for name in changes.columns
                if name not in self.keys
            ]
            changes = changes.unionByName(stored_df).groupBy(*self.keys).agg(*sums)
        totals_df = changes.to(self.read(Version()).schema)
        return self.upsert(totals_df.withColumn("deleted", col(count) == 0), marks)

    def read(
        self, version: Version | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        return super().read(version, among).drop("revision")


class DistinctTable(SortedTable):
    """A single-writer, append-only table that deduplicates by key across all batches.

    The first key should be a number that increases over time, such as an event time or a serial id.
    A batch is then compared only with the few stored files that overlap its key range.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, f"{columns}, revision bigint", keys)

    def absorb(self, rows: DataFrame) -> Version:
        """Deduplicate a batch and append the rows whose keys are not already in the table."""
        batch_df = rows.dropDuplicates(self.keys)
        if not is_small_input(self.read()):
            batch_df = materialize(batch_df)
        new_df = null_safe_join(batch_df, self.read(near=batch_df), self.keys, "anti")
        return self.append(new_df.withColumn("revision", _next_revision(self)))

    def read(
        self, version: Version | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to the ranges of the first key column in ``near``.

        Pruning keeps every matching row but may also return non-matching rows.
        """
        stored_df = super().read(version).drop("revision")
        return (
            stored_df
            if near is None
            else prune_by_ranges(stored_df, near, self.keys[0])
        )

    def added_between(self, since: Version, until: Version) -> DataFrame:
        """Return exactly the rows that are in ``until`` but not in ``since``."""
        written_df = self.written_between(since, until)
        return written_df.where(col("revision") > since.number).drop("revision")


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table at ``path`` for reading, inferring its type from the version metadata."""
    table = VersionedTable(spark, path)
    version = table.latest()
    if not version.merge_rule:
        return table
    return KeyedTable(
        spark, path, StructType.fromJson(version.schema), **version.merge_rule
    )


def _next_revision(table: VersionedTable) -> Column:
    return lit(table.latest().number + 1).cast("bigint")


def _small_segments(version: Version) -> dict[str, int]:
    """Select segments to compact, skipping bucketed ones larger than all smaller ones combined."""
    by_size, excluded = (
        sorted(version.segments.items(), key=lambda segment: segment[1]),
        set(),
    )
    while len(by_size) > MAX_SEGMENTS // 2 and 2 * by_size[-1][1] > sum(
        n for _, n in by_size
    ):
        excluded.add(by_size.pop()[0])
    excluded &= version.buckets.keys()
    return {
        name: row_count
        for name, row_count in version.segments.items()
        if name not in excluded
    }
