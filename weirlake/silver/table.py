"""Silver table storage and CDC merge logic."""

from __future__ import annotations

import logging
from dataclasses import replace
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, greatest, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weirlake.functions.rows import to_compact_json
from weirlake.operators.changes import (
    DELETE_OP,
    EVENT_ORDER,
    KeyExtractor,
    is_delete,
    key_from_either_image,
    latest_per_key,
    union_all,
    unusable_reason,
)
from weirlake.storage.keyed import KeyedTable, SortedTable
from weirlake.storage.versioned import StagedSegment, SchemaChangeError, Version
from weirlake.streaming.runner import EVERY_TEN_SECONDS, BatchId, start_foreach_batch
from weirlake.tables import TableSpec

log = logging.getLogger(__name__)

# Metadata of the event that produced a stored row. All fields are null for seed rows, so they
# sort before every event.
_EVENT_METADATA_SCHEMA = (
    StructType()
    .add("operation", "string")
    .add("event_timestamp", "long")
    .add("topic", "string")
    .add("kafka_partition", "integer")
    .add("kafka_offset", "long")
    .add("feed", "integer")
)

# Row images are stored as JSON, so adding table columns doesn't change the quarantine schema.
_QUARANTINE_SCHEMA = (
    StructType()
    .add("reason", "string")
    .add("kafka_key", "string")
    .add("before_json", "string")
    .add("after_json", "string")
    .add("operation", "string")
    .add("event_timestamp", "long")
    .add("topic", "string")
    .add("kafka_partition", "integer")
    .add("kafka_offset", "long")
)


class FeedPriority(IntEnum):
    """Tie-break priorities for corrections, higher than those from ``union_ranked_feeds``."""

    REPLAY = 100
    REPAIR = 101
    REMOVAL = 102


def union_ranked_feeds(*feeds: DataFrame) -> DataFrame:
    """Union a table's bronze change logs. Later feeds take precedence on ties in event order."""
    return union_all(
        feed.withColumn("feed", lit(rank)) for rank, feed in enumerate(feeds)
    )


class SilverTable(KeyedTable):
    """The current state of a source table, with values still encoded.

    A merge writes only the keys in its batch. Each row stores the position of its event, so the
    result doesn't depend on batch boundaries, arrival order or replays.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        key_rule: KeyExtractor = key_from_either_image,
    ):
        super().__init__(
            spark, path, _stored_schema(spec), [spec.key], [*EVENT_ORDER, "feed"]
        )
        self.spec = spec
        self.key_rule = key_rule
        self._quarantine = SortedTable(
            spark,
            f"{path}/quarantine",
            _QUARANTINE_SCHEMA,
            ["kafka_partition", "kafka_offset"],
        )

    def rows(
        self, version: Version | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the non-deleted rows with only the source table's columns."""
        return self.read(version, keys).select(*self.spec.columns)

    def lookup(self, key: int) -> DataFrame:
        """Return one record with its event metadata, pushing the filter down to the Parquet scan."""
        return self.read().where(col(self.spec.key) == key)

    def changes_between(self, old_version: Version, new_version: Version) -> DataFrame:
        """Return the ``old`` and ``new`` row of each record that differs between two versions."""
        affected_keys = self.touched(old_version, new_version)
        old_df, new_df = (
            self.rows(version, affected_keys).select(
                self.spec.key, struct("*").alias(name)
            )
            for version, name in ((old_version, "old"), (new_version, "new"))
        )
        return old_df.join(new_df, self.spec.key, "full").where("NOT old <=> new")

    def outcomes(self, keys: DataFrame) -> DataFrame:
        """Return ``deciding_event`` and ``row_json`` (null if deleted) for distinct ``keys``."""
        row_json = when(~col("deleted"), to_compact_json(struct(*self.spec.columns)))
        return self.records(among=keys.toDF(self.spec.key)).select(
            col(self.spec.key).alias("record_key"),
            struct(*EVENT_ORDER).alias("deciding_event"),
            row_json.alias("row_json"),
        )

    def quarantined(self) -> DataFrame:
        """Return the deduplicated quarantined events with their rejection ``reason``."""
        return self._quarantine.read().distinct()

    def merge(self, events: DataFrame, batch: BatchId | None = None) -> None:
        """Apply bronze events in one commit, and quarantine those that can't be applied."""
        if batch and batch.is_in(self.latest()):
            return
        staged = self.draft(self._decided(events))
        version = self.append(
            self._after_quarantine(staged), batch.mark if batch else None
        )
        log.info(
            "%s, batch %s: %d upserts, %d deletes, %d quarantined",
            self.spec.name,
            batch.number if batch else "-",
            version.metrics["upserts"],
            version.metrics["deletes"],
            version.metrics["quarantined"],
        )

    def remove(self, keys: DataFrame, before_ms: int) -> Version:
        """Write tombstones that supersede all merged events and any earlier than ``before_ms``."""
        tombstones = self.records(among=keys).select(
            self.spec.key,
            lit(DELETE_OP).alias("operation"),
            greatest("event_timestamp", lit(before_ms - 1)).alias("event_timestamp"),
            lit(2**63 - 1).alias("kafka_offset"),
            lit(FeedPriority.REMOVAL).alias("feed"),
            lit(True).alias("deleted"),
        )
        return self.upsert(
            self.records(Version()).unionByName(tombstones, allowMissingColumns=True)
        )

    def start_merging(
        self, events: DataFrame, checkpoint: str, trigger: str = EVERY_TEN_SECONDS
    ) -> StreamingQuery:
        """Merge a bronze stream in micro-batches. A lost checkpoint can safely be replaced."""
        return start_foreach_batch(events, self.merge, checkpoint, trigger)

    def rebuild(self, events: DataFrame) -> Version:
        """Rebuild the table from a full bronze change log in one commit.

        Concurrent reads are safe, but merges into the table must be stopped during the rebuild.
        """
        return self.replace(self._after_quarantine(self.draft(self._decided(events))))

    def evolve(self, spec: TableSpec) -> SilverTable:
        """Add the new columns in ``spec`` to the schema and return a table using that spec."""
        kinds = {field.name: field.kind for field in spec.fields}
        changed = [
            field.name
            for field in self.spec.fields
            if kinds.get(field.name) != field.kind
        ]
        if changed or spec.key != self.spec.key:
            raise SchemaChangeError(
                f"can't drop, retype or rekey {changed or self.keys}"
            )
        self.widen(_stored_schema(spec))
        return SilverTable(self.spark, spec, self.folder.path, self.key_rule)

    def _decided(self, events: DataFrame) -> DataFrame:
        """Return the latest valid event for each key as a stored row.

        To avoid reading the batch twice, each invalid event is included in the ``rejected``
        column of a row that readers skip.
        """
        if "feed" not in events.columns:
            events = union_ranked_feeds(events)
        flagged_df = events.withColumn(
            "reason", unusable_reason(self.spec, self.key_rule)
        )
        is_valid = isnull("reason")
        images = {f"{name}_json": to_compact_json(name) for name in ("before", "after")}
        quarantine_cols = [
            images.get(name, col(name)).alias(name) for name in _QUARANTINE_SCHEMA.names
        ]
        rows = flagged_df.withColumn(
            "row", when(is_valid & ~is_delete(), col("after"))
        ).select(
            when(is_valid, self.key_rule(self.spec)).alias(self.spec.key),
            *[f"row.{name}" for name in self.spec.columns[1:]],
            *_EVENT_METADATA_SCHEMA.names,
            when(is_valid, is_delete()).alias("deleted"),
            when(~is_valid, struct(*quarantine_cols)).alias("rejected"),
        )
        return latest_per_key(rows, [self.spec.key, "rejected"], self.order)

    def _after_quarantine(self, staged: StagedSegment) -> StagedSegment:
        """Quarantine a staged segment's invalid events and drop ``rejected`` from its schema."""
        if staged.metrics["quarantined"]:
            staged_df = self.spark.read.schema(staged.schema).parquet(
                self.folder.child(staged.name)
            )
            self._quarantine.append(
                staged_df.where("deleted IS NULL").select("rejected.*")
            )
        return replace(staged, schema=_stored_schema(self.spec))

    def _counters(self) -> dict[str, Column]:
        return super()._counters() | {"quarantined": count_if(isnull("deleted"))}


def _stored_schema(spec: TableSpec) -> StructType:
    return StructType([*spec.row_schema, *_EVENT_METADATA_SCHEMA]).add(
        "deleted", "boolean"
    )
