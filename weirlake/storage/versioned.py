"""Versioned Parquet tables with atomic commits.

Spark writes each batch to a new directory, a *segment*, under ``data/``. A small numbered JSON
manifest under ``_versions/`` then lists the segments that make up the table. Files are immutable,
so readers see a consistent snapshot during concurrent writes, and a failed write leaves only an
orphaned directory.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirlake.concurrency import run_in_parallel
from weirlake.storage.files import Folder, Usage
from weirlake.storage.scratch import job_folder

RETENTION = timedelta(hours=168)

ProgressMarkers = Mapping[str, int | str | None]


class MissingTableError(LookupError):
    """Raised when no table version has been committed at the path."""


class SchemaChangeError(ValueError):
    """Raised when a write or schema change would make stored rows unreadable."""


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the empty state before the first write.

    ``segments`` maps directory names to row counts. ``marks`` tracks writer progress, such as a
    stream's last batch, and is committed atomically with the data to keep the two consistent.
    ``merge_rule`` tells readers how to deduplicate by key; without one, all rows are returned.
    ``buckets`` holds the bucket count of each segment that is clustered by the table's keys.
    """

    number: int = 0
    action: str = "none"
    committed_at: float = 0.0
    schema: dict | None = None
    segments: dict[str, int] = field(default_factory=dict)
    marks: ProgressMarkers = field(default_factory=dict)
    metrics: dict[str, int] = field(default_factory=dict)
    merge_rule: dict[str, list[str]] = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)

    @property
    def stored_rows(self) -> int:
        return sum(self.segments.values())

    def with_draft(self, staged: StagedSegment, retained: Collection[str]) -> Version:
        """Return a copy of this version with only the ``retained`` and ``staged`` segments."""
        segments = {
            name: count for name, count in self.segments.items() if name in retained
        }
        buckets = {
            name: count for name, count in self.buckets.items() if name in retained
        }
        layout = {
            "segments": segments | staged.segments,
            "buckets": buckets | staged.buckets,
        }
        return replace(self, metrics=staged.metrics, **layout)


@dataclass(frozen=True)
class StagedSegment:
    """A segment that has been written but not yet committed."""

    name: str
    schema: StructType
    metrics: dict[str, int]
    buckets: dict[str, int] = field(default_factory=dict)

    @property
    def segments(self) -> dict[str, int]:
        return {self.name: self.metrics["rows"]} if self.metrics["rows"] else {}


class VersionedTable:
    """A table at ``path``. If ``schema`` is given, reads before the first write return no rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._declared = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._merge_rule: dict[str, list[str]] = {}
        self._newest_seen = Version()
        self._vacuum_from: int | None = None

    def latest(self) -> Version:
        """Return the latest version, using exponential search to avoid a directory listing."""
        cached = self._newest_seen
        number, step = cached.number, 1
        while step:
            if self.folder.exists(_version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > cached.number:
            cached = self._newest_seen = self.version(number)
        return cached

    def version(self, number: int) -> Version:
        if number == 0:
            return Version()
        return Version(**json.loads(self.folder.read_text(_version_file(number))))

    def history(self, first: int = 1) -> list[Version]:
        return [
            self.version(number) for number in range(first, self.latest().number + 1)
        ]

    def exists(self) -> bool:
        return self.latest().number > 0

    def read(self, version: Version | None = None) -> DataFrame:
        version = version or self.latest()
        return self._scan(version, version.segments)

    def usage(self, segments: Collection[str] | None = None) -> Usage:
        """Return the file count and size of ``segments``, by default the latest version's."""
        segments = self.latest().segments if segments is None else segments
        return sum(map(self.folder.usage, segments), Usage())

    def draft(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> StagedSegment:
        """Stage rows as an uncommitted segment, counting them in the same pass."""
        partition_cols = list(partition_by) or None
        return self._draft(
            rows, lambda df, path: df.write.parquet(path, partitionBy=partition_cols)
        )

    def read_draft(self, staged: StagedSegment) -> DataFrame:
        return self._scan(Version(schema=staged.schema.jsonValue()), staged.segments)

    def replace(
        self, rows: DataFrame | StagedSegment, marks: ProgressMarkers | None = None
    ) -> Version:
        """Overwrite the table's data and schema with those of ``rows``."""
        staged = rows if isinstance(rows, StagedSegment) else self.draft(rows)
        schema = staged.schema.jsonValue()
        return self._commit(
            "replace",
            lambda current: replace(current.with_draft(staged, ()), schema=schema),
            marks,
        )

    def append(
        self, rows: DataFrame | StagedSegment, marks: ProgressMarkers | None = None
    ) -> Version:
        """Append rows. Table columns missing from ``rows`` are read as null."""
        staged = rows if isinstance(rows, StagedSegment) else self.draft(rows)

        def add_segment(current: Version) -> Version:
            schema = self._schema(current) or staged.schema
            _require_columns(staged.schema, within=schema)
            return replace(
                current.with_draft(staged, current.segments), schema=schema.jsonValue()
            )

        return self._commit("append", add_segment, marks)

    def widen(self, schema: StructType) -> Version:
        """Add columns without rewriting files. Dropped columns and type changes are rejected."""

        def evolve_schema(current: Version) -> Version:
            _require_columns(self._schema(current) or schema, within=schema)
            return replace(current, schema=schema.toNullable().jsonValue())

        latest = self.latest()
        return (
            latest
            if evolve_schema(latest) == latest
            else self._commit("widen", evolve_schema)
        )

    def expired_segments(
        self, retention: timedelta = RETENTION, first: int = 1
    ) -> dict[str, int]:
        """Map each segment dropped more than ``retention`` ago to the version that dropped it."""
        cutoff = time.time() - retention.total_seconds()
        expired = {}
        for older, newer in pairwise(
            map(self.version, range(first, self.latest().number + 1))
        ):
            if newer.committed_at > cutoff:
                break
            dropped = filter(
                self.folder.exists, older.segments.keys() - newer.segments.keys()
            )
            expired |= dict.fromkeys(dropped, newer.number)
        return expired

    def vacuum(self, retention: timedelta = RETENTION) -> Usage:
        """Delete expired segments written by this instance and return the storage freed.

        Readers and writers are safe as long as none runs longer than ``retention``. Segments from
        earlier runs are never deleted; use ``expired_segments`` to list them for external cleanup.
        """
        freed = Usage()
        if self._vacuum_from is None:
            return freed
        for name, dropped_by in self.expired_segments(
            retention, self._vacuum_from
        ).items():
            if self.folder.owns(name):
                freed += self.folder.usage(name)
                self.folder.remove_own(name)
            self._vacuum_from = dropped_by
        return freed

    def _draft(
        self, rows: DataFrame, write_fn: Callable[[DataFrame, str], None]
    ) -> StagedSegment:
        name = self.folder.new_name("data/")
        observation = Observation()
        metric_exprs = [expr.alias(metric) for metric, expr in self._counters().items()]
        write_fn(rows.observe(observation, *metric_exprs), self.folder.qualified(name))
        staged = StagedSegment(name, rows.schema.toNullable(), observation.get)
        if not staged.segments:
            self.folder.remove_own(name)
        return staged

    def _counters(self) -> dict[str, Column]:
        return {"rows": F.count("*")}

    def _schema(self, version: Version) -> StructType | None:
        return StructType.fromJson(version.schema) if version.schema else self._declared

    def _scan(self, version: Version, segments: Collection[str]) -> DataFrame:
        schema = self._schema(version)
        if schema is None:
            raise MissingTableError(f"no table at {self.folder.path}")
        df = self.spark.read.schema(schema).parquet(*map(self.folder.child, segments))
        if df.columns != schema.names:
            df = df.select(*schema.names)
        return df if segments else df.limit(0)

    def _commit(
        self,
        action: str,
        update_fn: Callable[[Version], Version],
        marks: ProgressMarkers | None = None,
    ) -> Version:
        """Apply ``update_fn`` to the latest version and commit, retrying on write conflicts."""
        while True:
            current = self.latest()
            proposed = replace(
                update_fn(replace(current, metrics={})),
                number=current.number + 1,
                action=action,
                committed_at=time.time(),
                marks={**current.marks, **(marks or {})},
                merge_rule=self._merge_rule,
            )
            if self.folder.write_once(
                _version_file(proposed.number), json.dumps(asdict(proposed))
            ):
                self._newest_seen = proposed
                self._vacuum_from = self._vacuum_from or proposed.number
                return proposed


def publish(
    rows: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``name`` and return a DataFrame of the committed rows."""
    spark = rows.sparkSession
    table = VersionedTable(spark, job_folder(spark, output_dir, name))
    if partition_by:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rows = rows.hint("rebalance", *partition_by)
    return table.read(table.replace(table.draft(rows, partition_by)))


def publish_all(output_dir: str | None, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish independent tables in parallel, using each keyword as the table name."""
    spark = next(iter(tables.values())).sparkSession
    return run_in_parallel(
        spark, lambda name: publish(tables[name], output_dir, name), tables
    )


def _version_file(number: int) -> str:
    return f"_versions/{number:012d}.json"


def _require_columns(schema: StructType, within: StructType) -> None:
    target_types = {column.name: column.dataType.simpleString() for column in within}
    for column in schema:
        if target_types.get(column.name) != column.dataType.simpleString():
            raise SchemaChangeError(
                f"column {column.simpleString()} has no place in {within.simpleString()}"
            )
