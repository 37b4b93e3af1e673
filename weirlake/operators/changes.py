"""CDC change log semantics: key extraction, event validation and last-write-wins ordering."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    struct,
    when,
)

from weirlake.tables import TableSpec

# Operation codes: create, update and snapshot read all carry a full row; delete removes it.
UPSERT_OPS = ("c", "u", "r")
DELETE_OP = "d"
OPERATIONS = (*UPSERT_OPS, DELETE_OP)

# Sort order for a record's events. Null timestamps sort first.
EVENT_ORDER = ("event_timestamp", "kafka_offset", "kafka_partition")
EVENT_ORDER_SCHEMA = "event_timestamp bigint, kafka_offset bigint, kafka_partition int"

# Rows in a bronze table with the same partition and offset are duplicates.
POSITION_COLUMNS = ("kafka_partition", "kafka_offset")

# Identifies a record across unioned tables. The key comes first because Spark sorts fastest on a
# high-cardinality leading column.
RECORD_KEY_COLUMNS = ("record_key", "table_name")

Tables = Mapping[TableSpec, DataFrame]
KeyExtractor = Callable[[TableSpec], Column]


def is_delete(operation_col: str = "operation") -> Column:
    return col(operation_col) == DELETE_OP


def key_from_either_image(spec: TableSpec) -> Column:
    """Return the key from the after image, falling back to the before image."""
    return coalesce(f"after.{spec.key}", f"before.{spec.key}")


def key_by_operation(spec: TableSpec) -> Column:
    """Return the key from the before image for deletes, otherwise from the after image."""
    return when(is_delete(), col(f"before.{spec.key}")).otherwise(
        col(f"after.{spec.key}")
    )


def is_valid_event(
    spec: TableSpec, key_rule: KeyExtractor = key_from_either_image
) -> Column:
    """Check whether an event is a delete with a key or an upsert with a key in its after image."""
    return (is_delete() & isnotnull(key_rule(spec))) | (
        col("operation").isin(*UPSERT_OPS) & isnotnull(f"after.{spec.key}")
    )


def unusable_reason(
    spec: TableSpec, key_rule: KeyExtractor = key_from_either_image
) -> Column:
    """Return the reason an event is invalid, or null if it is valid."""
    return (
        when(is_valid_event(spec, key_rule), lit(None))
        .when(col("operation").isin(*OPERATIONS), "missing_key")
        .otherwise("bad_operation")
    )


def get_valid_events(
    change_log: DataFrame,
    spec: TableSpec,
    key_rule: KeyExtractor = key_from_either_image,
) -> DataFrame:
    """Filter to valid events and add their ``record_key``."""
    return change_log.where(is_valid_event(spec, key_rule)).withColumn(
        "record_key", key_rule(spec)
    )


def get_timestamped_events(change_log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the valid events that have an event timestamp."""
    return get_valid_events(change_log, spec).where("event_timestamp IS NOT NULL")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("record_key",),
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return the latest row per key according to ``order``.

    Spark plans this as a window group limit before and after the shuffle, so each task shuffles
    at most one row per key, regardless of skew.
    """
    return top_per_key(df, keys, [desc_nulls_last(name) for name in order])


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("record_key",),
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return the earliest row per key according to ``order``; planned like ``latest_per_key``."""
    return top_per_key(df, keys, [asc_nulls_first(name) for name in order])


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered in ``rank_col`` if given."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn("_place", row_number).where(f"_place <= {limit}")
    return (
        top_rows.withColumnRenamed("_place", rank_col)
        if rank_col
        else top_rows.drop("_place")
    )


def apply_changes(
    snapshot: DataFrame | None,
    change_log: DataFrame,
    spec: TableSpec,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply the latest valid event per key as an upsert or delete and return the resulting table.

    ``snapshot`` is the initial table, or ``None`` for an empty one. ``keep`` lists extra columns
    to return from the applied event; they are null for rows with no valid event.
    """
    events = get_valid_events(change_log, spec)
    upserts = latest_per_key(events).where(~is_delete()).select("after.*", *keep)
    if snapshot is None:
        return upserts
    changed_keys = events.select(col("record_key").alias(spec.key)).distinct()
    unchanged_rows = snapshot.join(changed_keys, spec.key, "left_anti")
    return upserts.unionByName(unchanged_rows, allowMissingColumns=True)


def compute_row_changes(
    snapshot: DataFrame,
    change_log: DataFrame,
    spec: TableSpec,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the ``old`` row in ``snapshot`` and the ``new`` row for each key with a valid event.

    Both are structs of ``columns`` (all columns by default), or null if the row doesn't exist.
    """
    columns = columns or spec.columns
    new_row = when(~is_delete(), struct(*[f"after.{name}" for name in columns]))
    events = get_valid_events(change_log, spec).select(
        "record_key", *EVENT_ORDER, new_row.alias("new")
    )
    changes = latest_per_key(events).select(col("record_key").alias(spec.key), "new")
    old_rows = snapshot.select(spec.key, struct(*columns).alias("old"))
    return changes.join(old_rows, spec.key, "left").select(spec.key, "old", "new")


def apply_row_changes(
    snapshot: DataFrame, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Apply ``compute_row_changes`` output to ``snapshot``, keeping only the columns in ``new``."""
    upserts = changes.where("new IS NOT NULL").select("new.*")
    return upserts.unionByName(
        snapshot.join(changes, spec.key, "anti").select(*upserts.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_tables(
    tables: Tables,
    transform: Callable[[DataFrame, TableSpec], DataFrame] = lambda df, _: df,
) -> DataFrame:
    """Transform tables to a common schema and union them with a leading ``table_name`` column."""
    return union_all(
        transform(df, spec).select(lit(spec.name).alias("table_name"), "*")
        for spec, df in tables.items()
    )
