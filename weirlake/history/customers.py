"""Slowly changing dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from weirlake.functions.times import millis_to_timestamp
from weirlake.operators.changes import EVENT_ORDER, is_delete, get_timestamped_events
from weirlake.operators.ordered import (
    OrderedGroups,
    next_value,
    previous_non_null,
    sum_before,
)
from weirlake.sources.dataset import open_dataset
from weirlake.storage.versioned import publish
from weirlake.tables import CUSTOMERS, PERSONAL_FIELDS, TableSpec


def build_scd2_history(
    snapshot: DataFrame,
    change_log: DataFrame,
    spec: TableSpec,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 history with one validity period per record and version of ``tracked_cols``.

    A row in the initial ``snapshot`` is its record's first version, with a null ``valid_from``.
    A delete closes the current version without opening a new one. Duplicate events are ignored.
    """
    initial_versions = snapshot.select(spec.key, struct(*tracked_cols).alias("version"))
    events = get_timestamped_events(change_log, spec).select(
        col("record_key").alias(spec.key),
        *EVENT_ORDER,
        when(~is_delete(), struct(*[f"after.{name}" for name in tracked_cols])).alias(
            "version"
        ),
    )
    timeline = events.unionByName(initial_versions, allowMissingColumns=True)
    changes = (
        OrderedGroups.of(timeline, [spec.key], EVENT_ORDER, distinct=True)
        .scan(earlier=previous_non_null(struct("version")))
        .where("NOT version <=> earlier.version")
        .scan(
            versions_before=sum_before(isnotnull("version").cast("int")),
            closed_at=next_value("event_timestamp"),
        )
    )
    return changes.rows.where("version IS NOT NULL").select(
        spec.key,
        (col("versions_before") + 1).cast("int").alias("version_number"),
        "version.*",
        millis_to_timestamp("event_timestamp").alias("valid_from"),
        millis_to_timestamp("closed_at").alias("valid_to"),
        isnull("closed_at").alias("is_current"),
    )


def customer_history_scd2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 customer dimension with one validity period per customer version."""
    dataset = open_dataset(spark, data_dir)
    snapshot = dataset.before_log(CUSTOMERS)
    change_log = dataset.bronze(CUSTOMERS)
    history = build_scd2_history(snapshot, change_log, CUSTOMERS, PERSONAL_FIELDS)
    return publish(history, output_dir, "history/customers")
