"""Erase deleted customers' personal data (PII) from the change log."""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from weirlake.operators.changes import (
    POSITION_COLUMNS,
    is_delete,
    key_from_either_image,
    latest_per_key,
    get_valid_events,
)
from weirlake.operators.joins import join_parent
from weirlake.reporting import create_report_df
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import job_folder
from weirlake.storage.versioned import VersionedTable, publish
from weirlake.tables import CUSTOMERS, PERSONAL_FIELDS, TableSpec


def get_deleted_ids(log_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the IDs whose latest valid event is a delete."""
    deleted_df = latest_per_key(get_valid_events(log_df, spec)).where(is_delete())
    return deleted_df.select(col("record_key").alias(spec.key))


def erase_fields(
    log_df: DataFrame, spec: TableSpec, ids_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Deduplicate the log and null out ``fields`` where either row image's key is in ``ids_df``."""
    before_id = col(f"before.{spec.key}")
    after_id = col(f"after.{spec.key}")
    lookup_df = ids_df.select(col(spec.key).alias("_id"), lit(True).alias("_listed"))

    def flag_for_erasure(
        events_df: DataFrame, join_key: Column, skew_source_df: DataFrame
    ) -> DataFrame:
        keyed_df, keyed_source_df = (
            df.withColumn("_id", join_key) for df in (events_df, skew_source_df)
        )
        joined_df = join_parent(
            keyed_df, lookup_df, "_id", spread_by="kafka_offset", hot=keyed_source_df
        )
        is_erased = col("erased") | isnotnull("_listed")
        return joined_df.withColumn("erased", is_erased).drop("_id", "_listed")

    # Only the rare events whose before and after keys differ need a second lookup.
    key_changed = (before_id != after_id).eqNullSafe(True)
    events_df = log_df.withColumn("erased", lit(False))
    same_key_df = events_df.where(~key_changed)
    changed_key_df = events_df.where(key_changed)
    changed_key_df = flag_for_erasure(
        changed_key_df.distinct(), before_id, skew_source_df=changed_key_df
    )
    flagged_df = flag_for_erasure(
        same_key_df.distinct().unionByName(changed_key_df),
        key_from_either_image(spec),
        skew_source_df=log_df,
    )

    def redact_image(image_name: str) -> Column:
        image = col(image_name)
        for field in fields:
            image = image.withField(
                field, when(~col("erased"), col(f"{image_name}.{field}"))
            )
        return image

    return flagged_df.withColumns(
        {"before": redact_image("before"), "after": redact_image("after")}
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deleted customers' IDs and the customer log with their PII redacted.

    Earlier versions of the redacted log may still contain the PII of customers erased later. Their
    directories are listed in the ``folders_to_purge`` table; purge them to complete the erasure.
    """
    log_df = open_dataset(spark, data_dir).bronze(CUSTOMERS)
    job_dir = job_folder(spark, output_dir, "customer_erasure")
    deleted_ids_df = publish(
        get_deleted_ids(log_df, CUSTOMERS), job_dir, "erased_customers"
    )
    redacted_df = publish(
        erase_fields(log_df, CUSTOMERS, deleted_ids_df, PERSONAL_FIELDS),
        job_dir,
        "cleaned_log",
    )
    _warn_superseded_paths(VersionedTable(spark, f"{job_dir}/cleaned_log"), job_dir)
    return redacted_df.select(
        *POSITION_COLUMNS, "operation", "event_timestamp", "before", "after", "erased"
    )


def _warn_superseded_paths(table: VersionedTable, job_dir: str) -> None:
    paths = sorted(map(table.folder.child, table.expired_segments(timedelta(0))))
    paths_df = create_report_df(
        table.spark, [(path,) for path in paths], "folder string"
    )
    publish(paths_df, job_dir, "folders_to_purge")
    if paths:
        logging.getLogger(__name__).warning(
            "purge these to complete the erasure: %s", paths
        )
