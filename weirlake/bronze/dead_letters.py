"""Validate CDC messages and route invalid ones to a dead-letter partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    isnull,
    length,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from weirlake.functions.money import is_undecodable
from weirlake.operators.changes import UPSERT_OPS, unusable_reason
from weirlake.operators.envelope import with_event
from weirlake.sources.broker import MESSAGE_SCHEMA, Broker
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import job_folder
from weirlake.streaming.runner import (
    EVERY_TEN_SECONDS,
    UNTIL_CAUGHT_UP,
    await_all,
    start_append_stream,
)
from weirlake.tables import ALL_TABLES, FieldKind, TableSpec

ACCEPTED = "accepted"
DEAD_LETTER = "dead_letter"


def with_rejection_reason(
    messages_df: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Add a ``reason`` column with each message's first validation failure, or null if valid.

    Only key and money fields are checked in the row images, so one parse covers all topics.
    """
    field_types = {spec.key: "bigint" for spec in specs}
    field_types |= {
        name: "string" for spec in specs for name in spec.columns_of(FieldKind.MONEY)
    }
    image_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in field_types.items()
    )
    events_df = with_event(
        messages_df, f"before struct<{image_ddl}>, after struct<{image_ddl}>, op string"
    )

    amounts = _select_by_topic(
        specs, lambda spec: array(*_after_image_money_paths(spec))
    )
    has_invalid_amount = col("operation").isin(*UPSERT_OPS) & exists(
        amounts, is_undecodable
    )
    reason = (
        when(zeroifnull(length("kafka_value")) == 0, "empty_value")
        .when(~col("readable"), "not_json_object")
        .otherwise(
            coalesce(
                _select_by_topic(specs, unusable_reason),
                when(has_invalid_amount, "bad_money"),
            )
        )
    )
    return (
        events_df.selectExpr(
            "*", "event.before", "event.after", "event.op AS operation"
        )
        .withColumn("reason", reason)
        .select(*messages_df.columns, "reason")
    )


def start_routing(
    broker: Broker, path: str, checkpoint_dir: str, trigger: str = EVERY_TEN_SECONDS
) -> StreamingQuery:
    """Append each message to ``route=accepted`` or ``route=dead_letter`` under ``path``.

    Both routes are partitions of one sink and commit atomically, so a restart can't lose a
    message or write it to both.
    """
    validated_df = with_rejection_reason(
        broker.stream(broker.topics.changes), broker.topics.tables
    )
    route = when(isnull("reason"), ACCEPTED).otherwise(DEAD_LETTER)
    return start_append_stream(
        validated_df.withColumn("route", route),
        path,
        checkpoint_dir,
        trigger,
        ["route"],
    )


def read_route(spark: SparkSession, path: str, route: str) -> DataFrame:
    """Read the committed messages for one route."""
    routed_df = spark.read.schema(
        f"{MESSAGE_SCHEMA}, reason string, route string"
    ).parquet(path)
    return routed_df.where(col("route") == route).drop("route")


def dead_letter_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Validate and route messages, then return the dead letters with their rejection reasons."""
    job_dir = job_folder(spark, output_dir, "routed_messages")
    broker = open_dataset(spark, data_dir).broker
    path = f"{job_dir}/messages"
    await_all([start_routing(broker, path, f"{job_dir}/checkpoint", trigger)])
    return read_route(spark, path, DEAD_LETTER).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        "reason",
        "kafka_value",
    )


def _select_by_topic(
    specs: Sequence[TableSpec], build_expr: Callable[[TableSpec], Column]
) -> Column:
    return coalesce(
        *[when(col("topic") == spec.topic, build_expr(spec)) for spec in specs]
    )


def _after_image_money_paths(spec: TableSpec) -> list[str]:
    return [f"after.{name}" for name in spec.columns_of(FieldKind.MONEY)]
