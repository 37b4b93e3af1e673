"""Inspect a topic's messages without a predefined schema."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from weirlake.operators.changes import POSITION_COLUMNS
from weirlake.operators.envelope import EnvelopeFormat, with_event
from weirlake.reporting import log_table_summary
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import materialize
from weirlake.tables import CUSTOMERS


def extract_event_fields(
    messages_df: DataFrame,
    field_paths: Mapping[str, str],
    envelope_format: EnvelopeFormat = EnvelopeFormat.EITHER,
) -> DataFrame:
    """Extract event fields as strings; ``field_paths`` maps column names to dotted paths."""
    columns = [col(f"event.{path}").alias(name) for name, path in field_paths.items()]
    return with_event(
        messages_df, _build_string_schema(field_paths.values()), envelope_format
    ).select(*POSITION_COLUMNS, *columns)


def topic_peek_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customers topic once and show each enveloped message's operation, ID and city."""
    broker = open_dataset(spark, data_dir).broker
    topic = broker.topics.bind(CUSTOMERS).topic
    field_paths = {
        "operation": "op",
        "customer_id": "after.customer_id",
        "city": "after.city",
    }
    # Each read of a live topic ends at a different offset, so materialize once to keep the count,
    # sample and returned rows consistent.
    fields_df = materialize(
        extract_event_fields(
            broker.read([topic]), field_paths, EnvelopeFormat.ENVELOPED
        )
    )
    log_table_summary(topic, fields_df, fields_df.count(), sample_rows=10)
    return fields_df


def _build_string_schema(field_paths: Iterable[str]) -> StructType:
    subpaths_by_field: dict[str, list[str]] = defaultdict(list)
    for path in field_paths:
        name, *subpaths = path.split(".", maxsplit=1)
        subpaths_by_field[name] += subpaths
    return StructType(
        [
            StructField(
                name, _build_string_schema(subpaths) if subpaths else StringType()
            )
            for name, subpaths in subpaths_by_field.items()
        ]
    )
