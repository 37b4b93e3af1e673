"""Backfill a historical range of a topic into bronze."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from weirlake.bronze.ingest import parse_changes
from weirlake.functions.times import micros_to_date, timestamp_to_date, epoch_micros
from weirlake.operators.changes import POSITION_COLUMNS
from weirlake.sources.broker import Broker, OffsetRanges, in_offset_ranges
from weirlake.sources.dataset import open_dataset
from weirlake.sources.parquet import is_stream_sink
from weirlake.storage.files import Folder
from weirlake.storage.scratch import job_folder
from weirlake.tables import ORDERS, TableSpec


def backfill(
    broker: Broker,
    spec: TableSpec,
    path: str,
    start: datetime | str,
    end: datetime | str,
) -> DataFrame:
    """Ingest and return the messages with a broker timestamp in ``[start, end)``.

    The output is partitioned by ``broker_date``. Only missing (partition, offset) pairs are
    appended, so repeated, overlapping or interrupted backfills create no duplicates, and
    existing data is never rewritten. Run only one backfill per directory at a time.
    """
    min_micros = lit(epoch_micros(start))
    max_micros = lit(epoch_micros(end) - 1)
    in_range = col("kafka_timestamp").between(
        timestamp_micros(min_micros), timestamp_micros(max_micros)
    )
    partition_filter = col("broker_date").between(
        micros_to_date(min_micros), micros_to_date(max_micros)
    )
    messages_df = broker.read([spec.topic], since_ms=epoch_micros(start) // 1000).where(
        in_range
    )
    return _append_missing_messages(
        messages_df, spec, path, partition_filter & in_range
    )


def backfill_offsets(
    broker: Broker,
    spec: TableSpec,
    path: str,
    ranges: OffsetRanges,
    bronze_df: DataFrame | None = None,
) -> DataFrame:
    """Like ``backfill``, but for offset ranges. Offsets the broker no longer has are skipped.

    Events already in ``bronze_df`` are returned from it instead of being ingested again.
    """
    messages_df = broker.read_offsets(spec.topic, ranges)
    if bronze_df is None:
        return _append_missing_messages(
            messages_df, spec, path, in_offset_ranges(ranges)
        )
    existing_df = bronze_df.where(in_offset_ranges(ranges))
    missing_df = messages_df.join(existing_df, list(POSITION_COLUMNS), "anti")
    backfilled_df = _append_missing_messages(
        missing_df, spec, path, in_offset_ranges(ranges)
    )
    return existing_df.unionByName(
        backfilled_df.join(existing_df, list(POSITION_COLUMNS), "anti").select(
            *existing_df.columns
        )
    )


def backfill_orders_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    start: str = "2024-11-26",
    end: str = "2024-11-30",
) -> DataFrame:
    """Idempotently backfill a time range of a topic into bronze."""
    broker = open_dataset(spark, data_dir).broker
    spec = broker.topics.table_of(topic) if topic else broker.topics.bind(ORDERS)
    path = job_folder(spark, output_dir, f"backfill/{spec.name}")
    backfilled_df = backfill(broker, spec, path, start, end)
    return backfilled_df.select(
        *POSITION_COLUMNS,
        "broker_date",
        "operation",
        "event_timestamp",
        "before",
        "after",
    )


def _append_missing_messages(
    messages_df: DataFrame, spec: TableSpec, path: str, predicate: Column
) -> DataFrame:
    """Append messages missing from the target range selected by ``predicate``; return that range."""
    spark = messages_df.sparkSession
    folder = Folder(spark, path)
    if is_stream_sink(folder):
        raise ValueError(
            f"{path} belongs to a stream, whose readers would not see a backfill"
        )
    folder.create()
    schema = spec.bronze_schema.add("raw_value", "string").add("broker_date", "date")

    def read_target() -> DataFrame:
        return spark.read.schema(schema).parquet(path).where(predicate)

    missing_df = parse_changes(
        messages_df.join(read_target(), list(POSITION_COLUMNS), "anti"), spec
    )
    output_df = missing_df.withColumn(
        "broker_date", timestamp_to_date("kafka_timestamp")
    )
    output_df.write.parquet(path, mode="append", partitionBy="broker_date")
    return read_target()
