"""Live hourly change counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, unix_micros
from pyspark.sql.streaming import StreamingQuery

from weirlake.functions.times import (
    HOUR_MS,
    MINUTE_US,
    floor_div,
    floor_to,
    millis_to_timestamp,
)
from weirlake.operators.changes import OPERATIONS
from weirlake.operators.envelope import with_event, with_table_name
from weirlake.sources.dataset import open_dataset
from weirlake.storage.keyed import ResultTable
from weirlake.storage.scratch import job_folder
from weirlake.streaming.runner import (
    EVERY_TEN_SECONDS,
    UNTIL_CAUGHT_UP,
    await_all,
    start_foreach_batch,
    state_partitions,
)
from weirlake.tables import ALL_TABLES, TableSpec

LATENESS_THRESHOLD_US = 10 * MINUTE_US

_NUM_STATE_PARTITIONS = 4
_KEY_COLUMNS = ("window_start", "table_name", "operation")
_RESULT_SCHEMA = (
    "table_name string, operation string, window_start timestamp, messages bigint,"
    " late_messages bigint"
)


def change_counts(
    messages: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Count total and late messages per table, operation and event-time hour.

    Event times outside the timestamp range, such as nanosecond values, get a null ``window_start``.
    """
    events = with_event(with_table_name(messages, specs), "op string, ts_ms bigint")
    late_cutoff_ms = floor_div(
        unix_micros("kafka_timestamp") - LATENESS_THRESHOLD_US - 1, 1000
    )
    return (
        events.withColumn("operation", col("event.op"))
        .withColumn(
            "window_start", millis_to_timestamp(floor_to("event.ts_ms", HOUR_MS))
        )
        .where(col("operation").isin(*OPERATIONS) & isnotnull("event.ts_ms"))
        .groupBy(*_KEY_COLUMNS)
        .agg(
            count("*").alias("messages"),
            count_if(col("event.ts_ms") <= late_cutoff_ms).alias("late_messages"),
        )
    )


class ChangeCounts:
    """A streaming aggregation that upserts updated counts into a result table.

    There is no watermark, so late messages are never dropped. The state holds one row per table,
    operation and hour, regardless of message volume.
    """

    def __init__(
        self, spark: SparkSession, folder: str, specs: Sequence[TableSpec] = ALL_TABLES
    ):
        self.specs = specs
        self.checkpoint = f"{folder}/checkpoint"
        self.result = ResultTable(
            spark, f"{folder}/counts", _RESULT_SCHEMA, _KEY_COLUMNS
        )

    def start(
        self, messages: DataFrame, trigger: str = EVERY_TEN_SECONDS
    ) -> StreamingQuery:
        """Start counting a stream of raw messages."""
        with state_partitions(messages.sparkSession, _NUM_STATE_PARTITIONS):
            return start_foreach_batch(
                change_counts(messages, self.specs),
                lambda batch, _: self.result.upsert(batch),
                self.checkpoint,
                trigger,
                output_mode="update",
            )


def stream_change_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain hourly change counts per table and operation, by event time."""
    broker = open_dataset(spark, data_dir).broker
    folder = job_folder(spark, output_dir, "live/change_counts")
    counts = ChangeCounts(spark, folder, broker.topics.tables)
    await_all([counts.start(broker.stream(broker.topics.changes), trigger)])
    return counts.result.read()
