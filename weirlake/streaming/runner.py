"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from weirlake.settings import session_setting
from weirlake.storage.scratch import short_lived_scratch
from weirlake.storage.versioned import ProgressMarkers, Version

# Triggers: run indefinitely at a processing-time interval, or process available data and stop.
EVERY_TEN_SECONDS = "10 seconds"
UNTIL_CAUGHT_UP = "until-caught-up"

_POLL_SECONDS = 0.5
_ROW_COUNT_OBSERVATION = "counted"


@dataclass(frozen=True)
class BatchId:
    """A micro-batch identifier. A new checkpoint resets batch numbers and has a new query id."""

    query_id: str
    number: int

    @property
    def mark(self) -> ProgressMarkers:
        return {self.query_id: self.number}

    def is_in(self, version: Version) -> bool:
        """Return whether this is the query's last committed batch, replayed after a restart."""
        return version.marks.get(self.query_id) == self.number


def observe_row_count(df: DataFrame) -> DataFrame:
    """Observe the row count at this point, to be reported instead of the source's input rows."""
    return df.observe(_ROW_COUNT_OBSERVATION, count("*").alias("rows"))


def batch_row_count(progress: StreamingQueryProgress) -> int:
    """Return the number of rows processed by a micro-batch."""
    observed = progress.observedMetrics.get(_ROW_COUNT_OBSERVATION)
    return observed["rows"] if observed else progress.numInputRows


def start_append_stream(
    df: DataFrame,
    output_dir: str,
    checkpoint: str,
    trigger: str = EVERY_TEN_SECONDS,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics across restarts."""
    return _build_stream_writer(df, checkpoint, trigger).start(
        output_dir,
        format="parquet",
        outputMode="append",
        partitionBy=list(partition_by) or None,
    )


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, BatchId], object],
    checkpoint: str,
    trigger: str = EVERY_TEN_SECONDS,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. The last batch may be replayed after a restart."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_scratch():
            handler(batch_df, BatchId(query_id, batch_number))

    return (
        _build_stream_writer(df, checkpoint, trigger)
        .foreachBatch(process_batch)
        .start(outputMode=output_mode)
    )


def state_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Set the number of state store partitions for stateful queries first started in the block.

    Spark opens one state store per shuffle partition and commits each on every batch, regardless
    of state size.
    """
    return session_setting(spark, "spark.sql.shuffle.partitions", num_partitions)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running: list[StreamingQuery] = []
    try:
        running.extend(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


def _build_stream_writer(
    df: DataFrame, checkpoint: str, trigger: str
) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if trigger == UNTIL_CAUGHT_UP:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)
