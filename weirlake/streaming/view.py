"""Incrementally maintained views that stay correct under late and duplicate events."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weirlake.storage.keyed import DistinctTable, KeyedTable, ResultTable
from weirlake.storage.versioned import ProgressMarkers, Version
from weirlake.streaming.runner import (
    EVERY_TEN_SECONDS,
    UNTIL_CAUGHT_UP,
    await_all,
    start_foreach_batch,
)


class IncrementalView(ABC):
    """A ``result`` table maintained incrementally from a ``state`` table.

    Change events can arrive days late, so a watermark would drop some. Without one, Spark's state
    store grows unbounded and handles each hot key in one task. State is stored in Parquet instead.

    Each micro-batch is first merged idempotently into the state table. The result is then updated
    from the diff between two state versions, and the processed version is committed atomically
    with the result rows. An interruption at any point, a replayed batch or even a lost checkpoint
    therefore causes no data loss or double counting.
    """

    def __init__(
        self, base_path: str, state: KeyedTable | DistinctTable, result: ResultTable
    ):
        self.checkpoint = f"{base_path}/checkpoint"
        self.state = state
        self.result = result

    @abstractmethod
    def prepare(self, *sources: DataFrame) -> DataFrame:
        """Transform batch or streaming sources into state rows without a shuffle."""

    @abstractmethod
    def update(
        self, from_version: Version, to_version: Version, markers: ProgressMarkers
    ) -> None:
        """Apply the state diff to the result, committing it atomically with ``markers``."""

    def read(self) -> DataFrame:
        return self.result.read()

    def apply(self, prepared_df: DataFrame) -> None:
        """Merge a batch of prepared rows into the state table and refresh the result."""
        self.state.absorb(prepared_df)
        self.catch_up()

    def catch_up(self) -> None:
        """Update the result to the latest state version."""
        last_applied = self.result.latest().marks.get("state", 0)
        to_version = self.state.latest()
        if last_applied < to_version.number:
            self.update(
                self.state.version(last_applied),
                to_version,
                {"state": to_version.number},
            )

    def start(
        self, *streams: DataFrame, trigger: str = EVERY_TEN_SECONDS
    ) -> StreamingQuery:
        prepared_df = self.prepare(*streams)
        return start_foreach_batch(
            prepared_df, lambda df, _: self.apply(df), self.checkpoint, trigger
        )

    def run(self, *streams: DataFrame, trigger: str = UNTIL_CAUGHT_UP) -> DataFrame:
        """Run the streaming query until it terminates and return the result."""
        await_all([self.start(*streams, trigger=trigger)])
        self.catch_up()
        return self.read()
