"""Streaming query supervision: per-batch metrics, automatic restarts and stall alerts."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from queue import Empty, SimpleQueue

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from weirlake.reporting import create_report_df
from weirlake.storage.keyed import SortedTable
from weirlake.streaming.runner import batch_row_count

log = logging.getLogger(__name__)

PROGRESS_COLUMNS = (
    "recorded_at timestamp, stream string, event string, retries int, detail string,"
    " batch_id bigint, input_rows bigint, rows_per_second double, duration_ms bigint"
)
_EMPTY_BATCH_METRICS = (None, None, None, None)
_FLUSH_SECONDS = 60
_POLL_SECONDS = 1


@dataclass
class _StreamRun:
    name: str
    query: StreamingQuery
    retries: int = 0
    last_batch: int = -1
    stalled: bool = False
    last_heard: float = field(default_factory=time.monotonic)


class _QueueingListener(StreamingQueryListener):
    """Queues ``(run_id, progress, terminated)`` events to avoid blocking Spark's listener bus."""

    def __init__(self):
        self.queue = SimpleQueue()

    def onQueryStarted(self, event):
        self.queue.put((str(event.runId), None, False))

    def onQueryIdle(self, event):
        self.queue.put((str(event.runId), None, False))

    def onQueryProgress(self, event):
        self.queue.put((str(event.progress.runId), event.progress, False))

    def onQueryTerminated(self, event):
        self.queue.put((str(event.runId), None, True))


class StreamSupervisor:
    """Runs streams and records each ``batch``, ``failure`` and ``stall`` in a metrics table.

    A failed stream is restarted from its checkpoint, up to ``max_retries`` consecutive times.
    A stream is considered stalled if it emits no progress or idle event for ``stall_after``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_retries: int = 2,
        stall_after: timedelta = timedelta(minutes=10),
    ):
        self.spark = spark
        self.metrics = SortedTable(spark, path, PROGRESS_COLUMNS, ["recorded_at"])
        self.max_retries = max_retries
        self.stall_after = stall_after
        self._runs: dict[str, _StreamRun] = {}
        self._unsaved: list[tuple] = []
        self._saved_at = time.monotonic()

    def run(self, streams: Mapping[str, Callable[[], StreamingQuery]]) -> None:
        """Start and await the streams. If one exhausts its retries, stop all and raise."""
        listener = _QueueingListener()
        self.spark.streams.addListener(listener)
        try:
            for name, start_query in streams.items():
                self._watch(_StreamRun(name, start_query()))
            while self._runs:
                for run in self._next_ended(listener.queue):
                    self._restart_if_failed(run, streams[run.name])
                self._alert_on_stalls()
                if time.monotonic() - self._saved_at > _FLUSH_SECONDS:
                    self._flush()
        finally:
            while self._runs:
                self._runs.popitem()[1].query.stop()
            self.spark.streams.removeListener(listener)
            self._flush()

    def _watch(self, run: _StreamRun) -> None:
        self._runs[run.query.runId] = run

    def _next_ended(self, queue: SimpleQueue) -> list[_StreamRun]:
        """Process one listener event and return any newly terminated runs."""
        try:
            run_id, progress, terminated = queue.get(timeout=_POLL_SECONDS)
        except Empty:
            return self._silently_ended()
        run = self._runs.get(run_id)
        if run is None:
            return []
        run.last_heard, run.stalled = time.monotonic(), False
        if progress is not None:
            self._record_batch(run, progress)
        return [self._runs.pop(run_id)] if terminated else []

    def _silently_ended(self) -> list[_StreamRun]:
        """Poll for terminated queries, since a busy listener bus can delay or drop events."""
        terminated_runs = [run for run in self._runs.values() if not run.query.isActive]
        for run in terminated_runs:
            del self._runs[run.query.runId]
            for progress in run.query.recentProgress:
                self._record_batch(run, progress)
        return terminated_runs

    def _record_batch(self, run: _StreamRun, progress: StreamingQueryProgress) -> None:
        if progress.batchId > run.last_batch and "addBatch" in progress.durationMs:
            self._record(run, "batch", batch=_batch_metrics(progress))
            run.last_batch, run.retries = progress.batchId, 0

    def _restart_if_failed(
        self, run: _StreamRun, start_query: Callable[[], StreamingQuery]
    ) -> None:
        error = run.query.exception()
        if error is None:
            return
        self._alert(run, "failure", str(error))
        if run.retries >= self.max_retries:
            raise error
        self._watch(_StreamRun(run.name, start_query(), run.retries + 1))

    def _alert_on_stalls(self) -> None:
        for run in self._runs.values():
            seconds_since_event = time.monotonic() - run.last_heard
            if (
                seconds_since_event > self.stall_after.total_seconds()
                and not run.stalled
            ):
                run.stalled = True
                self._alert(
                    run, "stall", f"no progress for {seconds_since_event:.0f} seconds"
                )

    def _alert(self, run: _StreamRun, event: str, detail: str) -> None:
        log.error("%s: %s: %s", run.name, event, detail)
        self._record(run, event, detail)
        self._flush()

    def _record(
        self,
        run: _StreamRun,
        event: str,
        detail: str | None = None,
        batch: tuple = _EMPTY_BATCH_METRICS,
    ) -> None:
        now = datetime.now(timezone.utc)
        self._unsaved.append((now, run.name, event, run.retries, detail, *batch))

    def _flush(self) -> None:
        if self._unsaved:
            metrics_df = create_report_df(self.spark, self._unsaved, PROGRESS_COLUMNS)
            self.metrics.append(metrics_df.coalesce(1))
        self._unsaved, self._saved_at = [], time.monotonic()


def _batch_metrics(progress: StreamingQueryProgress) -> tuple:
    row_count = batch_row_count(progress)
    duration_ms = progress.durationMs["triggerExecution"]
    return (
        progress.batchId,
        row_count,
        1000 * row_count / max(duration_ms, 1),
        duration_ms,
    )
