"""Log streaming query events and persist them as a table."""

import json
import logging
import threading
import time
import uuid
from collections.abc import Collection, Iterator
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    lit,
    max_by,
    spark_partition_id,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.streaming.listener import (
    QueryIdleEvent,
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from holdfast import console
from holdfast.sources.storage import Location

log = logging.getLogger(__name__)

STARTED = "started"
PROGRESS = "progress"
IDLE = "idle"
TERMINATED = "terminated"

EVENT_SCHEMA = (
    "query_name string, run_id string, event string, logged_at timestamp, batch_no long, "
    "n_input_rows long, rows_per_second double, trigger_ms long, error_text string"
)

# Trigger events are buffered and flushed to a single file when either limit is reached.
EVENTS_PER_FILE = 1000
MAX_EVENT_DELAY_SECONDS = 900

_RECORDS, _PREVIEW = "records", "preview"


def observe_input_rows(records_df: DataFrame) -> DataFrame:
    """Report this row count as the query's input, for sources that emit one row per file."""
    return records_df.observe(_RECORDS, count(lit(1)).alias("n_rows"))


def with_preview(stream_df: DataFrame) -> DataFrame:
    """Capture the first rows of each micro-batch for the monitor to print after the commit.

    Spark's console sink would need a second query that collects the whole micro-batch on the
    driver. Instead, a few tasks each add a few rows to an observed metric on the existing query.
    """
    limit = console.PREVIEW_ROWS

    @arrow_udf("boolean")
    def is_preview_row(partition_ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        n_seen = 0
        for batch in partition_ids:
            yield pa.array(
                (batch.to_numpy() < limit) & (np.arange(len(batch)) < limit - n_seen)
            )
            n_seen += len(batch)

    row_json = to_json(struct(*stream_df.columns), {"ignoreNullFields": "false"})
    preview = array_join(
        F.slice(collect_list(when(col("_early"), row_json)), 1, limit), ","
    )
    flagged_df = stream_df.withColumn("_early", is_preview_row(spark_partition_id()))
    return flagged_df.observe(_PREVIEW, preview.alias("rows")).drop("_early")


class StreamMonitor(StreamingQueryListener):
    """Logs start, trigger and termination events for the named queries.

    If ``event_path`` is set, events are also written there as JSON. Start and termination events
    are flushed immediately; trigger events are buffered. Register before starting the queries.
    """

    def __init__(
        self,
        spark: SparkSession,
        query_names: Collection[str],
        event_path: str | None = None,
    ) -> None:
        self._folder = Location(spark, event_path) if event_path else None
        self._names_by_run: dict[uuid.UUID, str] = {}
        self._ended = {name: threading.Event() for name in query_names}
        self._found_files: dict[uuid.UUID, bool] = {}
        self._unwritten: list[str] = []
        self._written_at = time.monotonic()

    @property
    def all_idle(self) -> bool:
        """Whether every query's latest trigger found no new files, not even empty ones."""
        idle_runs = [
            run
            for run in tuple(self._names_by_run)
            if self._found_files.get(run) is False
        ]
        return len(idle_runs) == len(self._ended)

    def await_end(self, query_name: str, timeout: float = 60) -> None:
        """Wait for a stopped query's termination event, which is always its last event."""
        if not self._ended[query_name].wait(timeout):
            log.warning(
                "%s: no end event arrived; its event log may be incomplete", query_name
            )

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name in self._ended:
            self._names_by_run[event.runId] = event.name
            self._record(event.runId, STARTED, event.timestamp)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        self._found_files[progress.runId] = "addBatch" in progress.durationMs
        metrics = (
            progress.observedMetrics if progress.runId in self._names_by_run else {}
        )
        n_rows = (
            metrics[_RECORDS].n_rows if _RECORDS in metrics else progress.numInputRows
        )
        if _PREVIEW in metrics and metrics[_PREVIEW].rows:
            rows = json.loads(f"[{metrics[_PREVIEW].rows}]")
            console.show_rows(f"Micro-batch {progress.batchId}", rows)
        trigger_ms = progress.durationMs.get("triggerExecution", 0)
        self._record(
            progress.runId,
            PROGRESS if n_rows else IDLE,
            progress.timestamp,
            batch_no=progress.batchId,
            n_input_rows=n_rows,
            rows_per_second=round(1000 * n_rows / max(trigger_ms, 1), 1),
            trigger_ms=trigger_ms,
        )

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        self._found_files[event.runId] = False
        self._record(
            event.runId,
            IDLE,
            event.timestamp,
            n_input_rows=0,
            rows_per_second=0.0,
            trigger_ms=0,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if name := self._names_by_run.get(event.runId):
            now = datetime.now(UTC).isoformat()
            try:
                self._record(event.runId, TERMINATED, now, error_text=event.exception)
            finally:
                self._ended[name].set()

    def _record(
        self, run_id: uuid.UUID, event_type: str, logged_at: str, **details: object
    ) -> None:
        name = self._names_by_run.get(run_id)
        if name is None:
            return
        log.info(
            "%s %s %s",
            name,
            event_type,
            " ".join(f"{key}={details[key]}" for key in details),
        )
        if self._folder:
            details.update(
                query_name=name,
                run_id=str(run_id),
                event=event_type,
                logged_at=logged_at,
            )
            self._unwritten.append(json.dumps(details))
            flush_due = time.monotonic() - self._written_at > MAX_EVENT_DELAY_SECONDS
            if (
                event_type in (STARTED, TERMINATED)
                or flush_due
                or len(self._unwritten) >= EVENTS_PER_FILE
            ):
                (self._folder / f"{uuid.uuid4().hex}.json").create_text(
                    "\n".join(self._unwritten)
                )
                self._unwritten, self._written_at = [], time.monotonic()


def read_events(spark: SparkSession, event_path: str) -> DataFrame:
    """Read the events that monitors have written to ``event_path``."""
    return spark.read.schema(EVENT_SCHEMA).json(event_path)


def build_progress_log(events_df: DataFrame) -> DataFrame:
    """Return one row per trigger in time order. ``batch_no`` is null if no batch ran."""
    triggers_df = events_df.filter(col("event").isin(PROGRESS, IDLE))
    return triggers_df.drop("run_id", "error_text").orderBy("logged_at")


def summarize_runs(events_df: DataFrame) -> DataFrame:
    """Summarize each query's starts, terminations, last error and totals for non-empty batches."""

    def is_event(event_type: str) -> Column:
        return col("event") == event_type

    batch_ms = when(is_event(PROGRESS), col("trigger_ms"))
    terminated_at = when(is_event(TERMINATED), col("logged_at"))
    return events_df.groupBy("query_name").agg(
        count_if(is_event(STARTED)).alias("n_started"),
        count_if(is_event(TERMINATED)).alias("n_terminated"),
        max_by("error_text", terminated_at).alias("error_text"),
        zeroifnull(F.sum("n_input_rows")).alias("n_input_rows"),
        count_if(is_event(PROGRESS)).alias("n_batches"),
        zeroifnull(F.sum(batch_ms)).alias("trigger_ms"),
    )
