"""Start named streaming queries with checkpointing and monitoring, and await termination."""

import signal
import threading
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from holdfast.session import batched_listing, session_defaults
from holdfast.streaming.monitor import StreamMonitor

_POLL_SECONDS = 0.2

# Query defaults, applied unless the session overrides them. Per-customer state outgrows the
# executor heap, so RocksDB stores it on disk. The short interval reports every idle trigger.
_QUERY_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataProgressEventInterval": "100ms",
}


class StopCondition(StrEnum):
    """Termination condition for a streaming job."""

    STOPPED = "stopped"
    """Run at the trigger interval until Ctrl-C or a termination signal."""
    IDLE = "idle"
    """Run at the trigger interval until a trigger finds no new files."""
    CAUGHT_UP = "caught-up"
    """Process the files available at startup in back-to-back micro-batches, then stop."""


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream: interval, maximum files per trigger and stop condition."""

    trigger_interval: str = "10 seconds"
    files_per_trigger: int = 1
    until: StopCondition = StopCondition.STOPPED

    def __post_init__(self) -> None:
        if self.files_per_trigger < 1:
            raise ValueError(
                f"a trigger must take at least one file, got {self.files_per_trigger}"
            )

    @classmethod
    def catch_up(
        cls, spark: SparkSession, files_per_trigger: int | None = None
    ) -> "Pace":
        """Return backfill settings, defaulting to four files per core in each micro-batch."""
        max_files = files_per_trigger or 4 * spark.sparkContext.defaultParallelism
        return cls(files_per_trigger=max_files, until=StopCondition.CAUGHT_UP)


LIVE = Pace()


def run_queries(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    checkpoint_path: str,
    pace: Pace = LIVE,
    event_path: str | None = None,
) -> None:
    """Run named queries until ``pace.until`` is met. If one fails, stop the rest and raise.

    Each query checkpoints to its own subdirectory of ``checkpoint_path``.
    """
    if pace.until == StopCondition.CAUGHT_UP:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": pace.trigger_interval}

    monitor = StreamMonitor(spark, writers, event_path)
    stop_event = threading.Event()

    def should_stop() -> bool:
        return stop_event.is_set() or (
            pace.until == StopCondition.IDLE and monitor.all_idle
        )

    with ExitStack() as stack:
        if (
            pace.until == StopCondition.STOPPED
            and threading.current_thread() is threading.main_thread()
        ):
            for signum in signal.SIGINT, signal.SIGTERM:
                previous_handler = signal.signal(signum, lambda *_: stop_event.set())
                stack.callback(signal.signal, signum, previous_handler)
        spark.streams.addListener(monitor)
        stack.callback(spark.streams.removeListener, monitor)
        stack.enter_context(batched_listing(spark))

        active_queries = []
        for name, writer in writers.items():
            # A query copies the session config when it starts.
            with session_defaults(spark, _QUERY_DEFAULTS):
                query = writer.trigger(**trigger).start(
                    queryName=name, checkpointLocation=f"{checkpoint_path}/{name}"
                )
            stack.callback(monitor.await_end, name)
            stack.callback(query.stop)
            active_queries.append(query)

        while active_queries and not should_stop():
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
