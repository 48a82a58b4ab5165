"""Streaming sinks. All are idempotent under micro-batch replay."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from holdfast.sources.csv_files import WRITE_OPTIONS
from holdfast.sources.snapshots import SnapshotStore

_VIEW_TABLE = "view"


def _format_options(file_format: str) -> dict[str, str]:
    return WRITE_OPTIONS if file_format == "csv" else {}


def to_files(stream_df: DataFrame, path: str, file_format: str) -> DataStreamWriter:
    """Append to a file sink whose commit log hides files from uncommitted micro-batches."""
    return stream_df.writeStream.format(file_format).options(
        path=path, **_format_options(file_format)
    )


def to_batch_folders(
    stream_df: DataFrame, formats_by_path: Mapping[str, str]
) -> DataStreamWriter:
    """Compute each micro-batch once and write it to multiple outputs.

    Each micro-batch gets its own partition directory per output, which is overwritten on replay.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if len(formats_by_path) > 1:
            batch_df.persist()
        try:
            for path, file_format in formats_by_path.items():
                batch_df.write.options(**_format_options(file_format)).save(
                    f"{path}/micro_batch={batch_id}", file_format, mode="overwrite"
                )
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.foreachBatch(write_batch)


def publish_view(view_df: DataFrame, path: str, batch_id: int) -> None:
    SnapshotStore(view_df.sparkSession, path).publish(
        {_VIEW_TABLE: view_df}, batch_no=batch_id
    )


def to_live_view(aggregate_df: DataFrame, path: str) -> DataStreamWriter:
    """Publish a complete snapshot of a small aggregate after each micro-batch."""
    writer = aggregate_df.writeStream.outputMode("complete")
    return writer.foreachBatch(
        lambda batch_df, batch_id: publish_view(batch_df, path, batch_id)
    )


def read_live_view(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the latest published view, or ``None`` if no snapshot exists."""
    snapshot = SnapshotStore(spark, path).latest()
    return snapshot.tables[_VIEW_TABLE] if snapshot else None
