"""Streaming jobs that clean and score customer records as files arrive.

Scoring jobs load the model before opening the stream, so they fail fast if it is missing. All
jobs except alerting are stateless, and they can resume from a checkpoint with a newer model.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.risk import DEFAULT_TIERS, TierThresholds, is_high_risk
from holdfast.functions.times import utc_date
from holdfast.models.scoring import score_records
from holdfast.models.store import load_model
from holdfast.operators.cleaning import clean_records
from holdfast.operators.deliveries import parse_files
from holdfast.operators.history import is_known_customer
from holdfast.schema import ALERT_SCHEMA, FEED_SCHEMA, RECORD_SCHEMA
from holdfast.session import small_file_settings
from holdfast.sources.landing import (
    report_skipped_folders,
    stream_deliveries,
    stream_table,
)
from holdfast.streaming import sinks
from holdfast.streaming.monitor import observe_input_rows, with_preview
from holdfast.streaming.runner import LIVE, Pace, run_queries

FILE_SINK_QUERY_NAME = "file_sink"


def stream_records(
    spark: SparkSession,
    path: str,
    checkpoint_path: str,
    input_format: str,
    pace: Pace,
    finished_path: str | None = None,
) -> DataFrame:
    """Stream raw CSV deliveries with ``RECORD_SCHEMA``, or the Parquet feed with ``FEED_SCHEMA``.

    Skipped CSV input is logged under ``checkpoint_path``: hidden directories present at startup
    in ``skipped_folders``, and corrupt archives in ``quarantine``.
    """
    max_files = pace.files_per_trigger
    if input_format != "csv":
        return stream_table(
            spark, path, FEED_SCHEMA, input_format, max_files, finished_path
        )
    files_df = stream_deliveries(
        spark, path, f"{checkpoint_path}/quarantine", max_files, finished_path
    )
    report_skipped_folders(spark, path, f"{checkpoint_path}/skipped_folders")
    return observe_input_rows(parse_files(files_df).select(*RECORD_SCHEMA.names))


def _source_read_settings(
    spark: SparkSession, input_format: str
) -> AbstractContextManager[None]:
    """Return a context manager that applies the listing and read config for ``stream_records``."""
    return small_file_settings(spark) if input_format == "csv" else nullcontext()


def clean_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    input_format: str = "csv",
    pace: Pace = LIVE,
) -> None:
    """Fill missing values in incoming records and append the records to a Parquet table."""
    cleaned_df = clean_records(
        stream_records(spark, input_path, checkpoint_path, input_format, pace)
    )
    writer = sinks.to_files(cleaned_df, output_path, "parquet")
    with _source_read_settings(spark, input_format):
        run_queries(spark, {"clean_records": writer}, checkpoint_path, pace)


def score_stream(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    input_format: str = "csv",
    output_format: str = "csv",
    pace: Pace = LIVE,
    tiers: TierThresholds = DEFAULT_TIERS,
    extra_columns: tuple[str, ...] = (),
    fill_with_medians: bool = False,
    console: bool = True,
    event_path: str | None = None,
    finished_path: str | None = None,
) -> None:
    """Score incoming records to an exactly-once file sink, with an optional console preview.

    If ``finished_path`` is set, Spark archives processed input files there, which keeps file
    listing cheap for a long-lived input directory.
    """
    deployment = load_model(spark, model_path)
    scored_df = score_records(
        stream_records(
            spark, input_path, checkpoint_path, input_format, pace, finished_path
        ),
        deployment,
        tiers=tiers,
        extra_columns=extra_columns,
        fill_with_medians=fill_with_medians,
    )
    writer = sinks.to_files(
        with_preview(scored_df) if console else scored_df, output_path, output_format
    )
    with _source_read_settings(spark, input_format):
        run_queries(
            spark, {FILE_SINK_QUERY_NAME: writer}, checkpoint_path, pace, event_path
        )


def score_to_archive_and_table(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    archive_path: str,
    table_path: str,
    checkpoint_path: str,
    *,
    input_format: str = "csv",
    pace: Pace = LIVE,
    tiers: TierThresholds = DEFAULT_TIERS,
) -> None:
    """Score incoming records once and write them to both a CSV archive and a Parquet table."""
    deployment = load_model(spark, model_path)
    records_df = stream_records(spark, input_path, checkpoint_path, input_format, pace)
    scored_df = score_records(records_df, deployment, tiers=tiers)
    writer = sinks.to_batch_folders(
        scored_df, {archive_path: "csv", table_path: "parquet"}
    )
    with _source_read_settings(spark, input_format):
        run_queries(spark, {"dual_sink": writer}, checkpoint_path, pace)


def raise_alerts(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    pace: Pace = LIVE,
    tiers: TierThresholds = DEFAULT_TIERS,
) -> None:
    """Append one alert per customer and export date with a high-risk record in the Parquet feed.

    No watermark is set, because late records must never be dropped. Each task deduplicates
    locally before the shuffle to avoid skew from high-volume customers.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    deployment = load_model(spark, model_path)
    records_df = stream_records(spark, input_path, checkpoint_path, "parquet", pace)
    alerts_df = (
        score_records(
            records_df, deployment, tiers=tiers, extra_columns=["exported_at"]
        )
        .filter(is_known_customer() & is_high_risk())
        .select("customer_id", utc_date("exported_at").alias("alert_date"))
        .mapInArrow(deduplicate_batches, ALERT_SCHEMA)
        .dropDuplicates()
    )
    writer = sinks.to_batch_folders(alerts_df, {output_path: "parquet"})
    run_queries(spark, {"alerts": writer}, checkpoint_path, pace)
