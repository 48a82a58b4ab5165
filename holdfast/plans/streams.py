"""Queries that run a streaming job over a warehouse table until all available data is processed.

Scored output is returned without ``processed_at``, which differs from run to run.
"""

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from holdfast.jobs.end_to_end import train_score_report
from holdfast.jobs.training import copy_model, train_forest, train_naive_bayes
from holdfast.models.scoring import select_deterministic_columns
from holdfast.operators.reports import tier_totals
from holdfast.schema import ALERT_SCHEMA, DELIVERY_COLUMNS, FEED_SCHEMA
from holdfast.sources import replay
from holdfast.sources.storage import new_scratch_path
from holdfast.sources.tables import (
    read_output,
    read_scored,
    read_table,
    ensure_parallelism,
    table_path,
)
from holdfast.streaming import dashboards, monitor, scoring
from holdfast.streaming.runner import Pace, StopCondition

MODEL_CUTOVER_TIME = datetime(2025, 4, 8, tzinfo=UTC)


class _BackfillPaths:
    """Source table paths and new scratch directories for a single backfill run."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.pace = Pace.catch_up(spark)
        self.extract = table_path(data_dir, "subscribers")
        self.feed = table_path(data_dir, "subscriber_feed")
        self.score_log = table_path(data_dir, "score_log")
        self.stored_forest = table_path(data_dir, "model_nodes")
        scratch_dir = new_scratch_path(spark, "stream")
        self.inbox = f"{scratch_dir}/inbox"
        self.model = f"{scratch_dir}/model"
        self.output = f"{scratch_dir}/output"
        self.checkpoint = f"{scratch_dir}/checkpoint"
        self.events = f"{scratch_dir}/events"

    def score(self, model_path: str, input_path: str, **options: Any) -> None:
        defaults = {"input_format": "parquet", "pace": self.pace, "console": False}
        scoring.score_stream(
            self.spark,
            model_path,
            input_path,
            self.output,
            self.checkpoint,
            **defaults | options,
        )

    def scored(self, extra_columns: tuple[str, ...] = ()) -> DataFrame:
        return select_deterministic_columns(
            read_scored(self.spark, self.output, extra_columns)
        )


def stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a clean table, imputing missing values, and return the table."""
    run = _BackfillPaths(spark, data_dir)
    scoring.clean_stream(
        spark,
        run.feed,
        run.output,
        run.checkpoint,
        input_format="parquet",
        pace=run.pace,
    )
    return read_output(spark, run.output, FEED_SCHEMA)


def stream_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with the stored forest, writing to CSV files and the console."""
    run = _BackfillPaths(spark, data_dir)
    run.score(run.stored_forest, run.feed, console=True)
    return run.scored()


def landing_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived deliveries to a landing directory and score the raw CSV files."""
    run = _BackfillPaths(spark, data_dir)
    files_df = read_table(spark, data_dir, "landing_files")
    replay.restore_landing_folder(ensure_parallelism(files_df), run.inbox)
    # Delivery files are tiny, so a high file limit is needed to fill a micro-batch.
    pace = Pace.catch_up(spark, files_per_trigger=50_000)
    run.score(run.stored_forest, run.inbox, input_format="csv", pace=pace)
    return run.scored()


def stream_scoring_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed in three runs sharing a checkpoint: first half, second half, no new data."""
    run = _BackfillPaths(spark, data_dir)
    options = {"output_format": "parquet", "extra_columns": DELIVERY_COLUMNS}
    for split_df in replay.split_by_time(
        read_table(spark, data_dir, "subscriber_feed"), "exported_at", 2
    ):
        replay.write_stream_input(split_df, run.inbox)
        run.score(run.stored_forest, run.inbox, **options)
    run.score(run.stored_forest, run.inbox, **options)
    return run.scored(DELIVERY_COLUMNS)


def stream_model_refresh(
    spark: SparkSession, data_dir: str, changeover: datetime = MODEL_CUTOVER_TIME
) -> DataFrame:
    """Score the feed with the stored forest until ``changeover``, then with a retrained one."""
    run = _BackfillPaths(spark, data_dir)
    feed_df = read_table(spark, data_dir, "subscriber_feed")
    extra_columns = ("model_name", *DELIVERY_COLUMNS)

    def append_and_score(df: DataFrame) -> None:
        replay.write_stream_input(df, run.inbox)
        run.score(
            run.model, run.inbox, output_format="parquet", extra_columns=extra_columns
        )

    copy_model(spark, run.stored_forest, run.model)
    append_and_score(feed_df.filter(col("exported_at") < changeover))
    train_forest(spark, run.extract, run.model)
    append_and_score(feed_df.filter(col("exported_at") >= changeover))
    return run.scored(extra_columns)


def stream_naive_bayes_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a naive Bayes model in batch, then use it to score the streamed feed."""
    run = _BackfillPaths(spark, data_dir)
    train_naive_bayes(spark, run.extract, run.model)
    run.score(run.model, run.feed, output_format="parquet")
    return run.scored()


def train_stream_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training, scoring and reporting in order, and return the report's input rows."""
    run = _BackfillPaths(spark, data_dir)
    scored_df = train_score_report(
        spark, run.extract, run.feed, run.output, input_format="parquet"
    )
    return select_deterministic_columns(scored_df)


def stream_dual_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one scored stream to a CSV archive and a live table; return their control totals."""
    run = _BackfillPaths(spark, data_dir)
    scoring.score_to_archive_and_table(
        spark,
        run.stored_forest,
        run.feed,
        f"{run.output}/archive",
        f"{run.output}/live",
        run.checkpoint,
        input_format="parquet",
        pace=run.pace,
    )

    def compute_sink_totals(sink_name: str) -> DataFrame:
        sink_df = read_scored(spark, f"{run.output}/{sink_name}")
        return tier_totals(sink_df).select(lit(sink_name).alias("sink_name"), "*")

    return compute_sink_totals("archive").unionByName(compute_sink_totals("live"))


def _run_monitored_backfill(
    spark: SparkSession, data_dir: str, until: StopCondition
) -> _BackfillPaths:
    """Score the feed in about three micro-batches and save the monitoring events."""
    run = _BackfillPaths(spark, data_dir)
    feed_df = read_table(spark, data_dir, "subscriber_feed")
    pace = Pace(
        "200 milliseconds",
        replay.write_stream_input(feed_df, run.inbox, n_batches=3),
        until,
    )
    run.score(
        run.stored_forest,
        run.inbox,
        output_format="parquet",
        pace=pace,
        event_path=run.events,
    )
    return run


def stream_monitor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring totals for a scoring run along with its output row count."""
    run = _run_monitored_backfill(spark, data_dir, StopCondition.CAUGHT_UP)
    return monitor.summarize_runs(monitor.read_events(spark, run.events)).select(
        "query_name",
        "n_started",
        "n_terminated",
        "error_text",
        "n_input_rows",
        run.scored().agg(count("*")).scalar().alias("n_written_rows"),
        "n_batches",
        "trigger_ms",
    )


def stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, rate and duration of each scoring trigger, up to the first idle one."""
    run = _run_monitored_backfill(spark, data_dir, StopCondition.IDLE)
    return monitor.build_progress_log(monitor.read_events(spark, run.events))


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's high-risk alerts, deduplicated by customer and day."""
    run = _BackfillPaths(spark, data_dir)
    scoring.raise_alerts(
        spark, run.stored_forest, run.feed, run.output, run.checkpoint, pace=run.pace
    )
    return read_output(spark, run.output, ALERT_SCHEMA)


def stream_hourly_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full score log and return the dashboard's counts per hour and risk tier."""
    run = _BackfillPaths(spark, data_dir)
    dashboards.keep_hourly_tiers(
        spark,
        run.score_log,
        run.output,
        run.checkpoint,
        input_format="parquet",
        pace=run.pace,
    )
    return dashboards.read_hourly_tiers(spark, run.output)


def stream_top20_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full score log and return the leaderboard of the 20 highest-risk customers."""
    run = _BackfillPaths(spark, data_dir)
    dashboards.keep_risk_board(
        spark,
        run.score_log,
        run.output,
        run.checkpoint,
        input_format="parquet",
        pace=run.pace,
    )
    return dashboards.read_risk_leaderboard(spark, run.output)
