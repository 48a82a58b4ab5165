"""Live views over the scored output, with state checkpointed to survive restarts."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.history import current_risk
from holdfast.operators.reports import (
    TOP_ROWS,
    aggregate_hourly_tiers,
    risk_leaderboard,
)
from holdfast.schema import SCORED_SCHEMA
from holdfast.sources.landing import stream_table
from holdfast.sources.tables import create_small_df
from holdfast.streaming import sinks
from holdfast.streaming.board import update_leaderboard
from holdfast.streaming.runner import LIVE, Pace, run_queries


def keep_hourly_tiers(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    input_format: str = "csv",
    pace: Pace = LIVE,
) -> None:
    """Maintain running counts of scored records by hour and risk tier.

    State is only a few rows per hour, so there is no watermark and late records are always counted.
    """
    scored_df = stream_table(
        spark, input_path, SCORED_SCHEMA, input_format, pace.files_per_trigger
    )
    writer = sinks.to_live_view(aggregate_hourly_tiers(scored_df), output_path)
    run_queries(spark, {"hourly_tiers": writer}, checkpoint_path, pace)


def keep_risk_board(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    input_format: str = "csv",
    pace: Pace = LIVE,
    top_rows: int = TOP_ROWS,
) -> None:
    """Maintain a leaderboard of the highest-risk customers by latest score.

    Any customer can enter the leaderboard when others drop off, so the state holds every customer's
    latest score. Each micro-batch emits only the customers it updated.
    """

    def publish_batch(updates_df: DataFrame, batch_id: int) -> None:
        leaderboard_df = update_leaderboard(
            updates_df, f"{checkpoint_path}/ranking", top_rows
        )
        sinks.publish_view(leaderboard_df, output_path, batch_id)

    scored_df = stream_table(
        spark, input_path, SCORED_SCHEMA, input_format, pace.files_per_trigger
    )
    writer = (
        current_risk(scored_df)
        .writeStream.outputMode("update")
        .foreachBatch(publish_batch)
    )
    run_queries(spark, {"risk_ranking": writer}, checkpoint_path, pace)


def read_hourly_tiers(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published hourly counts, which are empty before the first micro-batch."""
    return sinks.read_live_view(spark, path) or aggregate_hourly_tiers(
        _empty_scored_df(spark)
    )


def read_risk_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published leaderboard, which is empty before the first micro-batch."""
    return sinks.read_live_view(spark, path) or risk_leaderboard(
        _empty_scored_df(spark)
    )


def _empty_scored_df(spark: SparkSession) -> DataFrame:
    return create_small_df(spark, [], SCORED_SCHEMA)
