"""Reporting queries over the scored output stored in ``score_log``."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.reports import report_high_risk
from holdfast.jobs.scoring import compact_scored, merge_current_risk
from holdfast.operators import history, reports
from holdfast.sources.csv_files import write_csv
from holdfast.sources.replay import split_by_time
from holdfast.sources.storage import new_scratch_path
from holdfast.sources.tables import (
    read_scored,
    read_table,
    ensure_parallelism,
    table_path,
)


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def high_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed count, high-risk count and high-risk percentage.

    Missing scored output is treated as an empty table.
    """
    return reports.risk_summary(read_scored(spark, table_path(data_dir, "score_log")))


def high_risk_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 high-risk records by churn probability, formatted for display."""
    return reports.top_high_risk(_read_score_log(spark, data_dir))


def high_risk_top20_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a call list of the top 20 distinct customers per contract and internet service."""
    return reports.build_call_lists(_read_score_log(spark, data_dir))


def high_risk_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the high-risk report and return all high-risk records with their rank."""
    export_path = new_scratch_path(spark, "high-risk")
    return report_high_risk(spark, table_path(data_dir, "score_log"), export_path)


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and monthly charges at risk by contract, internet service and risk tier."""
    return reports.segment_breakdown(_read_score_log(spark, data_dir))


def daily_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling seven-day high-risk percentages."""
    return reports.daily_trend(_read_score_log(spark, data_dir))


def daily_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customers scored and flagged per day, and scored to date."""
    return reports.estimate_daily_customers(_read_score_log(spark, data_dir))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk tier transitions between each customer's consecutive scores."""
    return history.count_tier_transitions(_read_score_log(spark, data_dir))


def tier_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest historical risk tiers against actual churn outcomes."""
    extract_df = read_table(spark, data_dir, "subscribers")
    return history.backtest_tiers(_read_score_log(spark, data_dir), extract_df)


def current_risk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches, one late and one replayed, and return each customer's latest risk."""
    path = new_scratch_path(spark, "current-risk")
    oldest, middle, newest = split_by_time(
        _read_score_log(spark, data_dir), "processed_at", 3
    )
    for batch_df in middle, newest, oldest:
        merge_current_risk(batch_df, path)
    return merge_current_risk(middle, path)


def scored_folder_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the score log as CSV files, compact them into a table and return its daily summary."""
    base_path = new_scratch_path(spark, "compaction")
    write_csv(
        ensure_parallelism(_read_score_log(spark, data_dir)), f"{base_path}/scored"
    )
    return compact_scored(spark, f"{base_path}/scored", f"{base_path}/table")
