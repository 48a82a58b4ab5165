"""Customer scoring history: current risk, tier transitions and backtests against outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    timestamp_micros,
    unix_micros,
)

from holdfast.operators.cleaning import label
from holdfast.operators.ordering import with_lag
from holdfast.schema import SUBSCRIBER_SPEC


def is_known_customer() -> Column:
    """Check that ``customer_id`` is neither null nor the placeholder imputed during scoring."""
    return col("customer_id") != SUBSCRIBER_SPEC.missing_text


def filter_attributable_scores(scored_df: DataFrame) -> DataFrame:
    """Return the scored rows that are complete and belong to a known customer."""
    return scored_df.filter(
        is_known_customer()
        & col("processed_at").isNotNull()
        & col("churn_probability").isNotNull()
        & col("risk_tier").isNotNull()
    )


def _latest_score_agg() -> Column:
    """Aggregate to the latest score, breaking ties by highest probability, then by tier name."""
    return F.min(
        struct(
            (-unix_micros("processed_at")).alias("minus_micros"),
            (-col("churn_probability")).alias("minus_probability"),
            "risk_tier",
        )
    )


def current_risk(scored_df: DataFrame) -> DataFrame:
    """Return each customer's latest score, first scoring time and peak probability.

    Supports both batch and streaming DataFrames.
    """
    history_cols = {
        "first_scored_at": col("processed_at"),
        "peak_probability": col("churn_probability"),
    }
    return merge_risk_records(
        filter_attributable_scores(scored_df).withColumns(history_cols)
    )


def merge_risk_records(risk_df: DataFrame) -> DataFrame:
    """Merge ``current_risk`` records into one row per customer.

    Only min and max are used, so row order and duplicates don't affect the result, and map-side
    aggregation reduces hot keys before the shuffle.
    """
    latest = _latest_score_agg()
    return risk_df.groupBy("customer_id").agg(
        timestamp_micros(-latest["minus_micros"]).alias("processed_at"),
        (-latest["minus_probability"]).alias("churn_probability"),
        latest["risk_tier"].alias("risk_tier"),
        F.min("first_scored_at").alias("first_scored_at"),
        F.max("peak_probability").alias("peak_probability"),
    )


def count_tier_transitions(scored_df: DataFrame) -> DataFrame:
    """Count transitions and distinct customers for each pair of tiers in consecutive scores.

    Scores are deduplicated by customer and timestamp. Long histories are split across tasks.
    """
    observations_df = (
        filter_attributable_scores(scored_df)
        .groupBy("customer_id", "processed_at")
        .agg(_latest_score_agg()["risk_tier"].alias("to_tier"))
    )
    return (
        with_lag(observations_df, "customer_id", "processed_at", "to_tier", "from_tier")
        .filter(col("from_tier").isNotNull())
        .groupBy("from_tier", "to_tier")
        .agg(
            count("*").alias("n_moves"),
            count_distinct("customer_id").alias("n_customers"),
        )
    )


def backtest_tiers(scored_df: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Compute observed churn per latest risk tier, using labels from a later extract.

    Both sides are aggregated to one row per customer before the join.
    """
    outcomes_df = (
        extract_df.select("customer_id", label())
        .groupBy("customer_id")
        .agg(F.max("label").alias("label"))
    )
    return (
        current_risk(scored_df)
        .join(outcomes_df, "customer_id", "left")
        .groupBy("risk_tier")
        .agg(
            count("*").alias("n_customers"),
            avg("churn_probability").alias("mean_probability"),
            count("label").alias("n_matched"),
            count_if(col("label") == 1).alias("n_churned"),
            avg("label").alias("churn_rate"),
        )
    )
