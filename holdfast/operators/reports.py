"""Retention reports over scored output: summary metrics, call lists and trends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    row_number,
    unix_date,
    when,
    zeroifnull,
)

from holdfast.functions.numbers import finite_or_null, format_decimal, rounded_percent
from holdfast.functions.risk import PROBABILITY_PLACES, WILL_CHURN, is_high_risk
from holdfast.functions.times import utc_date, utc_hour
from holdfast.operators.history import filter_attributable_scores
from holdfast.operators.ordering import rank_rows
from holdfast.schema import SCORED_SCHEMA

TOP_ROWS = 20
SEGMENT = ("contract", "internet_service")


def risk_summary(scored_df: DataFrame) -> DataFrame:
    """Return one row with the processed count, high-risk count and high-risk percentage."""
    return scored_df.agg(
        count("*").alias("n_processed"), count_if(is_high_risk()).alias("n_high_risk")
    ).withColumn(
        "high_risk_pct", rounded_percent(col("n_high_risk"), col("n_processed"))
    )


def tier_totals(scored_df: DataFrame) -> DataFrame:
    """Compute control totals per risk tier, for reconciling two copies of the scored output."""
    exact_probability = col("churn_probability").cast(
        f"decimal(8, {PROBABILITY_PLACES})"
    )
    return scored_df.groupBy("risk_tier").agg(
        count("*").alias("n_rows"),
        count_if(col("churn_prediction") == WILL_CHURN).alias("n_will_churn"),
        F.sum(exact_probability).cast("double").alias("probability_sum"),
    )


def _risk_sort_order(columns: Sequence[str]) -> list[Column]:
    """Return a deterministic sort order: probability descending, then all other columns."""
    tiebreakers = [
        asc_nulls_last(name) for name in columns if name != "churn_probability"
    ]
    return [desc_nulls_last("churn_probability"), *tiebreakers]


def _top_k_by_risk(df: DataFrame, k: int) -> DataFrame:
    """Return the top k rows with ``risk_rank``. Each task keeps k rows, avoiding a global sort."""
    sort_order = _risk_sort_order(df.columns)
    rank = row_number().over(Window.orderBy(*sort_order))
    return df.orderBy(*sort_order).limit(k).select(rank.alias("risk_rank"), "*")


def rank_high_risk(scored_df: DataFrame) -> DataFrame:
    """Sort and rank all high-risk records by descending churn probability."""
    high_risk_df = scored_df.filter(is_high_risk()).select(*SCORED_SCHEMA.names)
    return rank_rows(high_risk_df, _risk_sort_order(high_risk_df.columns), "risk_rank")


def top_high_risk(scored_df: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return the top k high-risk records, with probability and charges formatted for display."""
    display_columns = [name for name in SCORED_SCHEMA.names if name != "processed_at"]
    return _top_k_by_risk(
        scored_df.filter(is_high_risk()).select(*display_columns), k
    ).withColumns(
        {
            "probability_text": format_decimal(
                col("churn_probability"), PROBABILITY_PLACES
            ),
            "charges_text": format_decimal(col("monthly_charges"), 2, prefix="$"),
        }
    )


def risk_leaderboard(current_risk_df: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return the top k high-risk customers from a table of each customer's latest score."""
    at_risk_df = current_risk_df.filter(is_high_risk())
    return _top_k_by_risk(
        at_risk_df.select("customer_id", "churn_probability", "processed_at"), k
    )


def build_call_lists(
    scored_df: DataFrame, k: int = TOP_ROWS, segment: Sequence[str] = SEGMENT
) -> DataFrame:
    """Return the top k distinct high-risk customers per segment by churn probability.

    Spark also applies the rank limit before the shuffle, so each task shuffles only k rows even
    for a large segment.
    """
    window = Window.partitionBy(*segment).orderBy(
        desc("churn_probability"), "customer_id"
    )
    return (
        filter_attributable_scores(scored_df)
        .filter(is_high_risk())
        .groupBy(*segment, "customer_id")
        .agg(
            F.max("churn_probability").alias("churn_probability"),
            F.max("processed_at").alias("last_flagged_at"),
        )
        .withColumn("risk_rank", row_number().over(window))
        .filter(col("risk_rank") <= k)
        .select(
            *segment, "risk_rank", "customer_id", "churn_probability", "last_flagged_at"
        )
    )


def segment_breakdown(
    scored_df: DataFrame, segment: Sequence[str] = SEGMENT
) -> DataFrame:
    """Aggregate record counts and monthly charges at risk by segment and risk tier."""
    charges = zeroifnull(finite_or_null(col("monthly_charges")))
    n_rows = count("*")
    return (
        scored_df.filter(
            col("risk_tier").isNotNull() & col("churn_probability").isNotNull()
        )
        .groupBy(*segment, "risk_tier")
        .agg(
            n_rows.alias("n_rows"),
            (n_rows / F.sum(n_rows).over(Window.partitionBy(*segment))).alias(
                "tier_share"
            ),
            avg("churn_probability").alias("mean_probability"),
            F.sum(charges).alias("charges_sum"),
            F.sum(charges * col("churn_probability")).alias("charges_at_risk"),
        )
    )


def with_score_date(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("score_date", utc_date("processed_at"))


def daily_score_summary(scored_df: DataFrame) -> DataFrame:
    """Summarize record counts and processing time range by the input's ``score_date`` column."""
    return scored_df.groupBy("score_date").agg(
        count("*").alias("n_rows"),
        count_if(is_high_risk()).alias("n_high_risk"),
        F.min("processed_at").alias("first_at"),
        F.max("processed_at").alias("last_at"),
    )


def daily_trend(scored_df: DataFrame) -> DataFrame:
    """Compute the high-risk percentage per day and over a trailing window of 7 calendar days."""
    daily_df = (
        with_score_date(scored_df.filter(col("processed_at").isNotNull()))
        .groupBy("score_date")
        .agg(
            count("*").alias("n_processed"),
            count_if(is_high_risk()).alias("n_high_risk"),
            avg("churn_probability").alias("mean_probability"),
        )
    )
    window_7d = Window.orderBy(unix_date("score_date")).rangeBetween(-6, 0)
    n_processed = col("n_processed")
    n_high_risk = col("n_high_risk")
    rolling_pct = (
        F.sum(n_high_risk).over(window_7d) * 100 / F.sum(n_processed).over(window_7d)
    )
    return daily_df.select(
        "score_date",
        n_processed,
        n_high_risk,
        (n_high_risk * 100 / n_processed).alias("high_risk_pct"),
        rolling_pct.alias("high_risk_pct_7d"),
        "mean_probability",
    )


def estimate_daily_customers(scored_df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate the distinct customers scored and flagged per day, and scored to date.

    The cumulative count merges the daily HyperLogLog sketches instead of rescanning the rows.
    With ``lg_config_k=14`` a sketch takes at most 16 kB and has a standard error of 0.8%.
    """
    customer_id = col("customer_id")
    daily_df = (
        with_score_date(filter_attributable_scores(scored_df))
        .groupBy("score_date")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(customer_id, lg_config_k).alias("scored"),
            hll_sketch_agg(when(is_high_risk(), customer_id), lg_config_k).alias(
                "flagged"
            ),
        )
    )
    cumulative_sketch = hll_union_agg("scored").over(Window.orderBy("score_date"))
    return daily_df.select(
        "score_date",
        "n_rows",
        hll_sketch_estimate("scored").alias("customers_approx"),
        hll_sketch_estimate("flagged").alias("high_risk_customers_approx"),
        hll_sketch_estimate(cumulative_sketch).alias("customers_to_date_approx"),
    )


def aggregate_hourly_tiers(scored_df: DataFrame) -> DataFrame:
    """Aggregate counts and probabilities by UTC hour and risk tier, in batch or streaming."""
    return (
        scored_df.filter(col("processed_at").isNotNull() & col("risk_tier").isNotNull())
        .groupBy(utc_hour("processed_at").alias("hour_start"), "risk_tier")
        .agg(
            count("*").alias("n_rows"),
            avg("churn_probability").alias("mean_probability"),
            F.max("churn_probability").alias("max_probability"),
        )
    )
