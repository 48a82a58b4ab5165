"""Score customer records in both batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    current_timestamp,
    get,
    isnan,
    isnull,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
)

from holdfast.functions.risk import (
    DEFAULT_TIERS,
    PROBABILITY_PLACES,
    TierThresholds,
    predicted_class_name,
    is_predicted_churn,
    is_high_risk,
    risk_tier,
    rounded_probability,
)
from holdfast.models.forest import Forest
from holdfast.models.store import Deployment, Model
from holdfast.operators.cleaning import clean_records
from holdfast.schema import SCORED_SCHEMA

TOP_REASONS = 3


def assign_risk(
    scored_df: DataFrame, tiers: TierThresholds = DEFAULT_TIERS
) -> DataFrame:
    """Round ``churn_probability`` and add ``churn_prediction`` and ``risk_tier``.

    The prediction uses the unrounded probability, while the tier uses the rounded one.
    """
    probability = col("churn_probability")
    return scored_df.withColumns(
        {
            "churn_prediction": predicted_class_name(probability),
            "churn_probability": rounded_probability(probability),
        }
    ).withColumn("risk_tier", risk_tier(probability, tiers))


def score_records(
    df: DataFrame,
    deployment: Deployment,
    *,
    tiers: TierThresholds = DEFAULT_TIERS,
    extra_columns: Sequence[str] = (),
    fill_with_medians: bool = False,
) -> DataFrame:
    """Impute, score and assign risk tiers, with one output row per record and no shuffle.

    ``extra_columns`` (input columns or ``model_name``) follow the ``SCORED_SCHEMA`` columns so that
    consumers reading by position are unaffected. Missing numeric values are filled with 0, or with
    the training medians if ``fill_with_medians`` is set.
    """
    model = deployment.model
    cleaned_df = clean_records(
        df, deployment.medians if fill_with_medians else None, model.spec
    )
    return (
        assign_risk(model.score(cleaned_df), tiers)
        .withColumns(
            {"model_name": lit(deployment.name), "processed_at": current_timestamp()}
        )
        .select(*SCORED_SCHEMA.names, *extra_columns)
    )


def select_deterministic_columns(scored_df: DataFrame) -> DataFrame:
    """Move extra columns to the front and drop ``processed_at``, which changes on every run."""
    extra_columns = [
        name for name in scored_df.columns if name not in SCORED_SCHEMA.names
    ]
    return scored_df.select(*extra_columns, *SCORED_SCHEMA.names).drop("processed_at")


def explain_high_risk(
    df: DataFrame,
    forest: Forest,
    *,
    tiers: TierThresholds = DEFAULT_TIERS,
    extra_columns: Sequence[str] = (),
    top_reasons: int = TOP_REASONS,
) -> DataFrame:
    """Return scored high-risk records with the features that increase their risk the most.

    ``reason_1`` is the top feature and ``effect_1`` is its contribution to the churn probability,
    rounded to the same precision, and so on. Both are null once no positive contributions remain.
    """
    scored_df = assign_risk(forest.score(clean_records(df, spec=forest.spec)), tiers)
    contributions = transform(
        map_entries("effects"),
        lambda entry: struct(
            (-F.round(entry["value"], PROBABILITY_PLACES)).alias("minus_effect"),
            entry["key"].alias("feature"),
        ),
    )
    reasons = F.filter(
        sort_array(contributions), lambda entry: entry["minus_effect"] < 0
    )
    columns = [
        *extra_columns,
        *(name for name in SCORED_SCHEMA.names if name in scored_df.columns),
    ]
    for rank in range(1, top_reasons + 1):
        reason = get("_reasons", rank - 1)
        columns.append(reason["feature"].alias(f"reason_{rank}"))
        columns.append((-reason["minus_effect"]).alias(f"effect_{rank}"))
    explained_df = forest.explain(scored_df.filter(is_high_risk()))
    return explained_df.withColumn("_reasons", reasons).select(columns)


def compare_imputation_strategies(
    df: DataFrame, model: Model, column: str, median: float
) -> DataFrame:
    """Compare risk tiers under zero and median imputation for records missing ``column``."""
    missing_df = df.filter(isnull(column) | isnan(column))
    zero_scored_df = model.score(clean_records(missing_df, spec=model.spec))
    baseline_df = zero_scored_df.select(
        *missing_df.columns, col("churn_probability").alias("_with_zero")
    )
    comparison_df = model.score(baseline_df.withColumn(column, lit(median)))
    zero_fill_prob = col("_with_zero")
    median_fill_prob = col("churn_probability")
    return (
        comparison_df.select(
            rounded_probability(zero_fill_prob).alias("with_zero"),
            rounded_probability(median_fill_prob).alias("with_median"),
            (
                is_predicted_churn(zero_fill_prob)
                != is_predicted_churn(median_fill_prob)
            ).alias("changed"),
        )
        .groupBy(
            risk_tier(col("with_zero")).alias("tier_with_zero"),
            risk_tier(col("with_median")).alias("tier_with_median"),
        )
        .agg(
            count("*").alias("n_rows"),
            count_if("changed").alias("n_prediction_changed"),
            avg("with_zero").alias("mean_with_zero"),
            avg("with_median").alias("mean_with_median"),
        )
    )
