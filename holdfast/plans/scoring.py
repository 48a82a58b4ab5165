"""Scoring and evaluation queries for the random forest stored in ``model_nodes``."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.monitoring import evaluate_model
from holdfast.jobs.scoring import calibrate_and_score, score_table
from holdfast.jobs.training import export_model
from holdfast.models.forest import ForestLimits, Forest
from holdfast.models.mllib_export import score_with_pipeline
from holdfast.models.permutation import permutation_importance
from holdfast.models.scoring import (
    compare_imputation_strategies,
    explain_high_risk,
    select_deterministic_columns,
)
from holdfast.operators.cleaning import clean_extract, clean_records, fit_medians
from holdfast.operators.metrics import evaluate_rounded_scores
from holdfast.schema import DELIVERY_COLUMNS
from holdfast.sources.storage import new_scratch_path
from holdfast.sources.tables import read_table, ensure_parallelism, table_path

SIZE_CURVE_GRID = tuple(
    ForestLimits(*size) for size in product((10, 25, 50, 100), range(1, 11))
)


def _load_forest(spark: SparkSession, data_dir: str) -> Forest:
    return Forest(read_table(spark, data_dir, "model_nodes"))


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole feed in one batch and return the output without ``processed_at``."""
    scored_df = score_table(
        spark,
        table_path(data_dir, "model_nodes"),
        table_path(data_dir, "subscriber_feed"),
        new_scratch_path(spark, "scored"),
    )
    return select_deterministic_columns(scored_df)


def high_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high-risk feed record with its top three contributing features."""
    feed_df = ensure_parallelism(read_table(spark, data_dir, "subscriber_feed"))
    return explain_high_risk(
        feed_df, _load_forest(spark, data_dir), extra_columns=DELIVERY_COLUMNS
    )


def stored_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by their importance in the stored forest."""
    return _load_forest(spark, data_dir).importance()


def stored_forest_permutation_importance(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Rank all features by the drop in the stored forest's ROC AUC when each is permuted."""
    cleaned_df = clean_extract(read_table(spark, data_dir, "subscribers"))
    return permutation_importance(cleaned_df, _load_forest(spark, data_dir))


def portable_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored forest as a standard Spark ML pipeline and score the feed with it."""
    export_path = new_scratch_path(spark, "pipeline")
    export_model(spark, table_path(data_dir, "model_nodes"), export_path)
    cleaned_df = clean_records(
        ensure_parallelism(read_table(spark, data_dir, "subscriber_feed"))
    )
    score_columns = "raw_retain", "raw_churn", "churn_probability", "prediction"
    return score_with_pipeline(cleaned_df, export_path).select(
        "batch_id", "customer_id", *score_columns
    )


def probability_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the feed's churn probabilities to the churn rates observed in the extract."""
    scratch_dir = new_scratch_path(spark, "calibration")
    input_paths = [
        table_path(data_dir, name)
        for name in ("model_nodes", "subscribers", "subscriber_feed")
    ]
    scored_df = calibrate_and_score(
        spark, *input_paths, f"{scratch_dir}/map", f"{scratch_dir}/scored"
    )
    return scored_df.select(
        "batch_id", "customer_id", "churn_probability", "calibrated_probability"
    )


def stored_forest_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored forest on the extract: overall, by contract and by internet service."""
    metrics_df = evaluate_model(
        spark, table_path(data_dir, "model_nodes"), table_path(data_dir, "subscribers")
    )
    count_columns = ["n_rows", "n_churned", "n_flagged", "n_caught"]
    return metrics_df.select(
        "segment_column", "segment", *count_columns, "accuracy", "auc"
    )


def stored_forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored forest across tree counts and depths to help pick a cheaper model."""
    extract_df = read_table(spark, data_dir, "subscribers")
    cleaned_df = clean_extract(ensure_parallelism(extract_df), fit_medians(extract_df))
    scored_df = _load_forest(spark, data_dir).score_by_cut(cleaned_df, SIZE_CURVE_GRID)
    return evaluate_rounded_scores(scored_df, ForestLimits._fields).select(
        *ForestLimits._fields, "n_rows", "mean_probability", "auc"
    )


def fill_rule_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure risk tier changes caused by scoring imputing total charges with 0, not the median."""
    median = fit_medians(read_table(spark, data_dir, "subscribers"))["total_charges"]
    feed_df = read_table(spark, data_dir, "subscriber_feed")
    return compare_imputation_strategies(
        feed_df, _load_forest(spark, data_dir), "total_charges", median
    )
