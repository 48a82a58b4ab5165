"""Queries that evaluate and compare models on their holdout scores."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.risk import DEFAULT_TIERS, TierThresholds
from holdfast.models.scoring import assign_risk
from holdfast.operators import curves, metrics
from holdfast.operators.agreement import model_agreement
from holdfast.sources.tables import read_table


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.from_score_vectors(read_table(spark, data_dir, "holdout_scores"))


def holdout_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by exact ROC AUC, and report accuracy and class-weighted metrics."""
    return metrics.leaderboard(_read_holdout_scores(spark, data_dir))


def holdout_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC from about 1,000 score bins, for datasets too large to rank."""
    return curves.binned_auc(_read_holdout_scores(spark, data_dir))


def holdout_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return curves.roc_curve(_read_holdout_scores(spark, data_dir))


def holdout_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by true and predicted class for each model."""
    matrix_df = metrics.confusion_matrix(
        _read_holdout_scores(spark, data_dir), ["model_name"]
    )
    return matrix_df.withColumnRenamed("label", "churned")


def holdout_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 for churners and non-churners."""
    return metrics.class_report(_read_holdout_scores(spark, data_dir), ["model_name"])


def holdout_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics at 1% threshold steps, for choosing tier thresholds."""
    return curves.threshold_sweep(_read_holdout_scores(spark, data_dir))


def holdout_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn, since risk tiers assume calibrated probabilities."""
    return curves.calibration(_read_holdout_scores(spark, data_dir))


def holdout_lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's lift and cumulative gains by score decile."""
    return curves.lift_deciles(_read_holdout_scores(spark, data_dir))


def holdout_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of models agrees, and which is correct when they disagree."""
    return model_agreement(_read_holdout_scores(spark, data_dir))


def risk_tier_assignment(
    spark: SparkSession, data_dir: str, tiers: TierThresholds = DEFAULT_TIERS
) -> DataFrame:
    """Map each holdout score to a rounded probability, a predicted class name and a risk tier."""
    return assign_risk(_read_holdout_scores(spark, data_dir), tiers).drop(
        "label", "raw_churn"
    )
