"""Queries that profile the labelled extract and monitor the feed for data drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from holdfast.jobs.reports import explore_extract
from holdfast.operators import drift, profiling
from holdfast.operators.cleaning import clean_extract, parse_finite_number
from holdfast.operators.quantiles import approx_quantiles, exact_median
from holdfast.operators.splitting import is_train
from holdfast.sources.storage import new_scratch_path
from holdfast.sources.tables import read_table, create_small_df, table_path


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extract's shape and schema, with null, blank and distinct counts per column."""
    return profiling.profile_columns(read_table(spark, data_dir, "subscribers"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and percentage of each raw churn label value."""
    return profiling.class_shares(read_table(spark, data_dir, "subscribers"))


def total_charges_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median used to impute total charges, and count the missing values."""
    extract_df = read_table(spark, data_dir, "subscribers")
    median = exact_median(extract_df, parse_finite_number("total_charges"))
    return create_small_df(
        spark,
        [(median.n_values, median.n_missing, median.lower, median.interpolated)],
        "n_usable long, n_missing long, median_lower double, median_interpolated double",
    )


def total_charges_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of total charges in a single pass, to a relative rank error of 0.001."""
    extract_df = read_table(spark, data_dir, "subscribers")
    return extract_df.select(parse_finite_number("total_charges").alias("total")).agg(
        count("total").alias("n_usable"),
        approx_quantiles("total", [0.5])[0].alias("median_approx"),
    )


def numeric_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of tenure and charges for each churn class."""
    return profiling.class_quantiles(read_table(spark, data_dir, "subscribers"))


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical value's churn rate and its lift over the overall rate."""
    return profiling.category_churn_rates(read_table(spark, data_dir, "subscribers"))


def retention_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a retention curve per contract type, to show at what tenure customers churn."""
    return profiling.retention_curves(read_table(spark, data_dir, "subscribers"))


def exploration_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration report and return its histograms of tenure and charges by class."""
    output_path = new_scratch_path(spark, "exploration")
    return explore_extract(spark, table_path(data_dir, "subscribers"), output_path)


def feed_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed values that scoring imputes with defaults, per day and column."""
    return drift.audit_imputation(read_table(spark, data_dir, "subscriber_feed"))


def feed_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed categories that are absent from the training set and thus ignored by models."""
    train_df = read_table(spark, data_dir, "subscribers").filter(is_train())
    return drift.unseen_categories(
        read_table(spark, data_dir, "subscriber_feed"), train_df
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's daily drift from the extract per feature, to decide when to retrain."""
    baseline_df = clean_extract(read_table(spark, data_dir, "subscribers"))
    return drift.daily_drift(
        read_table(spark, data_dir, "subscriber_feed"), baseline_df
    )
