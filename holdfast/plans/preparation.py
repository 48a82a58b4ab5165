"""Queries for each preprocessing step, from the labelled extract to feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import splitting
from holdfast.operators.cleaning import (
    clean_extract,
    fill_categoricals,
    label,
    with_class_weights,
)
from holdfast.operators.encoding import Encoding, fit_slots
from holdfast.operators.splitting import TrainingData, is_train, split_side
from holdfast.schema import SUBSCRIBER_SPEC
from holdfast.sources.tables import read_table


def _read_train_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training rows and impute only categoricals, which is all the slot layout needs."""
    return fill_categoricals(
        read_table(spark, data_dir, "subscribers").filter(is_train())
    )


def clean_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract with numeric total charges, missing values imputed and a 0/1 label."""
    return clean_extract(read_table(spark, data_dir, "subscribers"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-row class weights that balance churners and non-churners."""
    extract_df = read_table(spark, data_dir, "subscribers")
    return with_class_weights(extract_df.select("customer_id", label()))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to train or test using a seeded random 80/20 split."""
    extract_df = read_table(spark, data_dir, "subscribers")
    return extract_df.select(
        "customer_id", label(), split_side(splitting.is_random_train())
    )


def stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to train or test (80/20) by customer ID hash, reproducibly on any cluster."""
    return read_table(spark, data_dir, "subscribers").select(
        "customer_id",
        label(),
        splitting.split_bucket().alias("bucket_no"),
        split_side(is_train()),
    )


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes and class balance of the five cross-validation folds."""
    train_df = read_table(spark, data_dir, "subscribers").filter(is_train())
    return splitting.fold_sizes(train_df.select("customer_id", label()))


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feature vector slot to its category or numeric feature."""
    return fit_slots(_read_train_categories(spark, data_dir))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each category in the feed as its frequency rank in the training set."""
    feed_df = fill_categoricals(read_table(spark, data_dir, "subscriber_feed"))
    encoding = Encoding.fit(_read_train_categories(spark, data_dir))
    return encoding.index(
        feed_df.select("customer_id", "batch_id", *SUBSCRIBER_SPEC.categoricals)
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every extract row as a sparse vector, using the layout fitted on the training set."""
    training_data = TrainingData.from_extract(
        read_table(spark, data_dir, "subscribers")
    )
    vectors_df = Encoding.fit(training_data.train).with_sparse_arrays(
        training_data.rows
    )
    return vectors_df.select(
        "customer_id",
        "label",
        split_side(is_train()),
        "n_slots",
        "slot_nos",
        "slot_values",
    )
