"""Monitor data drift and deployed model quality to decide when to retrain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from holdfast import console
from holdfast.models.store import load_model
from holdfast.operators.cleaning import clean_extract, fit_medians
from holdfast.operators.drift import daily_drift, audit_imputation, unseen_categories
from holdfast.operators.metrics import evaluate_segments
from holdfast.operators.reports import SEGMENT
from holdfast.operators.splitting import TrainingData
from holdfast.schema import FEED_SCHEMA
from holdfast.sources.tables import (
    read_extract,
    read_input,
    overwrite_table,
    ensure_parallelism,
)


def check_feed(
    spark: SparkSession, extract_path: str, input_path: str, output_path: str
) -> DataFrame:
    """Measure the feed's daily drift against the training extract.

    Writes the ``drift``, ``filled_values`` and ``unseen_categories`` tables and returns ``drift``.
    """
    data = TrainingData.from_extract(read_extract(spark, extract_path))
    feed = read_input(spark, input_path, FEED_SCHEMA)
    overwrite_table(audit_imputation(feed), f"{output_path}/filled_values")
    unseen = overwrite_table(
        unseen_categories(feed, data.train), f"{output_path}/unseen_categories"
    )
    drift = overwrite_table(daily_drift(feed, data.rows), f"{output_path}/drift")
    console.show("Most frequent unseen categories", unseen.orderBy(desc("n_rows")))
    console.show("Largest distances from the extract", drift.orderBy(desc("distance")))
    return drift


def evaluate_model(spark: SparkSession, model_path: str, input_path: str) -> DataFrame:
    """Evaluate a deployed model on a labelled extract, overall and by segment."""
    model = load_model(spark, model_path).model
    extract = read_extract(spark, input_path)
    cleaned_df = clean_extract(ensure_parallelism(extract), fit_medians(extract))
    return evaluate_segments(model.score(cleaned_df), SEGMENT)


def report_model_quality(
    spark: SparkSession, model_path: str, input_path: str, output_path: str
) -> DataFrame:
    """Write a deployed model's metrics on a labelled extract, overall and by segment."""
    metrics = overwrite_table(
        evaluate_model(spark, model_path, input_path), output_path
    )
    console.show("Quality in the largest segments", metrics.orderBy(desc("n_rows")))
    return metrics
