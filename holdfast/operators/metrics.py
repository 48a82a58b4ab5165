"""Classification metrics for scored rows: ROC AUC, accuracy, precision, recall and F1.

All functions take rows with a 0/1 ``label`` and an unrounded ``churn_probability``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc_nulls_last,
    get,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from holdfast.functions.numbers import ratio_or_zero
from holdfast.functions.risk import (
    is_predicted_churn,
    predicted_label,
    rounded_probability,
)
from holdfast.operators.ordering import (
    RANGE_ID,
    partition_by_range,
    exclusive_running_sum,
)


def from_score_vectors(holdout_df: DataFrame) -> DataFrame:
    """Extract the churn-class scores from the ``HOLDOUT_SCHEMA`` arrays into scalar columns."""
    return holdout_df.select(
        "example_id",
        "model_name",
        col("churned").alias("label"),
        get("raw_prediction", 1).alias("raw_churn"),
        get("probability", 1).alias("churn_probability"),
    )


def _confusion_indicators() -> dict[str, Column]:
    """Return per-row indicators for the four counts that determine a confusion matrix."""
    churned = col("label") == 1
    predicted_churn = is_predicted_churn(col("churn_probability"))
    return {
        "n_rows": lit(1),
        "n_churned": churned.cast("int"),
        "n_flagged": predicted_churn.cast("int"),
        "n_caught": (churned & predicted_churn).cast("int"),
    }


def _sums(measures: Mapping[str, Column | str]) -> list[Column]:
    return [
        coalesce(F.sum(measure), lit(0)).alias(name)
        for name, measure in measures.items()
    ]


@dataclass(frozen=True)
class ClassCounts:
    """Actual, predicted and true-positive counts for one class."""

    actual: Column
    predicted: Column
    right: Column

    @classmethod
    def of_churners(cls) -> "ClassCounts":
        return cls(col("n_churned"), col("n_flagged"), col("n_caught"))

    @classmethod
    def of_stayers(cls) -> "ClassCounts":
        n_rows = col("n_rows")
        positive = cls.of_churners()
        actual = n_rows - positive.actual
        return cls(
            actual,
            n_rows - positive.predicted,
            actual - positive.predicted + positive.right,
        )

    @property
    def precision(self) -> Column:
        return ratio_or_zero(self.right, self.predicted)

    @property
    def recall(self) -> Column:
        return ratio_or_zero(self.right, self.actual)

    @property
    def f1(self) -> Column:
        return ratio_or_zero(self.right * 2, self.actual + self.predicted)


def _overall_metrics() -> dict[str, Column]:
    negative = ClassCounts.of_stayers()
    positive = ClassCounts.of_churners()

    def weight_by_support(neg_metric: Column, pos_metric: Column) -> Column:
        return try_divide(
            neg_metric * negative.actual + pos_metric * positive.actual, "n_rows"
        )

    # Support-weighted recall equals accuracy, because the weights cancel the denominators.
    accuracy = try_divide(negative.right + positive.right, "n_rows")
    return {
        "accuracy": accuracy,
        "weighted_precision": weight_by_support(negative.precision, positive.precision),
        "weighted_recall": accuracy,
        "weighted_f1": weight_by_support(negative.f1, positive.f1),
    }


METRICS = ("auc", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def evaluate(
    scored_df: DataFrame,
    keys: Sequence[str] = (),
    score: Column | str = "churn_probability",
) -> DataFrame:
    """Compute confusion counts, ``mean_probability`` and all ``METRICS`` per group in one pass.

    ``auc`` is the exact probability that a positive (churned) row has a higher ``score`` than a
    negative one, with ties counting half, and is null if either class is absent. Tied rows are
    aggregated before the shuffle. Concordant pairs are counted within each range partition of
    scores, and then across partition totals, so no task processes a whole group.
    """
    measures = _confusion_indicators() | {"_probability": col("churn_probability")}
    partial_sums = {name: name for name in measures}
    n_positives = col("n_churned").cast("double")
    n_negatives = col("n_rows") - col("n_churned")

    by_score_df = (
        scored_df.withColumn("_score", col(score) if isinstance(score, str) else score)
        .groupBy(*keys, "_score")
        .agg(*_sums(measures))
    )
    negatives_below_in_range = exclusive_running_sum(
        n_negatives, Window.partitionBy(RANGE_ID, *keys).orderBy("_score")
    )
    by_range_df = (
        partition_by_range(by_score_df, [*keys, "_score"])
        .withColumn("_wins", n_positives * (negatives_below_in_range + n_negatives / 2))
        .groupBy(RANGE_ID, *keys)
        .agg(*_sums(partial_sums | {"_wins": "_wins"}))
    )
    negatives_in_lower_ranges = exclusive_running_sum(
        n_negatives, Window.partitionBy(*keys).orderBy(RANGE_ID)
    )
    by_group_df = (
        by_range_df.withColumn(
            "_wins", col("_wins") + n_positives * negatives_in_lower_ranges
        )
        .groupBy(*keys)
        .agg(*_sums(partial_sums | {"_wins": "_wins"}))
    )
    derived_cols = {
        "mean_probability": try_divide("_probability", "n_rows"),
        "auc": try_divide("_wins", n_positives * n_negatives),
    }
    return by_group_df.withColumns(derived_cols | _overall_metrics()).drop(
        "_wins", "_probability"
    )


def evaluate_rounded_scores(
    scored_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Run ``evaluate``, ranking by the rounded probability written to the scored output."""
    return evaluate(scored_df, keys, rounded_probability("churn_probability"))


def evaluate_segments(scored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute metrics for each value of the given string columns, plus an overall 'all' segment."""
    segmented_df = scored_df.withColumns(
        {"all": lit("all"), "_rounded": rounded_probability("churn_probability")}
    ).unpivot(
        ["label", "churn_probability", "_rounded"],
        [*columns, "all"],
        "segment_column",
        "segment",
    )
    return evaluate(segmented_df, ["segment_column", "segment"], "_rounded")


def leaderboard(scored_df: DataFrame) -> DataFrame:
    """Rank models by the ROC AUC of ``raw_churn``, also reporting the AUC of the probability."""
    long_df = scored_df.withColumn("probability", col("churn_probability")).unpivot(
        ["model_name", "label", "churn_probability"],
        ["raw_churn", "probability"],
        "kind",
        "score",
    )
    is_raw = col("kind") == "raw_churn"
    by_model_df = (
        evaluate(long_df, ["model_name", "kind"], "score")
        .groupBy("model_name")
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.max(when(is_raw, col("auc"))).alias("auc"),
            F.max(when(~is_raw, col("auc"))).alias("auc_probability"),
            *[F.max(metric).alias(metric) for metric in METRICS if metric != "auc"],
        )
    )
    rank = row_number().over(Window.orderBy(desc_nulls_last("auc"), "model_name"))
    return by_model_df.select(
        "model_name", rank.alias("model_rank"), *by_model_df.columns[1:]
    )


def confusion_matrix(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows by true and predicted label, omitting empty cells."""
    prediction = predicted_label(col("churn_probability")).alias("prediction")
    return scored_df.groupBy(*keys, "label", prediction).agg(count("*").alias("n_rows"))


def class_report(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall and F1, which the weighted averages can mask."""
    class_structs = [
        struct(
            lit(label).alias("label"),
            counts.actual.alias("n_actual"),
            counts.predicted.alias("n_predicted"),
            counts.right.alias("n_right"),
            counts.precision.alias("class_precision"),
            counts.recall.alias("class_recall"),
            counts.f1.alias("class_f1"),
        )
        for label, counts in (
            (0.0, ClassCounts.of_stayers()),
            (1.0, ClassCounts.of_churners()),
        )
    ]
    counts_df = scored_df.groupBy(*keys).agg(*_sums(_confusion_indicators()))
    return counts_df.select(*keys, inline(array(*class_structs)))
