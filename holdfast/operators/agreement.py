"""Pairwise model comparison on the examples scored by both models."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from holdfast.functions.risk import predicted_label

# Maximum number of models to pivot into columns.
MAX_PIVOTED_MODELS = 12


def model_agreement(scored_df: DataFrame) -> DataFrame:
    """Compute agreement, wins on disagreements and mean probability difference per model pair.

    ``scored_df`` must have at most one row per ``example_id`` and ``model_name``. It is pivoted to
    one row per example and one column per model, so a single aggregation covers every pair. With
    too many models to pivot, this falls back to a self-join on ``example_id``.
    """
    probability = col("churn_probability")
    prediction = predicted_label(probability)
    predictions_df = scored_df.select(
        "example_id",
        "model_name",
        struct(
            probability.alias("probability"),
            prediction.alias("prediction"),
            (prediction == col("label")).alias("is_right"),
        ).alias("verdict"),
    )
    model_rows = scored_df.select("model_name").distinct().take(MAX_PIVOTED_MODELS + 1)
    if 2 <= len(model_rows) <= MAX_PIVOTED_MODELS:
        return _compare_by_pivot(
            predictions_df, sorted(row.model_name for row in model_rows)
        )
    return _compare_by_join(predictions_df)


def _agreement_aggregates(a: Column, b: Column) -> list[Column]:
    """Build aggregates comparing two prediction structs, ignoring rows where either is null."""
    abs_diff = F.abs(a["probability"] - b["probability"])
    return [
        count(abs_diff).alias("n_shared"),
        count_if(a["prediction"] == b["prediction"]).alias("n_agree"),
        count_if(a["is_right"] & ~b["is_right"]).alias("n_only_a_right"),
        count_if(b["is_right"] & ~a["is_right"]).alias("n_only_b_right"),
        avg(abs_diff).alias("mean_gap"),
    ]


def _compare_by_pivot(predictions_df: DataFrame, model_names: list[str]) -> DataFrame:
    def pivot_prediction(name: str) -> Column:
        prediction = when(col("model_name") == name, col("verdict"))
        fields = predictions_df.schema["verdict"].dataType.names
        return struct(*[F.max(prediction[field]).alias(field) for field in fields])

    model_cols = {name: f"model_{i}" for i, name in enumerate(model_names)}
    comparisons = [
        struct(
            lit(a).alias("model_a"),
            lit(b).alias("model_b"),
            *_agreement_aggregates(col(model_cols[a]), col(model_cols[b])),
        )
        for a, b in combinations(model_names, 2)
    ]
    return (
        predictions_df.groupBy("example_id")
        .agg(
            *[
                pivot_prediction(name).alias(column)
                for name, column in model_cols.items()
            ]
        )
        .agg(array(*comparisons).alias("comparisons"))
        .select(inline("comparisons"))
        .filter(col("n_shared") > 0)
    )


def _compare_by_join(predictions_df: DataFrame) -> DataFrame:
    return (
        predictions_df.toDF("example_id", "model_a", "a")
        .join(predictions_df.toDF("example_id", "model_b", "b"), "example_id")
        .filter(col("model_a") < col("model_b"))
        .groupBy("model_a", "model_b")
        .agg(*_agreement_aggregates(col("a"), col("b")))
    )
