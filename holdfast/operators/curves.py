"""Per-model evaluation curves: ROC, threshold sweep, calibration and lift.

All functions take rows of ``example_id, model_name, label, raw_churn, churn_probability``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    map_from_entries,
    rint,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from holdfast.operators.lookup import join_side_table
from holdfast.operators.metrics import ClassCounts, evaluate
from holdfast.operators.ordering import running_totals
from holdfast.operators.quantiles import approx_quantiles

# One less than a power of two, for the binary search. Edge values and intervals give 1,023 bins.
_AUC_EDGES = 511


def roc_curve(scored_df: DataFrame) -> DataFrame:
    """Compute a ROC and precision-recall point per model and distinct raw score, highest first."""
    points_df = scored_df.groupBy(
        "model_name", (col("raw_churn") + 0.0).alias("threshold")
    ).agg(
        count_if(col("label") == 1).alias("churners"),
        count_if(col("label") == 0).alias("stayers"),
    )
    sum_cols = {
        "points": lit(1),
        "churners": col("churners"),
        "stayers": col("stayers"),
    }
    true_positives = col("running_churners")
    false_positives = col("running_stayers")
    return running_totals(
        points_df, "model_name", [desc("threshold")], sum_cols
    ).select(
        "model_name",
        col("running_points").alias("point_no"),
        "threshold",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, "total_churners").alias("true_positive_rate"),
        try_divide(false_positives, "total_stayers").alias("false_positive_rate"),
        (true_positives / (true_positives + false_positives)).alias("churn_precision"),
    )


def binned_auc(scored_df: DataFrame) -> DataFrame:
    """Approximate each model's ROC AUC to within 0.0015, without shuffling the input rows.

    Bin edges are quantiles of the positive class's raw scores. Each edge value gets its own bin,
    so heavily tied scores are ranked exactly. Only pairs in the same interval between edges add
    error (0.5 each), and an interval holds under 0.3% of positives regardless of class imbalance.
    """
    score = col("raw_churn") + 0.0
    quantile_levels = [i / (_AUC_EDGES + 1) for i in range(1, _AUC_EDGES + 1)]
    edges_df = (
        scored_df.filter(col("label") == 1)
        .groupBy("model_name")
        .agg(approx_quantiles(score, quantile_levels, rank_error=0.0005).alias("edges"))
    )
    binned_df = join_side_table(scored_df, edges_df, "model_name").withColumn(
        "n_below", lit(0)
    )
    n_below = col("n_below")
    for bit in reversed(range(_AUC_EDGES.bit_length())):
        candidate = n_below + 2**bit
        binned_df = binned_df.withColumn(
            "n_below",
            when(get("edges", candidate - 1) < score, candidate).otherwise(n_below),
        )
    bin_no = n_below * 2 + get("edges", n_below).eqNullSafe(score).cast("int")
    return evaluate(binned_df, ["model_name"], bin_no).select(
        "model_name", "n_rows", "n_churned", col("auc").alias("auc_approx")
    )


def threshold_sweep(scored_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 at each whole-percent threshold and flag the best F1."""
    probability = col("churn_probability")
    # Multiplying by 100 adds floating-point error, so compare directly with the nearest threshold.
    nearest_pct = rint(probability * 100).cast("int")
    floor_pct = when(probability >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    counts = struct(
        count("*").alias("n_rows"), count_if(col("label") == 1).alias("n_churned")
    )
    thresholds_df = (
        scored_df.groupBy("model_name", floor_pct.alias("pct"))
        .agg(counts.alias("counts"))
        .groupBy("model_name")
        .agg(map_from_entries(collect_list(struct("pct", "counts"))).alias("by_pct"))
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
    )

    model_window = Window.partitionBy("model_name")
    cumulative_window = model_window.orderBy(desc("threshold_pct"))
    bin_counts = col("by_pct")[col("threshold_pct")]
    churn = ClassCounts.of_churners()
    f1_window = model_window.orderBy(desc("churn_f1"), "threshold_pct")
    return (
        thresholds_df.select(
            "model_name",
            "threshold_pct",
            zeroifnull(F.sum(bin_counts["n_rows"]).over(cumulative_window)).alias(
                "n_flagged"
            ),
            zeroifnull(F.sum(bin_counts["n_churned"]).over(cumulative_window)).alias(
                "n_caught"
            ),
            F.sum(bin_counts["n_churned"]).over(model_window).alias("n_churned"),
        )
        .withColumns(
            {
                "churn_precision": churn.precision,
                "churn_recall": churn.recall,
                "churn_f1": churn.f1,
            }
        )
        .withColumn("is_best", row_number().over(f1_window) == 1)
        .drop("n_churned")
    )


def calibration(scored_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute predicted and observed churn rates and the Brier score per probability bin."""
    probability = col("churn_probability")
    bin_no = least(floor(probability * n_bins), lit(n_bins - 1)).cast("int")
    error = probability - col("label")
    return scored_df.groupBy("model_name", bin_no.alias("bin_no")).agg(
        count("*").alias("n_rows"),
        avg(probability).alias("mean_probability"),
        avg("label").alias("churn_rate"),
        avg(error * error).alias("brier_score"),
    )


def lift_deciles(scored_df: DataFrame) -> DataFrame:
    """Compute lift and cumulative gain per model and decile of descending churn probability."""
    ranked_df = running_totals(
        scored_df.select("model_name", "example_id", "label", "churn_probability"),
        "model_name",
        [desc("churn_probability"), "example_id"],
        {"rows": lit(1)},
    )
    decile = expr("CAST((running_rows - 1) * 10 DIV total_rows AS INT) + 1")
    deciles_df = ranked_df.groupBy("model_name", decile.alias("decile")).agg(
        count("*").alias("n_rows"),
        count_if(col("label") == 1).alias("n_churned"),
        F.min("churn_probability").alias("min_probability"),
    )
    model_window = Window.partitionBy("model_name")
    total_churned = F.sum("n_churned").over(model_window)
    overall_rate = total_churned / F.sum("n_rows").over(model_window)
    cumulative_churned = F.sum("n_churned").over(model_window.orderBy("decile"))
    return deciles_df.withColumns(
        {
            "lift": try_divide(col("n_churned") / col("n_rows"), overall_rate),
            "captured_share": try_divide(cumulative_churned, total_churned),
        }
    )
