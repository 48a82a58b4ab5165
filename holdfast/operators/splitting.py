"""Train/test splits and cross-validation folds, assigned by projection without a shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    conv,
    count,
    count_if,
    lit,
    md5,
    rand,
    substring,
    when,
)

from holdfast.operators.cleaning import clean_extract, fit_medians
from holdfast.schema import SUBSCRIBER_SPEC, FeatureSpec
from holdfast.sources.storage import materialize

TRAIN_PERCENT = 80
FOLDS = 5
SEED = 42


def _id_hash(word_index: int, spec: FeatureSpec) -> Column:
    """Return a 32-bit word of the ID's MD5 digest, which is stable across engines and clusters."""
    digest = md5(coalesce(col(spec.id_column).cast("string"), lit("")))
    return conv(substring(digest, 8 * word_index + 1, 8), 16, 10).cast("long")


def split_bucket(spec: FeatureSpec = SUBSCRIBER_SPEC) -> Column:
    """Return the customer's hash bucket (0-99), independent of row order and other rows."""
    return (_id_hash(0, spec) % 100).cast("int")


def is_train(
    spec: FeatureSpec = SUBSCRIBER_SPEC, train_percent: int = TRAIN_PERCENT
) -> Column:
    """Return a deterministic training-set predicate that keeps a customer's rows in one split."""
    return split_bucket(spec) < train_percent


def is_random_train(train_percent: int = TRAIN_PERCENT, seed: int = SEED) -> Column:
    """Return a training-set predicate that samples each row at random.

    Reproducible only when partitioning and row order are stable, as in a file scan.
    """
    return rand(seed) < train_percent / 100


def split_side(in_train: Column) -> Column:
    return when(in_train, "train").otherwise("test").alias("split_side")


def fold_number(n_folds: int = FOLDS, spec: FeatureSpec = SUBSCRIBER_SPEC) -> Column:
    """Return the customer's cross-validation fold, independent of the train/test assignment."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {n_folds}")
    return (_id_hash(1, spec) % n_folds).cast("int")


def fold_sizes(
    train_df: DataFrame, n_folds: int = FOLDS, spec: FeatureSpec = SUBSCRIBER_SPEC
) -> DataFrame:
    """Count rows and churners in each fold's fit and validation sets, including empty folds."""
    counts_df = train_df.groupBy(fold_number(n_folds, spec).alias("fold_no")).agg(
        count("*").alias("n_rows"), count_if(col("label") == 1).alias("n_churned")
    )
    folds_df = train_df.sparkSession.range(n_folds).select(
        col("id").cast("int").alias("fold_no")
    )
    global_window = Window.partitionBy()
    return (
        folds_df.join(broadcast(counts_df), "fold_no", "left")
        .fillna(0)
        .select(
            "fold_no",
            (F.sum("n_rows").over(global_window) - col("n_rows")).alias("n_fit"),
            (F.sum("n_churned").over(global_window) - col("n_churned")).alias(
                "n_fit_churned"
            ),
            col("n_rows").alias("n_validation"),
            col("n_churned").alias("n_validation_churned"),
        )
    )


@dataclass(frozen=True)
class TrainingData:
    """A cleaned extract with its train and test sets and the medians used for imputation."""

    rows: DataFrame
    train: DataFrame
    test: DataFrame
    medians: dict[str, float]

    @classmethod
    def from_extract(
        cls,
        extract_df: DataFrame,
        spec: FeatureSpec = SUBSCRIBER_SPEC,
        random_split: bool = False,
        persist: bool = False,
    ) -> "TrainingData":
        """Clean an extract and split it by customer, or by row if ``random_split`` is set.

        ``persist`` materializes the result to avoid recomputing it in multi-pass jobs. A random
        split is always materialized, so each row stays in the same split on every pass.
        """
        medians = fit_medians(extract_df, spec)
        in_train = is_random_train() if random_split else is_train(spec)
        flagged_df = clean_extract(extract_df, medians, spec).withColumn(
            "_in_train", in_train
        )
        if persist or random_split:
            flagged_df = materialize(flagged_df)
        dfs = (
            flagged_df,
            flagged_df.filter("_in_train"),
            flagged_df.filter("NOT _in_train"),
        )
        return cls(*(df.drop("_in_train") for df in dfs), medians)
