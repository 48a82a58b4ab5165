"""Measure data drift between the scoring feed and the training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnan,
    isnull,
    lit,
    when,
    zeroifnull,
)

from holdfast.functions.numbers import bin_index, bin_range, finite_or_null
from holdfast.functions.times import utc_date
from holdfast.operators.cleaning import fill_categoricals, fill_features
from holdfast.operators.encoding import unpivot_categoricals
from holdfast.operators.lookup import FeatureLookup
from holdfast.operators.profiling import HISTOGRAM_BINS
from holdfast.schema import SUBSCRIBER_SPEC, FeatureSpec
from holdfast.sources.storage import materialize


def _export_date() -> Column:
    return utc_date("exported_at").alias("export_date")


def audit_imputation(
    feed_df: DataFrame, spec: FeatureSpec = SUBSCRIBER_SPEC
) -> DataFrame:
    """Count the missing values that scoring imputes with a default, per day and column."""
    columns = [spec.id_column, *spec.features]

    def count_missing(name: str) -> Column:
        is_missing = (
            isnull(name) | isnan(name) if name in spec.numerics else isnull(name)
        )
        return count_if(is_missing).alias(name)

    return (
        feed_df.groupBy(_export_date())
        .agg(count("*").alias("n_rows"), *map(count_missing, columns))
        .unpivot(["export_date", "n_rows"], columns, "column_name", "n_filled")
        .select("export_date", "column_name", "n_rows", "n_filled")
        .withColumn("filled_share", col("n_filled") / col("n_rows"))
    )


def unseen_categories(
    feed_df: DataFrame, train_df: DataFrame, spec: FeatureSpec = SUBSCRIBER_SPEC
) -> DataFrame:
    """Return categories unseen in training, with row and customer counts and first-seen time.

    Known values are filtered out before the aggregation, so only the unseen ones are shuffled.
    """
    seen_df = unpivot_categoricals(
        fill_categoricals(train_df, spec), spec=spec
    ).distinct()
    lookup = FeatureLookup(materialize(seen_df.withColumn("value", lit(True))))
    flag_cols = {name: f"_{name}_seen" for name in spec.categoricals}
    unseen_df = lookup.attach(fill_categoricals(feed_df, spec), flag_cols).withColumns(
        {
            name: when(isnull(flag_col), col(name))
            for name, flag_col in flag_cols.items()
        }
    )
    return (
        unpivot_categoricals(unseen_df, [spec.id_column, "exported_at"], spec)
        .filter(col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(spec.id_column).alias("n_customers"),
            F.min("exported_at").alias("first_seen_at"),
        )
    )


def daily_drift(
    feed_df: DataFrame,
    baseline_df: DataFrame,
    bins: int = HISTOGRAM_BINS,
    spec: FeatureSpec = SUBSCRIBER_SPEC,
) -> DataFrame:
    """Compute the feed's total variation distance from a cleaned baseline, per day and feature.

    Categoricals are compared by value, numerics in equal-width bins over the baseline's range. Both
    distributions sum to 1, so the distance is the sum of the feed's excess proportions. Buckets
    found only in the baseline therefore never need to be cross-joined with the dates.
    """
    range_aggs = [
        array(*bin_range(finite_or_null(col(name).cast("double"))))
        for name in spec.numerics
    ]
    n_baseline, *bounds = baseline_df.agg(count("*"), *range_aggs).first()
    binned_cols = {
        name: bin_index(col(name), lit(low), lit(high), bins).cast("string")
        for name, (low, high) in zip(spec.numerics, bounds)
    }

    def count_by_bucket(df: DataFrame, keys: list[str], count_col: str) -> DataFrame:
        long_df = df.withColumns(binned_cols).unpivot(
            keys, list(spec.features), "feature", "cell"
        )
        return long_df.groupBy(*keys, "feature", "cell").agg(
            count("*").alias(count_col)
        )

    dated_df = fill_features(feed_df, spec=spec).withColumn(
        "export_date", _export_date()
    )
    daily_counts_df = dated_df.groupBy("export_date").agg(count("*").alias("n_rows"))
    expected = zeroifnull("in_baseline") / max(n_baseline, 1) * col("n_rows")
    excess = greatest(col("in_feed") - expected, lit(0))
    return (
        count_by_bucket(dated_df, ["export_date"], "in_feed")
        .join(
            count_by_bucket(baseline_df, [], "in_baseline"), ["feature", "cell"], "left"
        )
        .join(broadcast(daily_counts_df), "export_date")
        .groupBy("export_date", "feature", "n_rows")
        .agg((F.sum(excess) / col("n_rows")).alias("distance"))
    )
