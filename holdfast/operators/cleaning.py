"""Missing value imputation, label encoding and class weighting."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trim, try_divide, when

from holdfast.functions.numbers import parse_decimal
from holdfast.operators.quantiles import exact_median
from holdfast.schema import SUBSCRIBER_SPEC, FeatureSpec


def label(spec: FeatureSpec = SUBSCRIBER_SPEC) -> Column:
    """Build ``label``: 1 for an exact match of the positive label, else 0 (including nulls)."""
    return (
        col(spec.label_column)
        .eqNullSafe(spec.positive_label)
        .cast("double")
        .alias("label")
    )


def parse_finite_number(name: str) -> Column:
    """Trim and parse a string column, returning null unless the value is a finite number."""
    return parse_decimal(trim(name))


def fit_medians(
    extract_df: DataFrame, spec: FeatureSpec = SUBSCRIBER_SPEC
) -> dict[str, float]:
    """Compute the lower median of each median-imputed column, or 0 if it has no valid values."""
    return {
        name: exact_median(extract_df, parse_finite_number(name)).lower or 0.0
        for name in spec.median_filled
    }


def _fill(df: DataFrame, defaults: Mapping[str, str | float]) -> DataFrame:
    """Fill missing values, skipping absent columns. Models validate their own required columns."""
    fill_values = {
        name: value for name, value in defaults.items() if name in df.columns
    }
    return df.fillna(fill_values) if fill_values else df


def fill_categoricals(df: DataFrame, spec: FeatureSpec = SUBSCRIBER_SPEC) -> DataFrame:
    """Fill null categoricals. Empty strings, whitespace and casing are left unchanged."""
    return _fill(df, dict.fromkeys(spec.categoricals, spec.missing_text))


def fill_features(
    df: DataFrame,
    medians: Mapping[str, float] | None = None,
    spec: FeatureSpec = SUBSCRIBER_SPEC,
) -> DataFrame:
    """Fill null categoricals, and impute null or NaN numerics with the median if given, else 0."""
    numeric_defaults = dict.fromkeys(spec.numerics, 0) | dict(medians or {})
    return _fill(fill_categoricals(df, spec), numeric_defaults)


def clean_records(
    df: DataFrame,
    medians: Mapping[str, float] | None = None,
    spec: FeatureSpec = SUBSCRIBER_SPEC,
) -> DataFrame:
    """Fill missing features and ids in a batch or stream of unlabelled records before scoring."""
    return fill_features(df, medians, spec).fillna(spec.missing_text, [spec.id_column])


def clean_extract(
    extract_df: DataFrame,
    medians: Mapping[str, float] | None = None,
    spec: FeatureSpec = SUBSCRIBER_SPEC,
) -> DataFrame:
    """Convert the labelled extract to training data, with one output row per input row.

    Numeric strings are parsed and imputed with medians (computed from the extract by default),
    and ``label`` replaces the raw label column. The id is preserved for tracing and splitting.
    """
    if medians is None:
        medians = fit_medians(extract_df, spec)
    parsed_df = extract_df.withColumns(
        {name: parse_finite_number(name) for name in spec.median_filled}
    )
    non_label_cols = [name for name in extract_df.columns if name != spec.label_column]
    return fill_features(parsed_df, medians, spec).select(*non_label_cols, label(spec))


def class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first())


def with_class_weights(
    df: DataFrame, sizes: tuple[int, int] | None = None
) -> DataFrame:
    """Add ``class_rows`` and a balanced ``class_weight`` giving each class half the total weight.

    Pass precomputed ``class_sizes`` as ``sizes`` to skip the counting pass.
    """
    n_retained, n_churned = sizes or class_sizes(df)
    class_rows = when(col("label") == 1, n_churned).otherwise(n_retained).cast("long")
    weight = try_divide(lit(n_retained + n_churned), class_rows * 2)
    return df.withColumns({"class_rows": class_rows, "class_weight": weight})
