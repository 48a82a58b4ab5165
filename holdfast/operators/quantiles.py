"""Exact and approximate quantiles computed without sorting or shuffling the values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    percentile_approx,
    signum,
)

from holdfast.functions.numbers import bin_index

RANK_ERROR = 0.001

# Histogram sizes for the median search. Doubles span about 2,100 octaves (powers of two) per sign,
# so the first has at most about 67,000 buckets. Each refinement resolves 14 more of the 52 bits.
_BINS_PER_OCTAVE = 16
_BINS_PER_REFINEMENT = 2**14


@dataclass(frozen=True)
class Median:
    """The lower and upper middle values of a column, which are equal when the count is odd."""

    n_values: int
    n_missing: int
    lower: float | None = None
    upper: float | None = None

    @property
    def interpolated(self) -> float | None:
        return (
            self.lower if self.lower == self.upper else self.lower / 2 + self.upper / 2
        )


def exact_median(df: DataFrame, column: Column) -> Median:
    """Compute the exact median of a column of finite doubles and nulls.

    A log-scale histogram locates the bucket containing the middle rank, which is then refined until
    it holds one distinct value. Each pass is one map-side aggregation with a bounded result size.
    Monetary amounts take two passes, and no column takes more than five.
    """
    values_df = df.select(column.alias("value"))
    value = col("value")
    magnitude = floor(log2(F.abs(value)) * _BINS_PER_OCTAVE)
    buckets, n_missing = _histogram(values_df, signum(value), magnitude)
    n_values = sum(bucket.n_rows for bucket in buckets)
    if not n_values:
        return Median(0, n_missing)

    rank, next_value = (n_values + 1) // 2, None
    while True:
        position = 0
        while rank > buckets[position].n_rows:
            rank -= buckets[position].n_rows
            position += 1
        bucket = buckets[position]
        if position + 1 < len(buckets):
            next_value = buckets[position + 1].low
        if bucket.low == bucket.high:
            upper_in_bucket = n_values % 2 == 1 or rank < bucket.n_rows
            upper = bucket.low if upper_in_bucket else next_value
            return Median(n_values, n_missing, bucket.low, upper)
        low, high = lit(bucket.low), lit(bucket.high)
        buckets, _ = _histogram(
            values_df.filter(value.between(low, high)),
            bin_index(value, low, high, _BINS_PER_REFINEMENT),
        )


def _histogram(values_df: DataFrame, *bucket_cols: Column) -> tuple[list[Row], int]:
    """Return the non-empty buckets in ascending order, and the null count."""
    buckets = (
        values_df.groupBy(*bucket_cols)
        .agg(
            count("*").alias("n_rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .select("low", "high", "n_rows")
        .collect()
    )
    n_missing = sum(bucket.n_rows for bucket in buckets if bucket.low is None)
    return sorted(bucket for bucket in buckets if bucket.low is not None), n_missing


def approx_quantiles(
    column: Column | str, fractions: Sequence[float], rank_error: float = RANK_ERROR
) -> Column:
    """Build an aggregate returning an observed value within ``rank_error`` of each quantile's rank.

    The sketch targets half of ``rank_error`` to allow for the error added by merging sketches.
    """
    percentages = expr(f"array({', '.join(f'{fraction}D' for fraction in fractions)})")
    return percentile_approx(column, percentages, round(2 / rank_error))
