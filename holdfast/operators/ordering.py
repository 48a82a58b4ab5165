"""Skew-resistant row numbers, lags and running totals that don't need a whole group in one task.

Rows are range-partitioned on boundaries that Spark samples from the data, so a hot key spans
multiple partitions. Each partition is processed independently, and only a per-partition summary
is propagated to later partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from holdfast.sources.storage import count_partitions, materialize

RANGE_ID = "_range"


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and record each row's partition ID in ``RANGE_ID``.

    The boundaries differ between evaluations, so materialize the result before reading it twice.
    """
    return df.repartitionByRange(*order_by).withColumn(RANGE_ID, spark_partition_id())


def exclusive_running_sum(measure: Column | str, window: WindowSpec) -> Column:
    """Sum the preceding rows of an ordered window, returning 0 for the first row."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(measure).over(preceding_window), lit(0))


def add_row_numbers(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Add consecutive row numbers in the current row order, without shuffling the rows."""
    # These IDs are consecutive within a partition, so each partition needs just one offset.
    indexed_df = materialize(
        df.withColumns(
            {RANGE_ID: spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    offset = (
        exclusive_running_sum("n_rows", Window.orderBy(RANGE_ID))
        + start
        - col("first_id")
    )
    partition_offsets_df = (
        indexed_df.groupBy(RANGE_ID)
        .agg(count("*").alias("n_rows"), F.min(name).alias("first_id"))
        .select(RANGE_ID, offset.alias("_shift"))
    )
    return (
        indexed_df.join(broadcast(partition_offsets_df), RANGE_ID)
        .withColumn(name, col(name) + col("_shift"))
        .select(name, *df.columns)
    )


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Sort the rows and add consecutive row numbers; tied rows get distinct numbers."""
    # Salt the sort key with the source partition ID so large groups of ties can span partitions.
    salted_df = df.withColumn("_source", spark_partition_id())
    return add_row_numbers(
        salted_df.orderBy(*order_by, "_source").drop("_source"), name, start
    )


def rank_materialized_rows(
    materialized_df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int = 1,
) -> DataFrame:
    """Rank materialized rows like ``rank_rows``, using a plain window for a single partition."""
    if count_partitions(materialized_df) > 1:
        return rank_rows(materialized_df, order_by, name, start)
    rank = row_number().over(Window.orderBy(*order_by)).cast("long") + (start - 1)
    return materialized_df.select(rank.alias(name), *materialized_df.columns)


def with_lag(
    df: DataFrame, key: str, order_by: str, value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the previous row's ``value`` per key, or null for the first row.

    ``order_by`` must be unique within each key, and neither key nor value may be null.
    """
    partitioned_df = materialize(partition_by_range(df, [key, order_by]))
    last_row = F.max(struct(key, order_by, value))
    boundary_df = partitioned_df.groupBy(RANGE_ID).agg(
        lag(last_row).over(Window.orderBy(RANGE_ID)).alias("_before")
    )
    local_lag = lag(value).over(Window.partitionBy(RANGE_ID, key).orderBy(order_by))
    boundary_lag = when(col("_before")[key] == col(key), col("_before")[value])
    return (
        partitioned_df.withColumn(name, local_lag)
        .join(broadcast(boundary_df), RANGE_ID)
        .select(*df.columns, coalesce(name, boundary_lag).alias(name))
    )


def running_totals(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` per key.

    ``order_by`` must be unique within each key, and the key must not be null.
    """
    local_window = Window.partitionBy(RANGE_ID, key).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    key_window = Window.partitionBy(key)

    partitioned_df = materialize(partition_by_range(df, [key, *order_by]))
    local_cols, carry_cols, combined_cols = {}, {}, {}
    for name, measure in measures.items():
        running_col = f"running_{name}"
        total_col = f"total_{name}"
        offset_col = f"_before_{name}"
        overall_col = f"_overall_{name}"
        local_cols[running_col] = F.sum(measure).over(running_window)
        local_cols[total_col] = F.sum(measure).over(total_window)
        carry_cols[offset_col] = exclusive_running_sum(
            name, key_window.orderBy(RANGE_ID)
        )
        carry_cols[overall_col] = F.sum(name).over(key_window)
        combined_cols[running_col] = col(running_col) + coalesce(offset_col, lit(0))
        combined_cols[total_col] = coalesce(overall_col, total_col)

    # At most two rows per partition, since only its first and last keys can cross a boundary.
    carry_df = (
        partitioned_df.groupBy(RANGE_ID, key)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .withColumns(carry_cols | {"_n_ranges": count("*").over(key_window)})
        .filter(col("_n_ranges") > 1)
        .select(RANGE_ID, key, *carry_cols)
    )
    return (
        partitioned_df.withColumns(local_cols)
        .join(broadcast(carry_df), [RANGE_ID, key], "left")
        .withColumns(combined_cols)
        .select(*df.columns, *combined_cols)
    )
