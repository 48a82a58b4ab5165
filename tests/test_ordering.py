"""Tests for row numbering and running totals across partition boundaries."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from holdfast.operators.ordering import (
    RANGE_ID,
    partition_by_range,
    add_row_numbers,
    rank_rows,
    rank_materialized_rows,
    running_totals,
    with_lag,
)
from holdfast.sources.storage import materialize
from holdfast.sources.tables import create_small_df
from tests.support import column_values

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows():
    """Return skewed synthetic ``(key, position, amount)`` rows; about half share one key."""
    rng = random.Random(3)
    keys = ["hot"] * 40 + [
        f"{letter}{number}" for letter in "az" for number in range(20)
    ]
    return [
        (rng.choice(keys), position, rng.randrange(-5, 9)) for position in range(800)
    ]


@pytest.fixture
def table(spark, rows):
    return create_small_df(spark, rows, "key string, position long, amount long")


def test_row_numbers_are_consecutive_across_uneven_or_empty_partitions(spark):
    uneven_df = spark.range(0, 1000, numPartitions=10).filter(
        "id < 130 OR id % 7 = 0 AND id > 600"
    )
    numbered_df = add_row_numbers(uneven_df, "row_no", start=5).orderBy("id")
    assert column_values(numbered_df, "row_no") == list(range(5, 5 + uneven_df.count()))


def test_ranks_follow_sort_order_and_are_consecutive_for_ties(table, rows):
    ranked_df = rank_rows(table, [desc("amount")], "rank").orderBy("rank")
    assert column_values(ranked_df, "rank") == list(range(1, len(rows) + 1))
    assert column_values(ranked_df, "amount") == sorted(
        (amount for _, _, amount in rows), reverse=True
    )


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_materialized_ranking_is_independent_of_partition_count(
    table, rows, n_partitions
):
    materialized_df = materialize(table.repartition(n_partitions))
    ranked_df = rank_materialized_rows(
        materialized_df, ["key", "position"], "rank", start=0
    )
    assert sorted(ranked_df.collect()) == [
        (rank, *row) for rank, row in enumerate(sorted(rows))
    ]


def test_running_totals_match_reference(table, rows):
    totals_by_key, running_sums = Counter(), []
    for key, _, amount in rows:
        totals_by_key[key] += amount
        running_sums.append(totals_by_key[key])

    totals_df = running_totals(table, "key", ["position"], {"sum": col("amount")})
    assert totals_df.orderBy("position").collect() == [
        (*row, running_sum, totals_by_key[row[0]])
        for row, running_sum in zip(rows, running_sums)
    ]


def test_lag_returns_previous_value_within_and_across_partitions(table, rows):
    last_amount_by_key, expected = {}, []
    for key, _, amount in rows:
        expected.append(last_amount_by_key.get(key))
        last_amount_by_key[key] = amount

    lagged_df = with_lag(table, "key", "position", "amount", "previous")
    assert column_values(lagged_df.orderBy("position"), "previous") == expected


def test_hot_key_spans_multiple_range_partitions(table, rows):
    partition_sizes_df = (
        partition_by_range(table, ["key", "position"]).groupBy(RANGE_ID).count()
    )
    assert max(column_values(partition_sizes_df, "count")) < len(rows) / 4
