"""Tests for train/test splits and class weights used in model tuning."""

import math
import statistics
from collections import Counter

import pytest
from holdfast.operators.cleaning import with_class_weights
from holdfast.operators.splitting import TrainingData
from holdfast.plans import preparation
from holdfast.sources.tables import read_table
from tests.support import column_values, sorted_rows


def test_random_split_is_reproducible_and_roughly_80_20_per_class(spark, data_dir):
    rows = preparation.random_split(spark, data_dir).collect()
    assert rows == preparation.random_split(spark, data_dir).collect()
    assert len(rows) == read_table(spark, data_dir, "subscribers").count()
    for label in (0, 1):
        split_counts = Counter(row.split_side for row in rows if row.label == label)
        assert set(split_counts) == {"train", "test"}
        assert abs(split_counts["train"] - 0.8 * split_counts.total()) <= 2 * math.sqrt(
            split_counts.total()
        )


def test_random_split_assigns_each_row_to_exactly_one_split(spark, awkward_dir):
    extract_df = read_table(spark, awkward_dir, "subscribers").repartition(3)
    data = TrainingData.from_extract(extract_df, random_split=True)
    assert sorted_rows(data.train.union(data.test)) == sorted_rows(data.rows)
    assert 0 < data.test.count() < data.train.count()


def test_class_weight_is_half_for_single_class_input(awkward_data):
    weighted_df = with_class_weights(awkward_data.rows.filter("label = 1"))
    assert set(column_values(weighted_df, "class_weight")) == {0.5}
