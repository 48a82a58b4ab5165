"""Tests for the exact median and the error bounds of approximate aggregations."""

import bisect
import math
import random
import statistics
from collections import defaultdict

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from holdfast.operators.curves import binned_auc
from holdfast.operators.quantiles import RANK_ERROR, exact_median
from holdfast.plans import evaluation, profiling, reports
from holdfast.plans.shared_sql import (
    CUSTOMER_SCORES_CTE,
    LABEL,
    PARSED_TOTAL_CHARGES,
    utc_date,
)
from holdfast.sources.tables import read_table, create_small_df
from tests.support import pairwise_auc, run_sql, sorted_rows

finite_floats = st.floats(allow_nan=False, allow_infinity=False) | st.integers(
    -2, 2
).map(float)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(value, values, quantile):
    values = sorted(values)
    min_rank = bisect.bisect_left(values, value) + 1
    max_rank = bisect.bisect_right(values, value)
    tolerance = RANK_ERROR * len(values) + 1
    assert min_rank <= max_rank, "not one of the values"
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(values=st.lists(finite_floats | st.none(), max_size=30))
@example(values=[1.0, math.nextafter(1.0, 2), 1.0000001, 1.001, 1.01, 0.5])
@example(values=[1.7e308, 1.71e308, 1.72e308, 1.79e308])
@example(values=[5e-324, 0.0, -0.0, -5e-324])
def test_exact_median_matches_stdlib(spark, values):
    df = create_small_df(spark, [(value,) for value in values], "value double")
    median = exact_median(df, col("value"))
    non_null = [value for value in values if value is not None]
    assert (median.n_values, median.n_missing) == (len(non_null), values.count(None))
    assert median.lower == (statistics.median_low(non_null) if non_null else None)
    assert median.upper == (statistics.median_high(non_null) if non_null else None)


def test_approximate_median_is_within_rank_error(spark, warehouse):
    total_charges = run_sql(
        f"SELECT {PARSED_TOTAL_CHARGES} FROM subscribers", warehouse
    )[0].drop_null()
    estimate = profiling.total_charges_median_approx(spark, warehouse).first()
    assert estimate.n_usable == len(total_charges)
    assert_near_rank(estimate.median_approx, total_charges.to_pylist(), 0.5)


def test_quantiles_by_class_are_within_rank_error(spark, warehouse):
    sql = f"""SELECT {LABEL} AS label, tenure, monthly_charges, {PARSED_TOTAL_CHARGES} AS total_charges
              FROM subscribers"""
    values = defaultdict(list)
    for row in run_sql(sql, warehouse).to_pylist():
        label = row.pop("label")
        for feature, value in row.items():
            if value is not None and math.isfinite(value):
                values[feature, label].append(value)

    quantiles = profiling.numeric_quantiles_by_class(spark, warehouse).collect()
    assert len(quantiles) == 5 * len(values)
    for feature, label, percentile, n_values, value in quantiles:
        assert n_values == len(values[feature, label])
        assert_near_rank(value, values[feature, label], percentile / 100)


def test_binned_auc_is_close_to_exact_auc(spark, warehouse):
    scores_by_model = defaultdict(list)
    for row in read_table(spark, warehouse, "holdout_scores").collect():
        scores_by_model[row.model_name].append((row.churned, row.raw_prediction[1]))

    estimates = evaluation.holdout_auc_approx(spark, warehouse).collect()
    assert len(estimates) == len(scores_by_model)
    for model_name, n_rows, n_churned, auc in estimates:
        labels, raw_scores = zip(*scores_by_model[model_name])
        assert (n_rows, n_churned) == (len(labels), sum(labels))
        assert auc == pytest.approx(pairwise_auc(labels, raw_scores), abs=0.0015)


def test_binned_auc_handles_outliers_ties_and_class_imbalance(spark):
    rng = random.Random(5)
    labels = [float(rng.random() < 0.04) for _ in range(30_000)]
    scores = [rng.choice([0.0, -1e12, rng.gauss(label, 1) * 1e-9]) for label in labels]
    scored_df = create_small_df(
        spark,
        [("m", label, score, 0.5) for label, score in zip(labels, scores)],
        "model_name string, label double, raw_churn double, churn_probability double",
    )
    expected = pytest.approx(pairwise_auc(labels, scores), abs=0.0015)
    assert binned_auc(scored_df).first().auc_approx == expected


def test_approximate_distinct_customer_counts_are_within_tolerance(spark, warehouse):
    sql = f"""
        WITH {CUSTOMER_SCORES_CTE},
        dated AS (SELECT *, {utc_date("processed_at")} AS score_date FROM counted)
        SELECT score_date, count(*), count(DISTINCT customer_id),
               count(DISTINCT customer_id) FILTER (risk_tier = 'HIGH RISK'),
               (SELECT count(DISTINCT customer_id) FROM dated AS earlier
                WHERE earlier.score_date <= dated.score_date)
        FROM dated GROUP BY score_date"""
    estimates = sorted_rows(reports.daily_customers_approx(spark, warehouse))
    for estimate, exact in zip(
        estimates, sorted_rows(run_sql(sql, warehouse)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=3)
