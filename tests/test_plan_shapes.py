"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from holdfast.functions.risk import is_high_risk
from holdfast.models.naive_bayes import NaiveBayes
from holdfast.models.scoring import assign_risk, score_records
from holdfast.models.store import load_model
from holdfast.operators import ordering
from holdfast.plans import evaluation, preparation, profiling, reports, scoring
from holdfast.sources.tables import read_table
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, tiny_data_dir):
    return lambda query: physical_plan(query(spark, tiny_data_dir))


def plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def scanned_columns(plan):
    return set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: struct(.*)", plan)))
    )


def test_scoring_runs_in_one_pass_and_prunes_unused_columns(
    spark, tiny_data_dir, tenure_model
):
    feed_df = read_table(spark, tiny_data_dir, "subscriber_feed")
    scored_df = score_records(feed_df, load_model(spark, tenure_model))
    plan = physical_plan(scored_df)
    assert [name for name in plan_operators(plan) if "Python" in name] == [
        "ArrowEvalPython"
    ]
    assert "Exchange" not in plan
    assert scanned_columns(plan) == set(scored_df.columns[:5])


def test_score_filter_does_not_reevaluate_forest_udf(
    spark, tiny_data_dir, tenure_model
):
    feed_df = read_table(spark, tiny_data_dir, "subscriber_feed")
    high_risk_df = score_records(feed_df, load_model(spark, tenure_model)).filter(
        is_high_risk()
    )
    assert plan_operators(physical_plan(high_risk_df)).count("ArrowEvalPython") == 1


def test_score_filter_does_not_duplicate_naive_bayes_expressions(awkward_data):
    scored_df = assign_risk(NaiveBayes.fit(awkward_data.train).score(awkward_data.rows))
    assert len(physical_plan(scored_df.filter(is_high_risk()))) < 1.5 * len(
        physical_plan(scored_df)
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.clean_training_rows,
        preparation.class_weights,
        preparation.stable_split,
        preparation.category_index,
        preparation.feature_vectors,
        evaluation.risk_tier_assignment,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    narrow_operators = {"Scan", "ColumnarToRow", "Filter", "Project", "Generate"}
    assert set(plan_operators(plan_of(query))) <= narrow_operators


def test_top_n_pushes_down_filter_and_avoids_global_sort(plan_of):
    plan = plan_of(reports.high_risk_top20)
    assert "EqualTo(risk_tier,HIGH RISK)" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_top_n_per_segment_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial", plan_of(reports.high_risk_top20_per_segment)
    )


def test_only_records_with_missing_values_are_scored_twice(plan_of):
    operators = plan_operators(plan_of(scoring.fill_rule_skew))
    assert operators.count("Scan") == 1 and operators.index("Filter") < operators.index(
        "ArrowEvalPython"
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (profiling.class_distribution, {"churn"}),
        (preparation.fold_assignment, {"customer_id", "churn"}),
        (reports.high_risk_summary, {"risk_tier"}),
        (evaluation.holdout_calibration, {"model_name", "churned", "probability"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, query, columns):
    assert scanned_columns(plan_of(query)) == columns


@pytest.mark.parametrize(
    "query",
    [reports.tier_transitions, reports.tier_backtest, evaluation.holdout_leaderboard],
)
def test_hot_keys_are_partially_aggregated_before_first_shuffle(
    plan_of, monkeypatch, query
):
    # Checkpointing truncates lineage, which would hide upstream operators from the plan.
    monkeypatch.setattr(ordering, "materialize", lambda df: df)
    operators = plan_operators(plan_of(query))
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
