"""Tests that compare every SQL-expressible query with its reference SQL, run in DuckDB."""

import pytest

from holdfast.plans import (
    evaluation,
    evaluation_sql,
    exchange,
    exchange_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support import assert_tables_equal, run_sql, make_stump, write_warehouse

QUERIES_AND_SQL = [
    (profiling.extract_profile, profiling_sql.COLUMN_PROFILE_SQL),
    (profiling.class_distribution, profiling_sql.CLASS_SHARES_SQL),
    (profiling.total_charges_median, profiling_sql.TOTAL_CHARGES_MEDIAN_SQL),
    (profiling.churn_rate_by_category, profiling_sql.CATEGORY_CHURN_RATES_SQL),
    (profiling.retention_by_tenure, profiling_sql.RETENTION_CURVES_SQL),
    (profiling.exploration_report_job, profiling_sql.CLASS_HISTOGRAMS_SQL),
    (profiling.feed_fill_audit, profiling_sql.FILL_AUDIT_SQL),
    (profiling.feed_unseen_categories, profiling_sql.UNSEEN_CATEGORIES_SQL),
    (profiling.feature_drift, profiling_sql.DAILY_DRIFT_SQL),
    (preparation.clean_training_rows, preparation_sql.TRAINING_ROWS_SQL),
    (preparation.class_weights, preparation_sql.CLASS_WEIGHTS_SQL),
    (preparation.stable_split, preparation_sql.STABLE_SPLIT_SQL),
    (preparation.fold_assignment, preparation_sql.FOLD_SIZES_SQL),
    (preparation.feature_slots, preparation_sql.FEATURE_SLOTS_SQL),
    (preparation.category_index, preparation_sql.CATEGORY_INDEXES_SQL),
    (preparation.feature_vectors, preparation_sql.FEATURE_VECTORS_SQL),
    (evaluation.holdout_leaderboard, evaluation_sql.LEADERBOARD_SQL),
    (evaluation.holdout_roc_curve, evaluation_sql.ROC_CURVE_SQL),
    (evaluation.holdout_confusion_matrix, evaluation_sql.CONFUSION_MATRIX_SQL),
    (evaluation.holdout_class_report, evaluation_sql.CLASS_REPORT_SQL),
    (evaluation.holdout_threshold_sweep, evaluation_sql.THRESHOLD_SWEEP_SQL),
    (evaluation.holdout_calibration, evaluation_sql.CALIBRATION_SQL),
    (evaluation.holdout_lift_deciles, evaluation_sql.LIFT_DECILES_SQL),
    (evaluation.holdout_model_agreement, evaluation_sql.MODEL_AGREEMENT_SQL),
    (evaluation.risk_tier_assignment, evaluation_sql.RISK_TIERS_SQL),
    (scoring.batch_scoring, scoring_sql.SCORED_DELIVERIES_SQL),
    (scoring.high_risk_reasons, scoring_sql.RISK_REASONS_SQL),
    (scoring.stored_forest_importance, scoring_sql.FEATURE_IMPORTANCE_SQL),
    (scoring.stored_forest_evaluation, scoring_sql.SEGMENT_QUALITY_SQL),
    (scoring.stored_forest_size_curve, scoring_sql.SIZE_CURVE_SQL),
    (
        scoring.stored_forest_permutation_importance,
        scoring_sql.PERMUTATION_IMPORTANCE_SQL,
    ),
    (scoring.portable_model_export, scoring_sql.RAW_SCORES_SQL),
    (scoring.fill_rule_skew, scoring_sql.FILL_RULE_TRANSITIONS_SQL),
    (reports.high_risk_summary, reports_sql.RISK_SUMMARY_SQL),
    (reports.high_risk_top20, reports_sql.TOP_HIGH_RISK_SQL),
    (reports.high_risk_top20_per_segment, reports_sql.CALL_LISTS_SQL),
    (reports.high_risk_report_job, reports_sql.RANKED_HIGH_RISK_SQL),
    (reports.risk_by_segment, reports_sql.SEGMENT_BREAKDOWN_SQL),
    (reports.daily_risk_trend, reports_sql.DAILY_TREND_SQL),
    (reports.tier_transitions, reports_sql.TIER_TRANSITIONS_SQL),
    (reports.tier_backtest, reports_sql.TIER_BACKTEST_SQL),
    (reports.current_risk_upsert, reports_sql.CURRENT_RISK_SQL),
    (reports.scored_folder_compaction, reports_sql.DAILY_SCORE_SUMMARY_SQL),
    (exchange.landing_csv_parse, exchange_sql.PARSED_RECORDS_SQL),
    (exchange.landing_file_audit, exchange_sql.FILE_AUDIT_SQL),
    (exchange.landing_type_inference, exchange_sql.INFERRED_TYPES_SQL),
    (exchange.extract_csv_roundtrip, exchange_sql.EXTRACT_ROUND_TRIP_SQL),
    (streams.stream_clean, streams_sql.FILLED_FEED_SQL),
    (streams.stream_scoring_job, streams_sql.SCORED_FEED_SQL),
    (streams.landing_scoring_job, streams_sql.SCORED_LANDING_SQL),
    (streams.stream_scoring_restart, scoring_sql.SCORED_DELIVERIES_SQL),
    (streams.stream_naive_bayes_scoring, streams_sql.NAIVE_BAYES_FEED_SQL),
    (streams.stream_dual_sink, streams_sql.SINK_TOTALS_SQL),
    (streams.stream_high_risk_alerts, streams_sql.ALERTS_SQL),
    (streams.stream_hourly_tiers, streams_sql.HOURLY_TIERS_SQL),
    (streams.stream_top20_board, streams_sql.RISK_LEADERBOARD_SQL),
]

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_AND_SQL,
    ids=[query.__name__ for query, _ in QUERIES_AND_SQL],
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    nodes = make_stump(0, "tenure", 6.0, 0.9, 0.1)
    return write_warehouse(tmp_path_factory.mktemp("empty"), model_nodes=nodes)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, data_dir, query, sql):
    assert_tables_equal(query(spark, data_dir), run_sql(sql, data_dir))


@parametrize_queries
def test_matches_sql_on_edge_cases(spark, many_partitions, awkward_dir, query, sql):
    expected = run_sql(sql, awkward_dir)
    assert expected.num_rows > 0
    assert_tables_equal(query(spark, awkward_dir), expected)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_tables_equal(query(spark, empty_dir), run_sql(sql, empty_dir))
