"""Tests for calibrating predicted probabilities to observed churn rates."""

import statistics

import numpy as np
import pytest

from holdfast.models.calibration import apply_calibration, fit_calibration
from holdfast.plans import scoring
from holdfast.sources.tables import create_small_df
from tests.support import assert_tables_equal, column_values


def scored(spark, rows):
    return create_small_df(spark, rows, "churn_probability double, label double")


def test_calibration_matches_isotonic_regression(spark):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 20, 300)
    labels = (rng.random(300) < bins / 30).astype(float)
    calibration_df = fit_calibration(
        scored(spark, zip((bins / 20).tolist(), labels.tolist()))
    )

    def churn_rate(low, high):
        return labels[(low <= bins) & (bins <= high)].mean()

    expected = [
        max(min(churn_rate(low, high) for high in range(i, 20)) for low in range(i + 1))
        for i in range(20)
    ]
    assert column_values(calibration_df, "calibrated_probability") == pytest.approx(
        expected
    )


def test_calibration_interpolates_linearly_and_clips_out_of_range(spark):
    calibration_df = fit_calibration(
        scored(spark, [(0.2, 0.0), (0.6, 0.0), (0.6, 1.0)])
    )
    scores = [0.0, 0.2, 0.2001, 0.4, 1.0]
    test_df = scored(spark, [(score, None) for score in scores])
    calibrated = column_values(
        apply_calibration(test_df, calibration_df), "calibrated_probability"
    )
    assert calibrated == pytest.approx([0, 0, 0.000125, 0.25, 0.5])
    empty_calibration_df = fit_calibration(scored(spark, []))
    assert (
        column_values(
            apply_calibration(test_df, empty_calibration_df), "calibrated_probability"
        )
        == scores
    )


def test_calibration_lowers_overestimated_feed_probabilities(spark, data_dir, capsys):
    calibrated_df = scoring.probability_calibration_job(spark, data_dir)
    uncalibrated_df = scoring.batch_scoring(spark, data_dir).select(
        calibrated_df.columns[:-1]
    )
    assert_tables_equal(calibrated_df.drop("calibrated_probability"), uncalibrated_df)
    before, after = zip(*sorted(row[-2:] for row in calibrated_df.collect()))
    assert list(after) == sorted(after) and 0 <= after[0] and after[-1] <= 1
    assert statistics.fmean(after) < statistics.fmean(before) - 0.05
    assert "Held-out mean squared error" in capsys.readouterr().out
