"""Isotonic calibration that maps rounded model probabilities to observed churn rates.

Rounded probabilities take at most 10,001 values, which bounds the size of collects and broadcasts.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count

from holdfast.functions.risk import PROBABILITY_PLACES
from holdfast.sources.tables import create_small_df

_CALIBRATION_SCHEMA = "churn_probability double, calibrated_probability double"


def fit_calibration(scored: DataFrame) -> DataFrame:
    """Fit an isotonic (non-decreasing) regression of ``label`` on rounded ``churn_probability``."""
    counts = (
        scored.groupBy("churn_probability").agg(F.sum("label"), count("*")).collect()
    )
    counts.sort()
    # Pool adjacent violators (PAVA): merge neighbouring scores wherever the churn rate decreases.
    pools: list[tuple[float, int, int]] = []
    for _, n_churned, n_rows in counts:
        pool = n_churned, n_rows, 1
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool = tuple(map(sum, zip(pools.pop(), pool)))
        pools.append(pool)
    rates = [
        n_churned / n_rows
        for n_churned, n_rows, n_scores in pools
        for _ in range(n_scores)
    ]
    scores = [row.churn_probability for row in counts]
    return create_small_df(
        scored.sparkSession, zip(scores, rates), _CALIBRATION_SCHEMA
    ).coalesce(1)


def apply_calibration(scored: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add ``calibrated_probability`` by linear interpolation, clamped outside the fitted range.

    An empty calibration table leaves the probabilities unchanged.
    """
    steps = 10**PROBABILITY_PLACES
    scores = np.arange(steps + 1) / steps
    points = sorted(calibration.collect())
    rates = np.interp(scores, *zip(*points)) if points else scores
    lookup = create_small_df(
        scored.sparkSession, zip(scores.tolist(), rates.tolist()), _CALIBRATION_SCHEMA
    )
    calibrated = scored.join(broadcast(lookup), "churn_probability", "left")
    return calibrated.select(*scored.columns, "calibrated_probability")


def compute_brier_scores(calibrated: DataFrame) -> DataFrame:
    """Compute the mean squared error against ``label``, before and after calibration."""
    return calibrated.agg(
        count("*").alias("n_rows"),
        avg((col("churn_probability") - col("label")) ** 2).alias("before"),
        avg((col("calibrated_probability") - col("label")) ** 2).alias("after"),
    )
