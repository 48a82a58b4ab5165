"""Reference SQL for the evaluation queries."""

from holdfast.plans.shared_sql import RISK_COLUMNS, roc_auc_sql

_SCORES_CTE = """scores AS (
    SELECT example_id, model_name, churned AS label, raw_prediction[2] AS raw, probability[2] AS p,
           (probability[2] > 0.5)::DOUBLE AS prediction
    FROM holdout_scores)"""

CONFUSION_MATRIX_SQL = f"""
WITH {_SCORES_CTE}
SELECT model_name, label AS churned, prediction, count(*) AS n_rows FROM scores GROUP BY ALL
"""

CLASS_REPORT_SQL = f"""
WITH {_SCORES_CTE}
SELECT model_name, class::DOUBLE AS label,
       count(*) FILTER (truth = class) AS n_actual,
       count(*) FILTER (prediction = class) AS n_predicted,
       count(*) FILTER (truth = class AND prediction = class) AS n_right,
       coalesce(n_right / nullif(n_predicted, 0), 0) AS class_precision,
       coalesce(n_right / nullif(n_actual, 0), 0) AS class_recall,
       coalesce(2 * n_right / nullif(n_actual + n_predicted, 0), 0) AS class_f1
FROM (SELECT model_name, label AS truth, prediction, unnest([0, 1]) AS class FROM scores)
GROUP BY model_name, class
"""

LEADERBOARD_SQL = f"""
WITH {_SCORES_CTE},
weighted AS (
    SELECT model_name, sum(n_actual)::BIGINT AS n_rows, sum(n_right) / n_rows AS accuracy,
           sum(class_precision * n_actual) / n_rows AS weighted_precision,
           sum(class_recall * n_actual) / n_rows AS weighted_recall,
           sum(class_f1 * n_actual) / n_rows AS weighted_f1
    FROM ({CLASS_REPORT_SQL}) GROUP BY model_name)
SELECT model_name,
       (row_number() OVER (ORDER BY by_raw.auc DESC NULLS LAST, model_name))::INT AS model_rank,
       n_rows, by_raw.auc, by_probability.auc AS auc_probability,
       accuracy, weighted_precision, weighted_recall, weighted_f1
FROM weighted
JOIN {roc_auc_sql("scores", "model_name", "raw")} AS by_raw USING (model_name)
JOIN {roc_auc_sql("scores", "model_name", "p")} AS by_probability USING (model_name)
"""

ROC_CURVE_SQL = f"""
WITH {_SCORES_CTE}
SELECT DISTINCT model_name, dense_rank() OVER downwards AS point_no, raw + 0 AS threshold,
       (sum(label) OVER downwards)::BIGINT AS true_positives,
       (sum(1 - label) OVER downwards)::BIGINT AS false_positives,
       true_positives / nullif(sum(label) OVER whole, 0) AS true_positive_rate,
       false_positives / nullif(sum(1 - label) OVER whole, 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS churn_precision
FROM scores
WINDOW whole AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY raw DESC)
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {_SCORES_CTE},
sweep AS (
    SELECT model_name, pct::INT AS threshold_pct,
           count(*) FILTER (p >= pct / 100) AS n_flagged,
           count(*) FILTER (p >= pct / 100 AND label = 1) AS n_caught,
           coalesce(n_caught / nullif(n_flagged, 0), 0) AS churn_precision,
           coalesce(n_caught / nullif(sum(label), 0), 0) AS churn_recall,
           coalesce(2 * n_caught / nullif(n_flagged + sum(label), 0), 0) AS churn_f1
    FROM (SELECT *, unnest(range(101)) AS pct FROM scores) GROUP BY model_name, pct)
SELECT *,
       row_number() OVER (PARTITION BY model_name ORDER BY churn_f1 DESC, threshold_pct) = 1
           AS is_best
FROM sweep
"""

CALIBRATION_SQL = f"""
WITH {_SCORES_CTE}
SELECT model_name, least(floor(p * 10), 9)::INT AS bin_no, count(*) AS n_rows,
       avg(p) AS mean_probability, avg(label) AS churn_rate, avg((p - label) ** 2) AS brier_score
FROM scores GROUP BY ALL
"""

LIFT_DECILES_SQL = f"""
WITH {_SCORES_CTE},
ranked AS (
    SELECT *, nullif(sum(label) OVER model, 0) AS churners, count(*) OVER model AS n,
           row_number() OVER (model ORDER BY p DESC, example_id) AS place
    FROM scores WINDOW model AS (PARTITION BY model_name)),
deciles AS (
    SELECT model_name, ((place - 1) * 10 // n + 1)::INT AS decile, churners, n,
           count(*) AS n_rows, sum(label)::BIGINT AS n_churned, min(p) AS min_probability
    FROM ranked GROUP BY ALL)
SELECT model_name, decile, n_rows, n_churned, min_probability,
       n_churned / n_rows / (churners / n) AS lift,
       sum(n_churned) OVER (PARTITION BY model_name ORDER BY decile) / churners AS captured_share
FROM deciles
"""

MODEL_AGREEMENT_SQL = f"""
WITH {_SCORES_CTE}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
       count(*) FILTER (a.prediction = b.prediction) AS n_agree,
       count(*) FILTER (a.prediction = a.label AND b.prediction <> b.label) AS n_only_a_right,
       count(*) FILTER (a.prediction <> a.label AND b.prediction = b.label) AS n_only_b_right,
       avg(abs(a.p - b.p)) AS mean_gap
FROM scores AS a JOIN scores AS b ON a.example_id = b.example_id AND a.model_name < b.model_name
GROUP BY ALL
"""

RISK_TIERS_SQL = (
    f"WITH {_SCORES_CTE} SELECT example_id, model_name, {RISK_COLUMNS} FROM scores"
)
