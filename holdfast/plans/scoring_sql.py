"""Reference SQL for the stored forest's scoring and evaluation queries."""

from holdfast.plans.shared_sql import (
    CLEANED_CTE,
    FEATURES,
    FOREST_TRAVERSAL_CTE,
    LOWER_MEDIAN,
    RECORD_COLUMNS,
    RISK_COLUMNS,
    SCORED_COLUMNS,
    filled_records_sql,
    round_half_up,
    roc_auc_sql,
)

_EXTRACT_TRAVERSAL_CTE = f"""{CLEANED_CTE},
records AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM cleaned),
{FOREST_TRAVERSAL_CTE}"""

SCORED_DELIVERIES_SQL = f"""
WITH RECURSIVE records AS MATERIALIZED ({filled_records_sql("subscriber_feed")}),
{FOREST_TRAVERSAL_CTE}
SELECT batch_id, exported_at, {SCORED_COLUMNS} FROM forest_scored
"""

_REASON_COLUMNS = ", ".join(
    f"features[{rank}] AS reason_{rank}, effects[{rank}] AS effect_{rank}"
    for rank in (1, 2, 3)
)

RISK_REASONS_SQL = f"""
WITH RECURSIVE records AS MATERIALIZED ({filled_records_sql("subscriber_feed")}),
{FOREST_TRAVERSAL_CTE},
tiered AS (SELECT row_no, batch_id, exported_at, {SCORED_COLUMNS} FROM forest_scored),
shares AS (SELECT *, churn_weight / (retain_weight + churn_weight) AS share FROM model_nodes),
steps AS (
    SELECT child.node_id, parent.feature, child.share - parent.share AS change
    FROM (SELECT *, unnest([left_id, right_id]) AS child_id FROM shares) AS parent
    JOIN shares AS child ON child.node_id = parent.child_id),
means AS (
    SELECT row_no, feature, sum(change) / (SELECT count(DISTINCT tree_id) FROM model_nodes) AS mean
    FROM walk JOIN steps USING (node_id)
    GROUP BY row_no, feature),
reasons AS (
    SELECT row_no, list(feature ORDER BY effect DESC, feature) AS features,
           list(effect ORDER BY effect DESC) AS effects
    FROM (SELECT row_no, feature, {round_half_up("mean")}::DOUBLE AS effect FROM means)
    WHERE effect > 0 GROUP BY row_no)
SELECT tiered.* EXCLUDE (row_no), {_REASON_COLUMNS}
FROM tiered LEFT JOIN reasons USING (row_no)
WHERE risk_tier = 'HIGH RISK'
"""

RAW_SCORES_SQL = f"""
WITH RECURSIVE records AS MATERIALIZED ({filled_records_sql("subscriber_feed")}),
{FOREST_TRAVERSAL_CTE}
SELECT batch_id, customer_id, (1 - p) * n_trees AS raw_retain, p * n_trees AS raw_churn,
       p AS churn_probability, (p > 0.5)::DOUBLE AS prediction
FROM forest_scored, (SELECT count(DISTINCT tree_id) AS n_trees FROM model_nodes)
"""

_ROW_ORDER = ", ".join(["md5(coalesce(customer_id, ''))", *RECORD_COLUMNS[1:], "label"])
_SHUFFLED_FEATURES = ", ".join(
    f"IF(shuffled = '{name}', donor.{name}, own.{name}) AS {name}" for name in FEATURES
)

PERMUTATION_IMPORTANCE_SQL = f"""
WITH RECURSIVE {CLEANED_CTE},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY {_ROW_ORDER}) - 1 AS i, count(*) OVER () AS n
    FROM cleaned),
records AS MATERIALIZED (
    SELECT shuffled, own.label, {_SHUFFLED_FEATURES}, row_number() OVER () AS row_no
    FROM (SELECT *, unnest({["", *FEATURES]}) AS shuffled FROM numbered) AS own
    JOIN numbered AS donor ON donor.i = (own.i + own.n // 2) % own.n),
{FOREST_TRAVERSAL_CTE},
areas AS {roc_auc_sql("forest_scored", "shuffled", round_half_up("p"))},
losses AS (
    SELECT feature, (SELECT count(*) FROM cleaned) AS n_rows,
           (SELECT auc FROM areas WHERE shuffled = '') AS baseline_auc, auc AS shuffled_auc
    FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN areas ON shuffled = feature)
SELECT feature, (row_number() OVER (ORDER BY shuffled_auc, feature))::INT AS importance_rank,
       n_rows, baseline_auc, shuffled_auc, baseline_auc - shuffled_auc AS importance
FROM losses
"""

FEATURE_IMPORTANCE_SQL = f"""
WITH splits AS (
    SELECT tree_id, feature, gain * (retain_weight + churn_weight) AS worth,
           worth / sum(worth) OVER (PARTITION BY tree_id) AS credit
    FROM model_nodes WHERE feature IS NOT NULL),
credited AS (
    SELECT feature, count(tree_id) AS n_splits,
           coalesce(sum(credit) / (SELECT count(DISTINCT tree_id) FROM splits), 0) AS importance
    FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN splits USING (feature)
    GROUP BY feature)
SELECT feature, (row_number() OVER (ORDER BY importance DESC, feature))::INT AS importance_rank,
       importance, n_splits
FROM credited
"""

SEGMENT_QUALITY_SQL = f"""
WITH RECURSIVE {_EXTRACT_TRAVERSAL_CTE},
segmented AS (
    SELECT unnest(['contract', 'internet_service', 'all']) AS segment_column,
           unnest([contract, internet_service, 'all']) AS segment,
           label, p, {round_half_up("p")} AS rounded
    FROM forest_scored)
SELECT * FROM (
    SELECT segment_column, segment, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_churned,
           count(*) FILTER (p > 0.5) AS n_flagged,
           count(*) FILTER (p > 0.5 AND label = 1) AS n_caught,
           avg(((p > 0.5) = (label = 1))::INT) AS accuracy
    FROM segmented GROUP BY ALL)
JOIN {roc_auc_sql("segmented", "segment_column, segment", "rounded")} USING (segment_column, segment)
"""

SIZE_CURVE_SQL = f"""
WITH RECURSIVE {_EXTRACT_TRAVERSAL_CTE},
stops AS (
    SELECT row_no, tree_id, max_depth, shares[least(max_depth + 1, len(shares))] AS share
    FROM (SELECT *, unnest(range(1, 11)) AS max_depth
          FROM (SELECT row_no, tree_id, list(share ORDER BY node_depth) AS shares
                FROM visits GROUP BY ALL))),
members AS (
    SELECT * FROM (
        SELECT *, unnest([10, 25, 50, 100]) AS num_trees
        FROM (SELECT tree_id, row_number() OVER (ORDER BY tree_id) AS place
              FROM model_nodes WHERE node_depth = 0))
    WHERE place <= num_trees),
cut_scores AS (
    SELECT *, {round_half_up("p")} AS rounded
    FROM (SELECT row_no, num_trees, max_depth, avg(share) AS p
          FROM stops JOIN members USING (tree_id) GROUP BY ALL)
    JOIN (SELECT row_no, label FROM records) USING (row_no))
SELECT num_trees, max_depth::INT AS max_depth, n_rows, mean_probability, auc
FROM (SELECT num_trees, max_depth, count(*) AS n_rows, avg(p) AS mean_probability
      FROM cut_scores GROUP BY ALL)
JOIN {roc_auc_sql("cut_scores", "num_trees, max_depth", "rounded")} USING (num_trees, max_depth)
"""

FILL_RULE_TRANSITIONS_SQL = f"""
WITH RECURSIVE gaps AS (
    SELECT *, row_number() OVER () AS gap_no FROM subscriber_feed
    WHERE total_charges IS NULL OR isnan(total_charges)),
variants AS (
    SELECT * REPLACE (unnest([0, coalesce({LOWER_MEDIAN}, 0)]) AS total_charges),
           unnest(['zero', 'median']) AS rule
    FROM gaps),
records AS MATERIALIZED ({filled_records_sql("variants")}),
{FOREST_TRAVERSAL_CTE},
tiered AS (SELECT gap_no, rule, {RISK_COLUMNS} FROM forest_scored)
SELECT zero.risk_tier AS tier_with_zero, middle.risk_tier AS tier_with_median, count(*) AS n_rows,
       count(*) FILTER (zero.churn_prediction <> middle.churn_prediction) AS n_prediction_changed,
       avg(zero.churn_probability) AS mean_with_zero,
       avg(middle.churn_probability) AS mean_with_median
FROM (FROM tiered WHERE rule = 'zero') AS zero
JOIN (FROM tiered WHERE rule = 'median') AS middle USING (gap_no)
GROUP BY ALL
"""
