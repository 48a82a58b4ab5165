"""Reference SQL for the reporting queries over scored output."""

from holdfast.plans.shared_sql import CUSTOMER_SCORES_CTE, round_half_up, utc_date

_SCORE_DATE = utc_date("processed_at")

RISK_SUMMARY_SQL = """
SELECT count(*) AS n_processed, count(*) FILTER (risk_tier = 'HIGH RISK') AS n_high_risk,
       ((10000 * n_high_risk // nullif(n_processed, 0) + 5) // 10)::DOUBLE / 10 AS high_risk_pct
FROM score_log
"""

RANKED_HIGH_RISK_SQL = """
SELECT row_number() OVER (
           ORDER BY churn_probability DESC NULLS LAST, customer_id NULLS LAST, tenure NULLS LAST,
                    contract NULLS LAST, monthly_charges NULLS LAST, internet_service NULLS LAST,
                    churn_prediction NULLS LAST, processed_at NULLS LAST) AS risk_rank, *
FROM score_log WHERE risk_tier = 'HIGH RISK'
"""

TOP_HIGH_RISK_SQL = f"""
SELECT * EXCLUDE (processed_at) REPLACE (risk_rank::INT AS risk_rank),
       {round_half_up("churn_probability")}::VARCHAR AS probability_text,
       CASE WHEN isfinite(monthly_charges) THEN '$' || {round_half_up("monthly_charges", 2)} END
           AS charges_text
FROM ({RANKED_HIGH_RISK_SQL}) WHERE risk_rank <= 20
"""

CALL_LISTS_SQL = f"""
WITH {CUSTOMER_SCORES_CTE}
SELECT contract, internet_service,
       (row_number() OVER (PARTITION BY contract, internet_service
                           ORDER BY churn_probability DESC, customer_id))::INT AS risk_rank,
       customer_id, churn_probability, last_flagged_at
FROM (SELECT contract, internet_service, customer_id, max(churn_probability) AS churn_probability,
             max(processed_at) AS last_flagged_at
      FROM counted WHERE risk_tier = 'HIGH RISK' GROUP BY ALL)
QUALIFY risk_rank <= 20
"""

SEGMENT_BREAKDOWN_SQL = """
SELECT contract, internet_service, risk_tier, count(*) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY contract, internet_service) AS tier_share,
       avg(churn_probability) AS mean_probability, sum(charges) AS charges_sum,
       sum(charges * churn_probability) AS charges_at_risk
FROM (SELECT *, if(isfinite(monthly_charges), monthly_charges, 0) AS charges FROM score_log)
WHERE risk_tier IS NOT NULL AND churn_probability IS NOT NULL
GROUP BY contract, internet_service, risk_tier
"""

DAILY_TREND_SQL = f"""
SELECT score_date, n_processed, n_high_risk, 100 * n_high_risk / n_processed AS high_risk_pct,
       100 * sum(n_high_risk) OVER week / sum(n_processed) OVER week AS high_risk_pct_7d,
       mean_probability
FROM (SELECT {_SCORE_DATE} AS score_date, count(*) AS n_processed,
             count(*) FILTER (risk_tier = 'HIGH RISK') AS n_high_risk,
             avg(churn_probability) AS mean_probability
      FROM score_log WHERE processed_at IS NOT NULL GROUP BY ALL)
WINDOW week AS (ORDER BY score_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

DAILY_SCORE_SUMMARY_SQL = f"""
SELECT {_SCORE_DATE} AS score_date, count(*) AS n_rows,
       count(*) FILTER (risk_tier = 'HIGH RISK') AS n_high_risk,
       min(processed_at) AS first_at, max(processed_at) AS last_at
FROM score_log GROUP BY ALL
"""

CURRENT_RISK_SQL = f"""
WITH {CUSTOMER_SCORES_CTE}
SELECT customer_id, processed_at, churn_probability, risk_tier, first_scored_at, peak_probability
FROM latest JOIN (
    SELECT customer_id, min(processed_at) AS first_scored_at,
           max(churn_probability) AS peak_probability
    FROM counted GROUP BY customer_id) USING (customer_id)
"""

TIER_TRANSITIONS_SQL = f"""
WITH {CUSTOMER_SCORES_CTE},
observations AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, processed_at ORDER BY churn_probability DESC, risk_tier) = 1)
SELECT from_tier, to_tier, count(*) AS n_moves, count(DISTINCT customer_id) AS n_customers
FROM (SELECT customer_id, risk_tier AS from_tier,
             lead(risk_tier) OVER (PARTITION BY customer_id ORDER BY processed_at) AS to_tier
      FROM observations)
WHERE to_tier IS NOT NULL GROUP BY ALL
"""

TIER_BACKTEST_SQL = f"""
WITH {CUSTOMER_SCORES_CTE}
SELECT risk_tier, count(*) AS n_customers, avg(churn_probability) AS mean_probability,
       count(*) FILTER (is_matched) AS n_matched, count(*) FILTER (has_left) AS n_churned,
       n_churned / nullif(n_matched, 0) AS churn_rate
FROM (SELECT *, customer_id IN (SELECT customer_id FROM subscribers) AS is_matched,
             customer_id IN (SELECT customer_id FROM subscribers WHERE churn = 'Yes') AS has_left
      FROM latest)
GROUP BY risk_tier
"""
