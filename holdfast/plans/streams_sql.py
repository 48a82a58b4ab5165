"""Reference SQL for the final output of the streaming queries, computed over full tables."""

from holdfast.plans.exchange_sql import PARSED_RECORDS_SQL
from holdfast.plans.preparation_sql import VECTOR_ENTRIES_CTE
from holdfast.plans.scoring_sql import SCORED_DELIVERIES_SQL
from holdfast.plans.shared_sql import (
    CUSTOMER_SCORES_CTE,
    FOREST_TRAVERSAL_CTE,
    SCORED_COLUMNS,
    unpivot_categoricals,
    filled_records_sql,
    unpivot_numerics,
    utc_date,
)
from holdfast.plans.training_sql import joint_log_likelihood_sql, naive_bayes

FILLED_FEED_SQL = (
    f"SELECT * EXCLUDE (row_no) FROM ({filled_records_sql('subscriber_feed')})"
)

SCORED_FEED_SQL = (
    f"SELECT * EXCLUDE (batch_id, exported_at) FROM ({SCORED_DELIVERIES_SQL})"
)

_VISIBLE_RECORDS = (
    f"(FROM ({PARSED_RECORDS_SQL}) WHERE NOT regexp_matches(file_path, '(^|/)[_.]'))"
)

SCORED_LANDING_SQL = f"""
WITH RECURSIVE records AS MATERIALIZED ({filled_records_sql(_VISIBLE_RECORDS)}),
{FOREST_TRAVERSAL_CTE}
SELECT {SCORED_COLUMNS} FROM forest_scored
"""

NAIVE_BAYES_FEED_SQL = f"""
WITH {VECTOR_ENTRIES_CTE},
records AS MATERIALIZED ({filled_records_sql("subscriber_feed")}),
feed_entries AS (
    SELECT *, 1::DOUBLE AS number FROM {unpivot_categoricals("records", "row_no")}
    UNION ALL BY NAME
    SELECT * FROM {unpivot_numerics("records", "row_no")})
SELECT {SCORED_COLUMNS}
FROM records JOIN {joint_log_likelihood_sql("feed_entries", naive_bayes("is_train"))} USING (row_no)
"""

SINK_TOTALS_SQL = f"""
SELECT unnest(['archive', 'live']) AS sink_name, *
FROM (SELECT risk_tier, count(*) AS n_rows,
             count(*) FILTER (churn_prediction = 'WILL CHURN') AS n_will_churn,
             sum(round(churn_probability * 10000)) / 10000 AS probability_sum
      FROM ({SCORED_DELIVERIES_SQL}) GROUP BY risk_tier)
"""

ALERTS_SQL = f"""
SELECT DISTINCT customer_id, {utc_date("exported_at")} AS alert_date
FROM ({SCORED_DELIVERIES_SQL}) WHERE risk_tier = 'HIGH RISK' AND customer_id <> 'No'
"""

HOURLY_TIERS_SQL = """
SELECT to_timestamp(floor(epoch(processed_at) / 3600) * 3600) AS hour_start, risk_tier,
       count(*) AS n_rows, avg(churn_probability) AS mean_probability,
       max(churn_probability) AS max_probability
FROM score_log WHERE processed_at IS NOT NULL AND risk_tier IS NOT NULL GROUP BY ALL
"""

RISK_LEADERBOARD_SQL = f"""
WITH {CUSTOMER_SCORES_CTE}
SELECT (row_number() OVER (ORDER BY churn_probability DESC, customer_id))::INT AS risk_rank,
       customer_id, churn_probability, processed_at
FROM latest WHERE risk_tier = 'HIGH RISK' QUALIFY risk_rank <= 20
"""
