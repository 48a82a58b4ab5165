"""Reference SQL for the profiling queries."""

from holdfast.plans.shared_sql import (
    CLEANED_CTE,
    IS_TRAIN,
    LABEL,
    LOWER_MEDIAN,
    NUMERICS,
    RECORD_COLUMNS,
    PARSED_TOTAL_CHARGES,
    unpivot_categoricals,
    filled_records_sql,
    unpivot_numerics,
    utc_date,
)
from holdfast.schema import EXTRACT_SCHEMA

_IS_BLANK = {"string": "trim({}, ' ') = ''", "double": "isnan({})", "int": "false"}

COLUMN_PROFILE_SQL = "\nUNION ALL".join(f"""
SELECT {column_no} AS column_no, '{field.name}' AS column_name,
       '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
       count(*) - count({field.name}) AS n_null,
       count(*) FILTER ({_IS_BLANK[field.dataType.simpleString()].format(field.name)}) AS n_blank,
       count(DISTINCT {field.name}) AS n_distinct
FROM subscribers""" for column_no, field in enumerate(EXTRACT_SCHEMA, 1))

CLASS_SHARES_SQL = f"""
SELECT churn, {LABEL} AS label, count(*) AS n_rows,
       ((10000 * count(*) // sum(count(*)) OVER () + 5) // 10)::DOUBLE / 10 AS pct
FROM subscribers WHERE churn IS NOT NULL GROUP BY churn
"""

TOTAL_CHARGES_MEDIAN_SQL = f"""
SELECT count(total) AS n_usable, count(*) - count(total) AS n_missing,
       {LOWER_MEDIAN} AS median_lower, median(total) AS median_interpolated
FROM (SELECT {PARSED_TOTAL_CHARGES} AS total FROM subscribers)
"""

CATEGORY_CHURN_RATES_SQL = f"""
SELECT feature, category, count(*) AS n_rows, count(*) FILTER (churn = 'Yes') AS n_churned,
       n_churned / n_rows AS churn_rate,
       churn_rate / (SELECT nullif(avg({LABEL}), 0) FROM subscribers) AS lift
FROM {unpivot_categoricals("subscribers", "churn")}
GROUP BY feature, category
"""

RETENTION_CURVES_SQL = f"""
WITH customers AS (
    SELECT coalesce(contract, 'No') AS contract, tenure, {LABEL} AS label
    FROM subscribers WHERE tenure >= 0),
months AS (
    SELECT month.contract, month.tenure, count(*) AS n_at_risk,
           count(*) FILTER (customers.tenure = month.tenure AND label = 1) AS n_churned
    FROM (SELECT DISTINCT contract, tenure FROM customers) AS month
    JOIN customers ON customers.contract = month.contract AND customers.tenure >= month.tenure
    GROUP BY ALL)
SELECT *, n_churned / n_at_risk AS hazard,
       product(1 - n_churned / n_at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS retention
FROM months
"""

CLASS_HISTOGRAMS_SQL = f"""
WITH typed AS (SELECT * REPLACE ({PARSED_TOTAL_CHARGES} AS total_charges) FROM subscribers),
filled AS (
    SELECT * REPLACE (
        coalesce(total_charges, (SELECT median(total_charges) FROM typed)) AS total_charges)
    FROM typed),
numbers AS (
    SELECT * FROM {unpivot_numerics("filled", "churn")}
    WHERE churn IN ('No', 'Yes') AND feature <> 'senior_citizen' AND isfinite(number)),
ranges AS (
    SELECT feature, churn,
           min(number) - if(min(number) = max(number), 0.5, 0) AS lo,
           max(number) + if(min(number) = max(number), 0.5, 0) AS hi
    FROM numbers GROUP BY ALL),
counts AS (
    SELECT feature, churn, least(floor((number - lo) * 30 / (hi - lo)), 29) AS bin_no, count(*) AS n
    FROM numbers JOIN ranges USING (feature, churn) GROUP BY ALL)
SELECT feature, churn, bins.bin_no::INT AS bin_no,
       lo + bins.bin_no * (hi - lo) / 30 AS bin_low,
       lo + (bins.bin_no + 1) * (hi - lo) / 30 AS bin_high, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(30)) AS bin_no FROM ranges) AS bins
LEFT JOIN counts USING (feature, churn, bin_no)
"""

FILL_AUDIT_SQL = "\nUNION ALL".join(f"""
SELECT {utc_date("exported_at")} AS export_date, '{name}' AS column_name, count(*) AS n_rows,
       count(*) FILTER ({name} IS NULL OR {f"isnan({name})" if name in NUMERICS else "false"})
           AS n_filled,
       n_filled / n_rows AS filled_share
FROM subscriber_feed GROUP BY export_date""" for name in RECORD_COLUMNS)

UNSEEN_CATEGORIES_SQL = f"""
WITH train AS (SELECT * FROM subscribers WHERE {IS_TRAIN})
SELECT feature, category, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       min(exported_at) AS first_seen_at
FROM {unpivot_categoricals("subscriber_feed", "customer_id, exported_at")}
ANTI JOIN {unpivot_categoricals("train", "churn")} USING (feature, category)
GROUP BY feature, category
"""

DAILY_DRIFT_SQL = f"""
WITH {CLEANED_CTE},
both_sides AS (
    SELECT *, NULL::DATE AS export_date FROM cleaned
    UNION ALL BY NAME
    SELECT *, {utc_date("exported_at")} AS export_date FROM ({filled_records_sql("subscriber_feed")})),
numbers AS (SELECT * FROM {unpivot_numerics("both_sides", "export_date")}),
ranges AS (
    SELECT feature,
           min(number) - if(min(number) = max(number), 0.5, 0) AS lo,
           max(number) + if(min(number) = max(number), 0.5, 0) AS hi
    FROM numbers WHERE export_date IS NULL AND isfinite(number) GROUP BY feature),
cells AS (
    SELECT * FROM {unpivot_categoricals("both_sides", "export_date")}
    UNION ALL
    SELECT export_date, feature,
           greatest(0, least(29, floor((number - lo) * 30 / (hi - lo))))::INT::VARCHAR
    FROM numbers JOIN ranges USING (feature)),
shares AS (
    SELECT export_date, feature, category, count(*) AS n,
           n / sum(n) OVER (PARTITION BY export_date, feature) AS share
    FROM cells GROUP BY export_date, feature, category),
differences AS (
    SELECT export_date, feature, sum(n) AS n, sum(share) AS difference
    FROM (SELECT * FROM shares WHERE export_date IS NOT NULL
          UNION ALL
          SELECT unnest((SELECT list(DISTINCT export_date) FROM shares
                         WHERE export_date IS NOT NULL)),
                 feature, category, 0, -share
          FROM shares WHERE export_date IS NULL)
    GROUP BY export_date, feature, category)
SELECT export_date, feature, sum(n)::BIGINT AS n_rows, sum(abs(difference)) / 2 AS distance
FROM differences GROUP BY export_date, feature
"""
