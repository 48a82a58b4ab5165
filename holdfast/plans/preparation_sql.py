"""Reference SQL for the preparation queries."""

from holdfast.plans.shared_sql import (
    BUCKET,
    CATEGORICALS,
    CLEANED_CTE,
    FEATURES,
    FOLD,
    IS_TRAIN,
    LABEL,
    NUMERICS,
    SPLIT_SIDE,
    unpivot_categoricals,
    unpivot_numerics,
)

TRAINING_ROWS_SQL = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

CLASS_WEIGHTS_SQL = f"""
SELECT customer_id, label, count(*) OVER (PARTITION BY label) AS class_rows,
       count(*) OVER () / (2 * class_rows) AS class_weight
FROM (SELECT customer_id, {LABEL} AS label FROM subscribers)
"""

STABLE_SPLIT_SQL = f"""
SELECT customer_id, {LABEL} AS label, {BUCKET} AS bucket_no, {SPLIT_SIDE} AS split_side
FROM subscribers
"""

FOLD_SIZES_SQL = "\nUNION ALL".join(
    f"""
SELECT {fold_no} AS fold_no,
       count(*) FILTER (fold <> {fold_no}) AS n_fit,
       count(*) FILTER (fold <> {fold_no} AND churn = 'Yes') AS n_fit_churned,
       count(*) FILTER (fold = {fold_no}) AS n_validation,
       count(*) FILTER (fold = {fold_no} AND churn = 'Yes') AS n_validation_churned
FROM (SELECT {FOLD} AS fold, churn FROM subscribers WHERE {IS_TRAIN})"""
    for fold_no in range(5)
)

FEATURE_SLOTS_SQL = f"""
WITH train AS (SELECT * FROM subscribers WHERE {IS_TRAIN})
SELECT (row_number() OVER (
           ORDER BY list_position({list(FEATURES)}, feature), n_rows DESC, category) - 1)::INT
           AS slot_no, *
FROM (SELECT feature, category, count(*) AS n_rows
      FROM {unpivot_categoricals("train", "churn")} GROUP BY ALL
      UNION ALL
      SELECT unnest({list(NUMERICS)}), NULL, (SELECT count(*) FROM train))
"""

_INDEX_COLUMNS = ", ".join(
    f"max(idx) FILTER (feature = '{name}')::INT AS {name}_idx" for name in CATEGORICALS
)

CATEGORY_INDEXES_SQL = f"""
WITH slots AS ({FEATURE_SLOTS_SQL}),
blocks AS (SELECT feature, min(slot_no) AS first_slot, count(*) AS k FROM slots GROUP BY feature),
feed AS (SELECT *, row_number() OVER () AS row_no FROM subscriber_feed),
indexed AS (
    SELECT row_no, customer_id, batch_id, feature, coalesce(slot_no - first_slot, k, 0) AS idx
    FROM {unpivot_categoricals("feed", "row_no, customer_id, batch_id")}
    LEFT JOIN slots USING (feature, category)
    LEFT JOIN blocks USING (feature))
SELECT customer_id, batch_id, {_INDEX_COLUMNS} FROM indexed GROUP BY row_no, customer_id, batch_id
"""

# Defines ``numbered`` (cleaned rows with ``row_no``) and ``entries`` (their 19 features unpivoted).
VECTOR_ENTRIES_CTE = f"""{CLEANED_CTE},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, {IS_TRAIN} AS is_train, {FOLD} AS fold FROM cleaned),
entries AS (
    SELECT *, 1::DOUBLE AS number FROM {unpivot_categoricals("numbered", "row_no, label, is_train, fold")}
    UNION ALL BY NAME
    SELECT * FROM {unpivot_numerics("numbered", "row_no, label, is_train, fold")})"""

FEATURE_VECTORS_SQL = f"""
WITH {VECTOR_ENTRIES_CTE},
slots AS ({FEATURE_SLOTS_SQL}),
vectors AS (
    SELECT row_no, list(slot_no ORDER BY slot_no) AS nos, list(number ORDER BY slot_no) AS numbers
    FROM entries JOIN slots
      ON entries.feature = slots.feature AND entries.category IS NOT DISTINCT FROM slots.category
    WHERE number <> 0 GROUP BY row_no)
SELECT customer_id, label, {SPLIT_SIDE} AS split_side, (SELECT count(*) FROM slots)::INT AS n_slots,
       coalesce(nos, []) AS slot_nos, coalesce(numbers, []) AS slot_values
FROM numbered LEFT JOIN vectors USING (row_no)
"""
