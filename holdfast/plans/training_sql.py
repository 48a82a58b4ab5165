"""Reference SQL for the naive Bayes queries. Tree training has no closed form, so it is omitted."""

from holdfast.plans.preparation_sql import (
    FEATURE_SLOTS_SQL,
    FOLD_SIZES_SQL,
    VECTOR_ENTRIES_CTE,
)
from holdfast.plans.shared_sql import round_half_up, roc_auc_sql

_AS_COUNT = "CASE WHEN number > 0 AND isfinite(number) THEN number ELSE 0 END"


def naive_bayes(train_filter: str) -> str:
    """Return a subquery that fits naive Bayes on the ``entries`` rows matching ``train_filter``."""
    return f"""(
        WITH fitting AS (SELECT * FROM entries WHERE {train_filter}),
        priors AS (
            SELECT label, ln((count(DISTINCT row_no) + 1)
                             / (sum(count(DISTINCT row_no)) OVER () + count(*) OVER ()))
                              AS log_prior
            FROM fitting GROUP BY label),
        sums AS (
            SELECT feature, category, unnest([0, 1])::DOUBLE AS label,
                   unnest([sum({_AS_COUNT} * (1 - fitting.label)),
                           sum({_AS_COUNT} * fitting.label)])
                       AS slot_sum
            FROM fitting GROUP BY feature, category)
        SELECT *, ln((slot_sum + 1) / sum(slot_sum + 1) OVER (PARTITION BY label)) AS log_likelihood
        FROM sums JOIN priors USING (label))"""


def joint_log_likelihood_sql(entries_table: str, model_table: str) -> str:
    """Return a subquery that scores feature entries as ``row_no, raw_retain, raw_churn, p``."""
    return f"""(
        SELECT row_no,
               max(raw) FILTER (label = 0) AS raw_retain, max(raw) FILTER (label = 1) AS raw_churn,
               1 / (1 + exp(least(raw_retain - raw_churn, 700))) AS p
        FROM (SELECT row_no, model.label,
                     max(log_prior)
                         + sum({_AS_COUNT} * log_likelihood ORDER BY model.feature) AS raw
              FROM {entries_table} AS entry JOIN {model_table} AS model
                ON entry.feature = model.feature
               AND entry.category IS NOT DISTINCT FROM model.category
              GROUP BY row_no, model.label)
        GROUP BY row_no)"""


NAIVE_BAYES_PARAMETERS_SQL = f"""
WITH {VECTOR_ENTRIES_CTE}
SELECT label, slot_no, slots.feature, slots.category, slot_sum, log_prior, log_likelihood
FROM {naive_bayes("is_train")} AS model JOIN ({FEATURE_SLOTS_SQL}) AS slots
  ON model.feature = slots.feature AND model.category IS NOT DISTINCT FROM slots.category
"""

NAIVE_BAYES_SCORES_SQL = f"""
WITH {VECTOR_ENTRIES_CTE}
SELECT customer_id, label, raw_retain, raw_churn, {round_half_up("p")}::DOUBLE AS churn_probability,
       (raw_churn > raw_retain)::DOUBLE AS prediction
FROM {joint_log_likelihood_sql("(FROM entries WHERE NOT is_train)", naive_bayes("is_train"))}
JOIN numbered USING (row_no)
"""

_FOLD_MODELS = ",\n".join(
    f"model_{fold_no} AS {naive_bayes(f'is_train AND fold <> {fold_no}')}"
    for fold_no in range(5)
)
_FOLD_SLOTS = " UNION ALL ".join(
    f"""SELECT {fold_no} AS fold_no, (count(DISTINCT (feature, category)) + 4)::INT AS n_slots
        FROM model_{fold_no} WHERE category IS NOT NULL"""
    for fold_no in range(5)
)
_FOLD_SCORES = " UNION ALL ".join(
    joint_log_likelihood_sql(
        f"(FROM entries WHERE is_train AND fold = {fold_no})", f"model_{fold_no}"
    )
    for fold_no in range(5)
)

NAIVE_BAYES_FOLDS_SQL = f"""
WITH {VECTOR_ENTRIES_CTE},
{_FOLD_MODELS},
scored AS (
    SELECT fold AS fold_no, label, raw_retain, raw_churn
    FROM ({_FOLD_SCORES}) JOIN numbered USING (row_no)),
accuracies AS (
    SELECT fold_no, avg(((raw_churn > raw_retain) = (label = 1))::INT) AS accuracy
    FROM scored GROUP BY fold_no)
SELECT fold_no, n_fit, n_validation, n_slots, auc, accuracy
FROM ({FOLD_SIZES_SQL})
JOIN ({_FOLD_SLOTS}) USING (fold_no)
LEFT JOIN {roc_auc_sql("scored", "fold_no", "raw_churn")} USING (fold_no)
LEFT JOIN accuracies USING (fold_no)
"""
