"""Shared expressions, subqueries and CTEs for the reference SQL.

The SQL aims to be easy to verify rather than fast, and shares no logic with the Spark code.
"""

from holdfast.schema import RECORD_SCHEMA, SUBSCRIBER_SPEC

CATEGORICALS = SUBSCRIBER_SPEC.categoricals
NUMERICS = SUBSCRIBER_SPEC.numerics
FEATURES = SUBSCRIBER_SPEC.features
RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)


def integer_in(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS INT) END"


def decimal_in(text: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def round_half_up(expr: str, scale: int = 4) -> str:
    """Return SQL that rounds a double half up, using its shortest decimal representation."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 22), {scale})"


def fill_with_zero(column: str) -> str:
    return f"CASE WHEN {column} IS NULL OR isnan({column}::DOUBLE) THEN 0 ELSE {column} END"


def unpivot_categoricals(table: str, id_columns: str) -> str:
    """Return a subquery unpivoting categoricals to ``feature, category``, with nulls as 'No'."""
    values = ", ".join(f"coalesce({name}, 'No')" for name in CATEGORICALS)
    return f"""(
        SELECT {id_columns}, unnest({list(CATEGORICALS)}) AS feature, unnest([{values}]) AS category
        FROM {table})"""


def unpivot_numerics(table: str, id_columns: str) -> str:
    """Return a subquery unpivoting numeric features to ``feature, number``."""
    values = ", ".join(f"{name}::DOUBLE" for name in NUMERICS)
    return f"""(
        SELECT {id_columns}, unnest({list(NUMERICS)}) AS feature, unnest([{values}]) AS number
        FROM {table})"""


def roc_auc_sql(table: str, group_keys: str, score_expr: str) -> str:
    """Return a subquery for ROC AUC per group, using the rank-sum formula with ties averaged."""
    return f"""(
        SELECT {group_keys},
               (sum(mean_rank * label) - sum(label) * (sum(label) + 1) / 2)
                   / nullif(sum(label) * sum(1 - label), 0) AS auc
        FROM (SELECT {group_keys}, label,
                     rank() OVER (PARTITION BY {group_keys} ORDER BY {score_expr})
                         + (count(*) OVER (PARTITION BY {group_keys}, {score_expr}) - 1) / 2 AS mean_rank
              FROM {table})
        GROUP BY {group_keys})"""


def filled_records_sql(table: str) -> str:
    """Return a query that imputes unlabelled records as scoring does and adds ``row_no``."""
    fill_exprs = [
        f"coalesce({name}, 'No') AS {name}" for name in ("customer_id", *CATEGORICALS)
    ]
    fill_exprs += [f"{fill_with_zero(name)} AS {name}" for name in NUMERICS]
    return f"SELECT * REPLACE ({', '.join(fill_exprs)}), row_number() OVER () AS row_no FROM {table}"


LABEL = "CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END::DOUBLE"
BUCKET = "(('0x' || substr(md5(coalesce(customer_id, '')), 1, 8))::BIGINT % 100)::INT"
FOLD = "(('0x' || substr(md5(coalesce(customer_id, '')), 9, 8))::BIGINT % 5)::INT"
IS_TRAIN = f"{BUCKET} < 80"
SPLIT_SIDE = f"CASE WHEN {IS_TRAIN} THEN 'train' ELSE 'test' END"
PARSED_TOTAL_CHARGES = decimal_in("trim(total_charges, ' ')")

LOWER_MEDIAN = f"""(
    SELECT total FROM (SELECT {PARSED_TOTAL_CHARGES} AS total FROM subscribers) WHERE total IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY total) = (count(*) OVER () + 1) // 2)"""

# Defines ``cleaned``: the extract, imputed and labelled for training.
CLEANED_CTE = f"""cleaned AS (
    SELECT * EXCLUDE (churn) REPLACE (
               {", ".join(f"coalesce({name}, 'No') AS {name}" for name in CATEGORICALS)},
               {fill_with_zero("senior_citizen")} AS senior_citizen,
               {fill_with_zero("tenure")} AS tenure,
               {fill_with_zero("monthly_charges")} AS monthly_charges,
               coalesce({PARSED_TOTAL_CHARGES}, {LOWER_MEDIAN}, 0) AS total_charges),
           {LABEL} AS label
    FROM subscribers)"""

# Requires a ``records`` CTE. Defines ``visits`` (every node on a record's decision paths) and
# ``forest_scored`` (the records with the forest's predicted probability ``p``).
FOREST_TRAVERSAL_CTE = f"""facts AS MATERIALIZED (
    SELECT * FROM {unpivot_categoricals("records", "row_no")}
    UNION ALL BY NAME
    SELECT * FROM {unpivot_numerics("records", "row_no")}),
walk(row_no, node_id) AS (
    SELECT row_no, unnest((SELECT list(node_id) FROM model_nodes WHERE node_depth = 0))
    FROM records
    UNION ALL
    SELECT walk.row_no,
           CASE WHEN facts.category = node.category OR facts.number > node.threshold
                THEN node.right_id ELSE node.left_id END
    FROM walk
    JOIN model_nodes AS node USING (node_id)
    JOIN facts ON facts.row_no = walk.row_no AND facts.feature = node.feature),
visits AS NOT MATERIALIZED (
    SELECT row_no, tree_id, node_depth, churn_weight / (retain_weight + churn_weight) AS share
    FROM walk JOIN model_nodes USING (node_id)),
forest_scored AS (
    SELECT * FROM records JOIN (
        SELECT row_no, avg(share) AS p
        FROM (SELECT row_no, arg_max(share, node_depth) AS share
              FROM visits GROUP BY row_no, tree_id)
        GROUP BY row_no) USING (row_no))"""

# The three risk columns derived from the unrounded probability ``p``.
RISK_COLUMNS = f"""{round_half_up("p")}::DOUBLE AS churn_probability,
       CASE WHEN p > 0.5 THEN 'WILL CHURN' ELSE 'WILL RETAIN' END AS churn_prediction,
       CASE WHEN {round_half_up("p")} >= 0.75 THEN 'HIGH RISK'
            WHEN {round_half_up("p")} >= 0.5 THEN 'MEDIUM RISK' ELSE 'LOW RISK' END AS risk_tier"""

SCORED_COLUMNS = (
    f"customer_id, tenure, contract, monthly_charges, internet_service, {RISK_COLUMNS}"
)

# Defines ``counted`` (complete scores with a known customer ID) and ``latest`` (one per customer).
CUSTOMER_SCORES_CTE = """counted AS (
    SELECT * FROM score_log
    WHERE customer_id <> 'No' AND processed_at IS NOT NULL
      AND churn_probability IS NOT NULL AND risk_tier IS NOT NULL),
latest AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY processed_at DESC, churn_probability DESC, risk_tier) = 1)"""


def utc_date(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"
