"""Multinomial naive Bayes baseline, fitted with one aggregation and scored with lookups.

The model depends only on sums per feature slot and class. These sums are additive across folds,
so cross-validation fits all of its models in a single pass and scores them in a second.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    ln,
    sequence,
    signum,
    struct,
    when,
)

from holdfast.operators.encoding import assign_slot_indices
from holdfast.operators.lookup import FeatureLookup
from holdfast.operators.metrics import evaluate
from holdfast.operators.splitting import FOLDS, fold_number
from holdfast.schema import SUBSCRIBER_SPEC, FeatureSpec
from holdfast.sources.storage import materialize
from holdfast.sources.tables import require_columns

SMOOTHING = 1.0

_LABELS = {"retain": 0.0, "churn": 1.0}
_PRIOR = "_prior"


class NaiveBayes:
    """A fitted naive Bayes model, stored as a DataFrame with one row per feature slot.

    Its columns are ``feature, category, n_rows`` and, for each of ``retain`` and ``churn``, a
    struct of ``class_rows, slot_sum, log_prior, log_likelihood``.
    """

    def __init__(self, slots: DataFrame, spec: FeatureSpec = SUBSCRIBER_SPEC) -> None:
        self.slots = slots
        self.spec = spec

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        spec: FeatureSpec = SUBSCRIBER_SPEC,
        smoothing: float = SMOOTHING,
    ) -> "NaiveBayes":
        slot_sums = _slot_sums(train_df.withColumn("fold_no", lit(0)), spec)
        return cls(_estimate_parameters(slot_sums, smoothing).drop("fold_no"), spec)

    def tables(self) -> dict[str, DataFrame]:
        return {"slots": self.slots}

    def parameters(self) -> DataFrame:
        """Return the model parameters, with one row per slot and label seen in training."""
        class_structs = [
            struct(lit(label).alias("label"), f"{name}.*")
            for name, label in _LABELS.items()
        ]
        return (
            assign_slot_indices(self.slots, self.spec)
            .select("slot_no", "feature", "category", inline(array(*class_structs)))
            .filter(col("class_rows") > 0)
            .select(
                "label",
                "slot_no",
                "feature",
                "category",
                "slot_sum",
                "log_prior",
                "log_likelihood",
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the log joint probabilities ``raw_retain, raw_churn`` and ``churn_probability``."""
        return _score(df, self._lookup, self.spec)

    @cached_property
    def _lookup(self) -> FeatureLookup:
        return FeatureLookup(_log_terms(self.slots, self.spec))


def cross_validate(
    train_df: DataFrame,
    n_folds: int = FOLDS,
    spec: FeatureSpec = SUBSCRIBER_SPEC,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return one row of metrics per fold, using the slots and model fitted on the other folds."""
    df = train_df.withColumn("fold_no", fold_number(n_folds, spec))
    other_folds = array_remove(sequence(lit(0), lit(n_folds - 1)), col("fold_no"))
    fold_sums = _slot_sums(df, spec)
    keys = ["fold_no", "feature", "category"]
    models = _estimate_parameters(
        fold_sums.withColumn("fold_no", explode(other_folds))
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in fold_sums.columns if name not in keys]
        ),
        smoothing,
    )

    fold_values = [
        expr(f"max(value) FILTER (WHERE fold_no = {i})") for i in range(n_folds)
    ]
    grouped_terms = _log_terms(models, spec).groupBy("feature", "category")
    lookup = FeatureLookup(grouped_terms.agg(array(*fold_values).alias("value")))
    scored_df = _score(df, lookup, spec, model_no="fold_no")

    fold_sizes = models.groupBy("fold_no").agg(
        F.max("n_rows").alias("n_fit"), count("category").alias("n_categories")
    )
    return (
        train_df.sparkSession.range(n_folds)
        .select(col("id").cast("int").alias("fold_no"))
        .join(broadcast(fold_sizes), "fold_no", "left")
        .join(
            broadcast(evaluate(scored_df, ["fold_no"], "raw_churn")), "fold_no", "left"
        )
        .fillna(0, ["n_fit", "n_rows", "n_categories"])
        .select(
            "fold_no",
            "n_fit",
            col("n_rows").alias("n_validation"),
            (col("n_categories") + len(spec.numerics)).cast("int").alias("n_slots"),
            "auc",
            "accuracy",
        )
    )


def _nonnegative_value_sql(name: str) -> str:
    """Build a SQL expression that replaces a column's negative and infinite values with 0."""
    return f"IF(`{name}` > 0 AND `{name}` < double('inf'), double(`{name}`), 0D)"


def _slot_sums(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Count rows and sum feature values per ``fold_no``, slot and class."""
    slot_exprs = [f"'{name}', `{name}`, 1D" for name in spec.categoricals]
    slot_exprs += [
        f"'{name}', string(NULL), {_nonnegative_value_sql(name)}"
        for name in spec.numerics
    ]
    unpivoted_df = df.selectExpr(
        "fold_no",
        "label",
        f"stack({len(slot_exprs)}, {', '.join(slot_exprs)}) AS (feature, category, value)",
    )
    agg_exprs = []
    for name, label in _LABELS.items():
        in_class = col("label") == label
        agg_exprs.append(count_if(in_class).alias(f"{name}_rows"))
        agg_exprs.append(
            F.sum(when(in_class, col("value")).otherwise(0.0)).alias(f"{name}_sum")
        )
    return unpivoted_df.groupBy("fold_no", "feature", "category").agg(*agg_exprs)


def _estimate_parameters(slot_sums: DataFrame, smoothing: float) -> DataFrame:
    """Estimate smoothed model parameters for each ``fold_no``."""
    slot_sums = materialize(slot_sums)
    # Numeric slots count every row, so a class's maximum row count is the class size.
    agg_exprs = [count("*").alias("n_slots")]
    for name in _LABELS:
        agg_exprs.append(F.max(f"{name}_rows").alias(f"{name}_size"))
        agg_exprs.append(F.sum(f"{name}_sum").alias(f"{name}_total"))
    fold_totals = slot_sums.groupBy("fold_no").agg(*agg_exprs)

    class_sizes = [col(f"{name}_size") for name in _LABELS]
    smoothed_row_count = sum(size + signum(size) * smoothing for size in class_sizes)

    def build_class_parameters(name: str) -> Column:
        size = col(f"{name}_size")
        slot_sum = col(f"{name}_sum")
        smoothed_total = col(f"{name}_total") + col("n_slots") * smoothing
        return struct(
            size.alias("class_rows"),
            slot_sum.alias("slot_sum"),
            ln((size + smoothing) / smoothed_row_count).alias("log_prior"),
            ln((slot_sum + smoothing) / smoothed_total).alias("log_likelihood"),
        ).alias(name)

    return materialize(
        slot_sums.join(broadcast(fold_totals), "fold_no").select(
            "fold_no",
            "feature",
            "category",
            (col("retain_rows") + col("churn_rows")).alias("n_rows"),
            *map(build_class_parameters, _LABELS),
        )
    )


def _log_terms(slots: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add per-class log likelihoods as ``value`` and append the log priors as an extra slot."""

    def build_class_struct(field: str) -> Column:
        return struct(*[col(f"{name}.{field}").alias(name) for name in _LABELS])

    priors = slots.filter(col("feature") == spec.numerics[0]).withColumns(
        {"feature": lit(_PRIOR), "value": build_class_struct("log_prior")}
    )
    return slots.withColumn("value", build_class_struct("log_likelihood")).unionByName(
        priors
    )


def _score(
    df: DataFrame, lookup: FeatureLookup, spec: FeatureSpec, model_no: str | None = None
) -> DataFrame:
    """Score rows. With multiple models, lookup values are arrays indexed by column ``model_no``."""
    require_columns(df, spec.features, "the input of naive Bayes")
    term_cols = {name: f"_term_{i}" for i, name in enumerate((_PRIOR, *spec.features))}
    constants = {
        term_cols[name]: lookup.constant(name) for name in (_PRIOR, *spec.numerics)
    }
    terms_df = lookup.attach(df, {name: term_cols[name] for name in spec.categoricals})
    terms_df = terms_df.withColumns(constants)
    if model_no:
        terms_df = terms_df.withColumns(
            {name: get(name, model_no) for name in term_cols.values()}
        )

    def log_joint_sql(label: str) -> str:
        terms = [f"{term_cols[_PRIOR]}.{label}"]
        terms += [
            f"coalesce({term_cols[name]}.{label}, 0D)" for name in spec.categoricals
        ]
        terms += [
            f"{_nonnegative_value_sql(name)} * {term_cols[name]}.{label}"
            for name in spec.numerics
        ]
        return " + ".join(terms)

    # Wrap the long sums in a single-row generator so they are evaluated once. As plain columns, the
    # optimizer would inline them into a downstream filter at every reference to the probability.
    scores_sql = f"stack(1, {log_joint_sql('retain')}, {log_joint_sql('churn')}) AS (raw_retain, raw_churn)"
    return (
        terms_df.selectExpr("*", scores_sql)
        .drop(*term_cols.values())
        .withColumn("churn_probability", expr("1 / (1 + exp(raw_retain - raw_churn))"))
    )
