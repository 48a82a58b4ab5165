"""Permutation importance, which avoids the bias of impurity importance towards numeric features."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    lag,
    lead,
    lit,
    md5,
    octet_length,
    posexplode,
    row_number,
    unhex,
    when,
)

from holdfast.models.forest import Forest
from holdfast.models.store import Model
from holdfast.operators.lookup import MAX_INLINE_BYTES, MAX_INLINE_CATEGORIES
from holdfast.operators.metrics import evaluate_rounded_scores
from holdfast.operators.ordering import rank_rows
from holdfast.sources.tables import create_small_df

_NO_FEATURE = -1

# Consecutive rows per window block. Must be even so that no pair is split across blocks.
_BLOCK_ROWS = 128


def _with_donors(numbered: DataFrame, features: list[str], n_rows: int) -> DataFrame:
    """Add ``_donor_<name>`` features from the row offset by half the row count, in one shuffle.

    Interleaving the two halves (indices 0, 3, 1, 4, 2, 5) puts each row next to its donor. With an
    even row count, each pair swaps values. With an odd count, each row uses the previous row, and
    the first wraps around to the last. Each block therefore needs only one preceding overlap row.
    """
    row_idx = col("_place")
    position = col("_seat")
    midpoint = n_rows - n_rows // 2
    interleaved = when(row_idx < midpoint, 2 * row_idx).otherwise(
        2 * (row_idx - midpoint) + 1
    )
    next_position = (position + 1) % max(n_rows, 1)
    block, next_block = (floor(pos / _BLOCK_ROWS) for pos in (position, next_position))
    blocks = when(next_position % _BLOCK_ROWS == 0, array(block, next_block)).otherwise(
        array(block)
    )
    block_window = Window.partitionBy("_block").orderBy(desc("_borrowed"), position)

    def get_donor_value(name: str) -> Column:
        prev_value = lag(name).over(block_window)
        next_value = lead(name).over(block_window)
        return (
            prev_value
            if n_rows % 2
            else when(position % 2 == 0, next_value).otherwise(prev_value)
        )

    # Rows are exploded before scoring, so keep this small shuffle from being coalesced.
    n_partitions = int(numbered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        numbered.withColumn("_seat", interleaved)
        .select("*", posexplode(blocks).alias("_borrowed", "_block"))
        .repartition(n_partitions, "_block")
        .withColumns({f"_donor_{name}": get_donor_value(name) for name in features})
        .filter(col("_borrowed") == 0)
        .drop("_seat", "_borrowed", "_block")
    )


def _get_small_vocabularies(rows: DataFrame, model: Model) -> dict[str, Column]:
    """Return a forest's split categories as an array per string feature, if small enough to inline."""
    if not isinstance(model, Forest):
        return {}
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    categories = collect_list("category")
    n_bytes = F.sum(octet_length("category"))
    can_inline = (count("*") <= MAX_INLINE_CATEGORIES) & (n_bytes <= MAX_INLINE_BYTES)
    splits = (
        model.nodes.filter(col("feature").isin(string_cols))
        .select("feature", "category")
        .dropna()
    )
    vocabularies = (
        splits.distinct().groupBy("feature").agg(when(can_inline, categories)).collect()
    )
    return {name: lit(vocabulary) for name, vocabulary in vocabularies if vocabulary}


def _permute_features(rows: DataFrame, model: Model, n_rows: int) -> DataFrame:
    """Explode each row into a baseline and one copy per feature, using that feature's donor value.

    Strings are expensive to shuffle, so ``feature_no`` is the feature's index in the model's spec,
    and ranked rows encode categories as indices into a small vocabulary. Out-of-vocabulary values
    decode to null, which takes the left branch at every split just as the original value would.
    """
    features = [name for name in rows.columns if name in model.spec.features]
    # The binary hash has the same sort order as its hex string.
    id_hash = unhex(md5(coalesce(col(model.spec.id_column).cast("string"), lit(""))))
    columns = ["_id_hash", *features, "label"]
    numbered = rank_rows(
        rows.withColumn("_id_hash", id_hash).select(columns), columns, "_place", 0
    )

    encoded_cols, decoded_cols = {}, {}
    for name, vocabulary in _get_small_vocabularies(numbered, model).items():
        encoded_cols[name] = array_position(vocabulary, col(name)).cast("int")
        decoded_cols[name] = get(vocabulary, col(name) - 1)
    feature_indices = {name: model.spec.features.index(name) for name in features}
    permuted_cols = {
        name: when(col("feature_no") == index, col(f"_donor_{name}")).otherwise(
            col(name)
        )
        for name, index in feature_indices.items()
    }
    return (
        _with_donors(numbered.withColumns(encoded_cols), features, n_rows)
        .withColumn(
            "feature_no", explode(lit([_NO_FEATURE, *feature_indices.values()]))
        )
        .withColumns(permuted_cols)
        .withColumns(decoded_cols)
        .select("feature_no", *features, "label")
    )


def permutation_importance(rows: DataFrame, model: Model) -> DataFrame:
    """Rank features by the drop in ROC AUC on cleaned, labelled rows when each is permuted.

    Rows are sorted by a hash of their id and then by their values, so the permutation is the same
    on any cluster. AUC is null if a class is absent; ties and nulls are ordered by feature name.
    """
    n_rows = rows.count()
    scored_df = model.score(_permute_features(rows, model, n_rows))
    metrics_df = evaluate_rounded_scores(scored_df, ["feature_no"])
    aucs = dict(metrics_df.select("feature_no", "auc").collect())
    features = model.spec.features
    importance_df = create_small_df(
        rows.sparkSession,
        [
            (name, n_rows, aucs.get(_NO_FEATURE), aucs.get(i))
            for i, name in enumerate(features)
        ],
        "feature string, n_rows long, baseline_auc double, shuffled_auc double",
    ).withColumn("importance", col("baseline_auc") - col("shuffled_auc"))
    rank = row_number().over(Window.orderBy(desc("importance"), "feature"))
    return importance_df.select(
        "feature", rank.alias("importance_rank"), *importance_df.columns[1:]
    )
