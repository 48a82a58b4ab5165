"""A fitted forest, stored as a queryable node table and used to score records."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    least,
    lit,
    map_from_arrays,
    octet_length,
    posexplode_outer,
    row_number,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from holdfast.functions.numbers import ratio_or_zero
from holdfast.models import tree_walk
from holdfast.models.tree_walk import sum_effects, sum_shares
from holdfast.schema import SUBSCRIBER_SPEC, FeatureSpec
from holdfast.sources.storage import materialize
from holdfast.sources.tables import require_columns, create_small_df

cloudpickle.register_pickle_by_value(tree_walk)

# Broadcast size limits per shard and per forest, and the size of a node excluding its category.
MAX_SHARD_BYTES = 2**28
MAX_FOREST_BYTES = 2**31
_NODE_BYTES = 80

_SUMS = "_sums"


class ForestLimits(NamedTuple):
    """Limits that define a sub-forest: the first ``num_trees`` trees, truncated at ``max_depth``."""

    num_trees: int
    max_depth: int


@dataclass(frozen=True)
class _Shard:
    """A contiguous range of whole trees that is small enough to broadcast."""

    trees: Broadcast
    features: tuple[str, ...]
    first_tree: int
    n_trees: int
    depth: int

    def share_sums(self, cuts: Sequence[ForestLimits]) -> Column:
        """Return an array of this shard's summed churn probabilities, one per sub-forest."""
        shard_cuts = [(cut.num_trees - self.first_tree, cut.max_depth) for cut in cuts]
        return self._walk(partial(sum_shares, cuts=shard_cuts), self.features)

    def effect_sums(self, features: Sequence[str]) -> Column:
        """Return an array of this shard's summed contributions, one per feature."""
        return self._walk(sum_effects, features)

    def _walk(self, sum_fn: Callable[..., pa.Array], features: Sequence[str]) -> Column:
        trees = self.trees
        # Even if no tree has a split, the UDF needs an input column to determine the batch size.
        names, inputs = (features, features) if features else ([""], [lit(0)])

        @arrow_udf("array<double>")
        def walk_trees(*columns: pa.Array) -> pa.Array:
            return sum_fn(trees.value, dict(zip(names, columns)))

        # The UDF is deterministic. Marking it otherwise stops the optimizer from inlining it into
        # filters, which would evaluate it twice and make planning time exponential in its inputs.
        return walk_trees.asNondeterministic()(*inputs)


class Forest:
    """Trees stored in a ``NODE_SCHEMA`` table, optionally with the slot layout used in training.

    Splits reference columns and categories by name, so records are scored without encoding. A
    record goes right if its value equals the category or exceeds the threshold, and left otherwise.
    Traversal stops at a node with no feature or no child on that side.
    """

    def __init__(
        self,
        nodes: DataFrame,
        slots: DataFrame | None = None,
        spec: FeatureSpec = SUBSCRIBER_SPEC,
    ) -> None:
        self.nodes = nodes
        self.slots = slots
        self.spec = spec

    def tables(self) -> dict[str, DataFrame]:
        return {"nodes": self.nodes} | (
            {} if self.slots is None else {"slots": self.slots}
        )

    def score(self, records: DataFrame) -> DataFrame:
        """Add the mean (``churn_probability``) and sum (``raw_churn``) of per-tree probabilities."""
        full_limits = ForestLimits(
            self.n_trees, max(shard.depth for shard in self._shards)
        )
        total = get(_SUMS, 0)
        return (
            self._with_sums(records, lambda shard: shard.share_sums([full_limits]))
            .withColumns(
                {"churn_probability": total / self.n_trees, "raw_churn": total}
            )
            .drop(_SUMS)
        )

    def score_by_cut(self, rows: DataFrame, cuts: Sequence[ForestLimits]) -> DataFrame:
        """Return ``label, num_trees, max_depth, churn_probability`` per labelled row and sub-forest.

        All sub-forests in ``cuts`` are scored in a single traversal.
        """
        limit_columns = [
            get(expr(f"array({', '.join(map(str, values))})"), "cut_no").alias(field)
            for field, values in zip(ForestLimits._fields, zip(*cuts))
        ]
        n_trees_used = least("num_trees", lit(self.n_trees))
        return (
            self._with_sums(rows, lambda shard: shard.share_sums(cuts))
            .select(
                "label", posexplode_outer(_SUMS).alias("cut_no", "churn_probability")
            )
            .select("label", *limit_columns, "churn_probability")
            .withColumn("churn_probability", col("churn_probability") / n_trees_used)
        )

    def explain(self, records: DataFrame) -> DataFrame:
        """Add ``effects``, a map of each split feature's contribution to the churn probability.

        The change in probability at each split on the decision path is attributed to that split's
        feature. The contributions plus the mean root probability equal the predicted probability.
        """
        features = self.tested_features or self.spec.features[:1]
        n_trees = self.n_trees
        means = transform(_SUMS, lambda total: total / n_trees)
        return (
            self._with_sums(records, lambda shard: shard.effect_sums(features))
            .withColumn("effects", map_from_arrays(lit(list(features)), means))
            .drop(_SUMS)
        )

    def _with_sums(
        self, records: DataFrame, get_shard_sums: Callable[[_Shard], Column]
    ) -> DataFrame:
        """Add a column with the element-wise sum of the per-shard arrays."""
        require_columns(records, self.tested_features, "the input of the forest")
        first_shard, *remaining_shards = self._shards
        scored = records.withColumn(_SUMS, get_shard_sums(first_shard))
        for shard in remaining_shards:
            if not scored.isStreaming:
                # Materialize between shards so that workers hold only one in memory at a time.
                scored = materialize(scored)
            scored = (
                scored.withColumn("_more", get_shard_sums(shard))
                .withColumn(_SUMS, zip_with(_SUMS, "_more", lambda a, b: a + b))
                .drop("_more")
            )
        return scored

    def importance(self) -> DataFrame:
        """Rank all features by mean weighted decrease in impurity, normalised per tree.

        Categorical splits are attributed to their source column, regardless of category.
        """
        weighted_gain = col("gain") * (col("retain_weight") + col("churn_weight"))
        tree_window = Window.partitionBy("tree_id")
        global_window = Window.partitionBy()
        tree_importances = (
            self.nodes.filter(col("feature").isNotNull())
            .groupBy("tree_id", "feature")
            .agg(F.sum(weighted_gain).alias("worth"), count("*").alias("n_splits"))
            .select(
                "feature",
                try_divide("worth", F.sum("worth").over(tree_window)).alias("credit"),
                "n_splits",
                (col("feature") == F.min("feature").over(tree_window)).alias(
                    "stands_for_tree"
                ),
            )
        )
        zero_importances = create_small_df(
            self.nodes.sparkSession,
            [(feature, 0.0, 0, False) for feature in self.spec.features],
            tree_importances.schema,
        )
        n_split_trees = F.sum(count_if("stands_for_tree")).over(global_window)
        rank = row_number().over(global_window.orderBy(desc("importance"), "feature"))
        return (
            tree_importances.unionByName(zero_importances)
            .groupBy("feature")
            .agg(
                ratio_or_zero(F.sum("credit"), n_split_trees).alias("importance"),
                F.sum("n_splits").alias("n_splits"),
            )
            .select("feature", rank.alias("importance_rank"), "importance", "n_splits")
        )

    def top_features(self, k: int = 10) -> DataFrame:
        ranked = self.importance().select("importance_rank", "feature", "importance")
        return ranked.orderBy("importance_rank").limit(k)

    def release(self) -> None:
        """Destroy the broadcast trees. Previously scored DataFrames can no longer be evaluated."""
        for shard in vars(self).pop("_shards", []):
            shard.trees.destroy()

    @property
    def n_trees(self) -> int:
        return sum(shard.n_trees for shard in self._shards)

    @property
    def tested_features(self) -> list[str]:
        return sorted({feature for shard in self._shards for feature in shard.features})

    @cached_property
    def _shards(self) -> list[_Shard]:
        is_split = col("feature").isNotNull()
        nodes = self.nodes.withColumns(
            {
                "left_id": when(is_split, col("left_id")),
                "right_id": when(is_split, col("right_id")),
                "churn_share": expr("churn_weight / (retain_weight + churn_weight)"),
            }
        ).select(*tree_walk.NODE_COLUMNS)

        shards, first_tree = [], 0
        for first_id, last_id in self._tree_id_ranges():
            shard_nodes = nodes.filter(col("tree_id").between(first_id, last_id))
            packed = tree_walk.pack_trees(shard_nodes.toArrow())
            shard = _Shard(
                trees=nodes.sparkSession.sparkContext.broadcast(packed),
                features=tuple(sorted({feature for feature, _ in packed["tests"]})),
                first_tree=first_tree,
                n_trees=len(packed["roots"]),
                depth=packed["depth"],
            )
            shards.append(shard)
            first_tree += shard.n_trees
        return shards

    def _tree_id_ranges(self) -> list[tuple[int, int]]:
        """Partition the trees into contiguous id ranges of at most ``MAX_SHARD_BYTES`` each."""
        tree_bytes = F.sum(zeroifnull(octet_length("category")) + _NODE_BYTES)
        bytes_by_tree = dict(self.nodes.groupBy("tree_id").agg(tree_bytes).collect())
        if (total_bytes := sum(bytes_by_tree.values())) > MAX_FOREST_BYTES:
            raise ValueError(
                f"the forest is too large to broadcast: {total_bytes:,} bytes"
            )
        ranges, remaining_bytes = [], 0
        for tree_id, n_bytes in sorted(bytes_by_tree.items()):
            if n_bytes > MAX_SHARD_BYTES:
                raise ValueError(
                    f"tree {tree_id} is too large to broadcast: {n_bytes:,} bytes"
                )
            if n_bytes > remaining_bytes:
                ranges.append((tree_id, tree_id))
                remaining_bytes = MAX_SHARD_BYTES
            ranges[-1] = (ranges[-1][0], tree_id)
            remaining_bytes -= n_bytes
        if not ranges:
            raise ValueError("the forest has no trees")
        return ranges
