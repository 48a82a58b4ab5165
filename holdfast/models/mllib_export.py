"""Export a forest as a saved MLlib pipeline that runs without this library."""

import json
import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    every,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from holdfast.functions.risk import predicted_label
from holdfast.models.forest import Forest
from holdfast.sources.storage import Location, new_scratch_path
from holdfast.sources.tables import create_small_df

_PIPELINE_PARTS = {"metadata", "stages"}

# Indicators may expand the categorical features to this many vector slots. With many more, Spark's
# generated encoding code becomes too large for the JVM to compile.
MAX_CATEGORY_SLOTS = 48

Indicator = tuple[str, str]


def _get_split_categories(forest: Forest) -> tuple[list[str], list[str]]:
    """Return the categorical features used in splits and one category list shared by all of them."""
    splits = forest.nodes.filter(col("category").isNotNull())
    features, categories = splits.agg(
        collect_set("feature"), collect_set("category")
    ).first()
    return sorted(features), sorted(categories)


def _select_indicators(forest: Forest, categoricals: list[str]) -> list[Indicator]:
    """Select the (feature, category) pairs to encode as indicators instead of string indexes.

    MLlib tests an index with a lookup in a set of boxed numbers, but an indicator with a simple
    comparison. Low-cardinality features take priority. Features with a null-category split are skipped.
    """
    feature_categories = (
        forest.nodes.filter(col("feature").isin(categoricals))
        .groupBy("feature")
        .agg(collect_set("category"), every(isnotnull("category")).alias("all_named"))
        .filter("all_named")
        .collect()
    )
    indicators = []
    remaining_slots = MAX_CATEGORY_SLOTS - len(categoricals)
    for feature, categories, _ in sorted(
        feature_categories, key=lambda row: (len(row[1]), row.feature)
    ):
        remaining_slots -= len(categories) - 1
        if remaining_slots >= 0:
            indicators += [(feature, category) for category in categories]
    return sorted(indicators)


def _build_indicator_stage(
    indicators: list[Indicator], output_cols: list[str]
) -> SQLTransformer:
    """Build a stage that adds one column per indicator: -1 on a match, otherwise 1.

    Zeros would make the vector sparse and slow to read. Categories are hex-encoded so that they
    need no SQL escaping.
    """
    expressions = [
        f"IF(string(`{feature}`) = string(X'{category.encode().hex()}'), -1D, 1D) AS `{name}`"
        for (feature, category), name in zip(indicators, output_cols)
    ]
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")


def _saved_nodes(
    forest: Forest,
    indexed_features: list[str],
    categories: list[str],
    indicators: list[Indicator],
) -> DataFrame:
    """Convert nodes to MLlib's saved format: numbered per tree, with children after their parent.

    A matching index or indicator goes left, so the children of categorical splits are swapped.
    MLlib requires an operand and two children at every split. A missing operand defaults to
    infinity, and each split is followed by a placeholder leaf with the same weights, which replaces
    any missing child. Unreachable nodes are dropped on load.
    """
    spark = forest.nodes.sparkSession
    slots = [*indexed_features, *forest.spec.numerics]
    category_indexes = create_small_df(
        spark, enumerate(categories), "index int, category string"
    )
    indicator_pairs = lit([list(indicator) for indicator in indicators]).cast(
        "array<array<string>>"
    )
    indicator_position = array_position(indicator_pairs, array("feature", "category"))
    has_indicator = indicator_position > 0
    position = array_position(lit(slots), col("feature"))
    slot = (
        when(has_indicator, len(slots) + indicator_position)
        .otherwise(position)
        .cast("int")
        - 1
    )
    is_continuous = has_indicator | isnull("category")

    level_order = Window.partitionBy("tree_id").orderBy("node_depth", "node_id")
    splits_before = count("feature").over(
        level_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    mllib_id = row_number().over(level_order) - 1 + splits_before.cast("int")
    numbered_nodes = forest.nodes.withColumn("id", mllib_id)
    id_mapping = numbered_nodes.select("node_id", "id")
    is_split = col("feature").isNotNull()
    placeholder_id = col("id") + 1
    placeholder_leaves = numbered_nodes.filter(is_split).select(
        "tree_id", placeholder_id.alias("id"), "retain_weight", "churn_weight"
    )
    roots = forest.nodes.filter("node_depth = 0").select(
        "tree_id", (row_number().over(Window.orderBy("tree_id")) - 1).alias("treeID")
    )

    def get_child_id(numeric_side: str, categorical_side: str) -> Column:
        child_id = when(isnull("category"), col(numeric_side)).otherwise(
            col(categorical_side)
        )
        return when(is_split, coalesce(child_id, placeholder_id)).otherwise(-1)

    churn_rate = col("churn_weight") / (col("retain_weight") + col("churn_weight"))
    operands = array(
        coalesce(when(has_indicator, 0.0), "index", "threshold", lit(math.inf))
    )
    node = struct(
        "id",
        predicted_label(churn_rate).alias("prediction"),
        (2 * churn_rate * (1 - churn_rate)).alias("impurity"),
        array("retain_weight", "churn_weight").alias("impurityStats"),
        lit(-1).cast("long").alias("rawCount"),
        zeroifnull("gain").alias("gain"),
        get_child_id("left", "right").alias("leftChild"),
        get_child_id("right", "left").alias("rightChild"),
        struct(
            coalesce(slot, lit(-1)).alias("featureIndex"),
            operands.alias("leftCategoriesOrThreshold"),
            when(is_continuous, -1)
            .otherwise(len(categories) + 1)
            .alias("numCategories"),
        ).alias("split"),
    )
    return (
        numbered_nodes.unionByName(placeholder_leaves, allowMissingColumns=True)
        .join(id_mapping.toDF("left_id", "left"), "left_id", "left")
        .join(id_mapping.toDF("right_id", "right"), "right_id", "left")
        .join(category_indexes, "category", "left")
        .join(roots, "tree_id")
        .select("treeID", node.alias("nodeData"))
    )


def _as_pipeline(forest: Forest) -> PipelineModel:
    """Build the pipeline via a temporary saved model, the only way MLlib accepts existing nodes."""
    # Counting the trees also checks that the forest is small enough for one process.
    spark = forest.nodes.sparkSession
    n_trees = forest.n_trees
    categoricals, categories = _get_split_categories(forest)
    indicators = _select_indicators(forest, categoricals)
    indexed_features = sorted(
        set(categoricals) - {feature for feature, _ in indicators}
    )
    index_cols = [f"{feature}_index" for feature in indexed_features]
    indicator_cols = [
        f"{feature}_flag_{i}" for i, (feature, _) in enumerate(indicators)
    ]
    slots = [*index_cols, *forest.spec.numerics, *indicator_cols]

    def build_metadata(model_type: str, uid: str, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        }
        header |= {"uid": uid, "timestamp": 0, "sparkVersion": spark.version}
        parameters = {"impurity": "gini"} | ({"numTrees": n_trees} if sizes else {})
        return json.dumps(
            header | sizes | {"paramMap": parameters, "defaultParamMap": {}}
        )

    shape = {"numFeatures": len(slots), "numClasses": 2, "numTrees": n_trees}
    tree_rows = [
        (i, build_metadata("DecisionTree", f"tree_{i}"), 1.0) for i in range(n_trees)
    ]
    staging_dir = Location(spark, new_scratch_path(spark, "forest")).create_folder()
    try:
        (staging_dir / "metadata/part-00000").create_text(
            build_metadata("RandomForest", "forest", **shape)
        )
        tree_metadata = create_small_df(
            spark, tree_rows, "treeID int, metadata string, weights double"
        )
        tree_metadata.coalesce(1).write.parquet(f"{staging_dir.path}/treesMetadata")
        _saved_nodes(forest, indexed_features, categories, indicators).write.parquet(
            f"{staging_dir.path}/data"
        )
        classifier = RandomForestClassificationModel.load(staging_dir.path)
    finally:
        staging_dir.remove()

    stages = [VectorAssembler(inputCols=slots, outputCol="features"), classifier]
    if indicators:
        stages = [_build_indicator_stage(indicators, indicator_cols), *stages]
    if not indexed_features:
        return PipelineModel(stages)
    labels = [categories] * len(indexed_features)
    indexer = StringIndexerModel.from_arrays_of_labels(
        labels, indexed_features, index_cols, "keep"
    )
    return PipelineModel([indexer, *stages])


def export_pipeline(forest: Forest, path: str) -> None:
    """Save a pipeline that scores imputed features. Only an existing pipeline may be overwritten."""
    target = Location(forest.nodes.sparkSession, path)
    if target.is_file() or not _PIPELINE_PARTS.issuperset(target.child_names()):
        raise FileExistsError(
            f"{path} holds more than a pipeline; choose another output path"
        )
    _as_pipeline(forest).write().overwrite().save(path)


def score_with_pipeline(records: DataFrame, path: str) -> DataFrame:
    """Add raw scores, churn probability and prediction to cleaned records using a saved pipeline."""
    pipeline = PipelineModel.load(path)
    raw_scores = vector_to_array("rawPrediction")
    probability = raw_scores[1] / len(pipeline.stages[-1].treeWeights)
    return pipeline.transform(records).select(
        *records.columns,
        raw_scores[0].alias("raw_retain"),
        raw_scores[1].alias("raw_churn"),
        probability.alias("churn_probability"),
        predicted_label(probability).alias("prediction"),
    )
