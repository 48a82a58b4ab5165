"""Convert fitted MLlib trees to a node table that references columns and categories by name."""

from typing import Self

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, length, when

from holdfast.models.tree_walk import with_heap_numbers
from holdfast.operators.lookup import join_side_table
from holdfast.sources.storage import Location, materialize, new_scratch_path

FittedModel = DecisionTreeClassificationModel | RandomForestClassificationModel

# Node schema in MLlib's saved models. Forests nest these fields in a struct next to the tree id.
_SAVED_NODE_SCHEMA = (
    "id int, impurityStats array<double>, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>"
)
_SAVED_ROW_SCHEMA = f"{_SAVED_NODE_SCHEMA}, treeID int, nodeData struct<{_SAVED_NODE_SCHEMA}>, first_tree long"


class NodeExporter:
    """Stages fitted models in scratch storage and combines them into one node table.

    Python can access an MLlib model's nodes only through the Parquet table written on save. Once
    added, a model does not need to stay in memory.
    """

    def __init__(self, slots: DataFrame) -> None:
        self._slots = slots
        self._spark = slots.sparkSession
        self._folder = Location(
            self._spark, new_scratch_path(self._spark, "trees")
        ).create_folder()
        self._paths: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def add(self, model: FittedModel, first_tree: int = 0) -> None:
        """Stage a model, with its tree ids starting at ``first_tree``."""
        path = f"{self._folder.path}/first_tree={first_tree}"
        model.write().save(path)
        self._paths.append(f"{path}/data")

    def table(self) -> DataFrame:
        """Return the nodes in ``NODE_SCHEMA`` plus ``heap_no``, whose bits encode the path from the root."""
        nodes = self._saved_nodes()
        # Each group is one tree, so its size is bounded by the tree depth.
        numbered_nodes = nodes.groupBy("tree_id").applyInArrow(
            with_heap_numbers, nodes.schema.toNullable().add("heap_no", "long")
        )
        nodes_with_features = join_side_table(
            numbered_nodes, self._slots.drop("n_rows"), "slot_no"
        )
        derived_columns = {
            "threshold": when(isnull("category"), col("threshold")),
            "node_depth": length(F.bin("heap_no")) - 1,
        }
        return materialize(
            nodes_with_features.withColumns(derived_columns).drop("slot_no")
        )

    def _saved_nodes(self) -> DataFrame:
        """Read the nodes, make ids unique across trees, and route indicator values of 1 to the right."""
        reader = self._spark.read.schema(_SAVED_ROW_SCHEMA).option(
            "basePath", self._folder.path
        )
        return (
            reader.parquet(*self._paths)
            .selectExpr(
                "first_tree + coalesce(treeID, 0) AS tree_id",
                "coalesce(nodeData, struct(* EXCEPT (treeID, nodeData, first_tree))) AS node",
            )
            .selectExpr(
                "tree_id",
                "node.*",
                "shiftleft(tree_id, 32) AS first_id",
                "get(node.split.leftCategoriesOrThreshold, 0) AS threshold",
            )
            .withColumn(
                "ones_go_left", expr("split.numCategories > 0 AND threshold = 1")
            )
            .selectExpr(
                "first_id + id AS node_id",
                "tree_id",
                "split.featureIndex AS slot_no",
                "threshold",
                "first_id + nullif(IF(ones_go_left, rightChild, leftChild), -1) AS left_id",
                "first_id + nullif(IF(ones_go_left, leftChild, rightChild), -1) AS right_id",
                "IF(leftChild = -1, NULL, gain) AS gain",
                "impurityStats[0] AS retain_weight",
                "impurityStats[1] AS churn_weight",
            )
            # Drop trees with an empty bootstrap sample, which can occur on very small datasets.
            .filter("retain_weight + churn_weight > 0")
        )
