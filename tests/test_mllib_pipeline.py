"""Tests for using ``load_model`` to load a forest saved as a plain MLlib pipeline."""

import re

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from holdfast.models.store import load_model
from holdfast.schema import NODE_SCHEMA


@pytest.mark.parametrize(
    ("feature", "learner", "complaint"),
    [
        ("tenure", DecisionTreeClassifier, "does not end in a forest"),
        ("shoe_size", RandomForestClassifier, "unknown columns: shoe_size"),
    ],
)
def test_load_model_rejects_unsupported_pipeline(
    spark, tmp_path, feature, learner, complaint
):
    train_df = spark.range(20, numPartitions=1).selectExpr(
        f"id AS {feature}", "id % 2 AS label"
    )
    stages = [
        VectorAssembler(inputCols=[feature], outputCol="features"),
        learner(maxDepth=1),
    ]
    Pipeline(stages=stages).fit(train_df).save(f"{tmp_path}/pipeline")
    with pytest.raises(ValueError, match=complaint):
        load_model(spark, f"{tmp_path}/pipeline")
