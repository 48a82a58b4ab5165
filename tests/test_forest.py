"""Tests for node-table forest scoring against a reference tree traversal."""

import statistics

import pytest

from holdfast.models import forest as forest_module
from holdfast.models import tree_walk
from holdfast.models.forest import ForestLimits, Forest
from holdfast.schema import NODE_SCHEMA, RECORD_SCHEMA
from holdfast.sources.tables import read_table
from tests.support import (
    column_values,
    make_df,
    goes_right,
    make_leaf,
    make_record,
    make_stump,
)


@pytest.fixture(scope="module")
def nodes(spark, awkward_dir):
    return read_table(spark, awkward_dir, "model_nodes")


@pytest.fixture(params=["whole", "in shards"])
def forest(request, nodes, monkeypatch):
    if request.param == "in shards":
        max_tree_nodes = max(column_values(nodes.groupBy("tree_id").count(), "count"))
        monkeypatch.setattr(forest_module, "MAX_SHARD_BYTES", max_tree_nodes * 90)
    forest = Forest(nodes)
    assert (len(forest._shards) > 1) == (request.param == "in shards")
    return forest


def reference_probabilities(nodes, df, cuts):
    nodes_by_id = {node.node_id: node for node in nodes.orderBy("tree_id").collect()}
    roots = [node for node in nodes_by_id.values() if node.node_depth == 0]

    def predict_tree(node, row, max_depth):
        while node.feature and node.node_depth < max_depth:
            node = nodes_by_id[node.right_id if goes_right(node, row) else node.left_id]
        return node.churn_weight / (node.retain_weight + node.churn_weight)

    return [
        statistics.fmean(
            predict_tree(root, row, max_depth) for root in roots[:num_trees]
        )
        for row in df.collect()
        for num_trees, max_depth in cuts
    ]


def test_full_and_truncated_forest_scores_match_reference(nodes, forest, awkward_data):
    df = awkward_data.rows
    limits = [
        ForestLimits(1, 0),
        ForestLimits(3, 2),
        ForestLimits(9, 5),
        ForestLimits(99, 99),
    ]

    full_scores = column_values(forest.score(df), "churn_probability")
    assert full_scores == pytest.approx(
        reference_probabilities(nodes, df, limits[-1:]), abs=1e-14
    )
    truncated_scores = column_values(
        forest.score_by_cut(df, limits), "churn_probability"
    )
    assert truncated_scores == pytest.approx(
        reference_probabilities(nodes, df, limits), abs=1e-14
    )


def test_baseline_plus_feature_contributions_equals_probability(
    nodes, forest, awkward_data
):
    [baseline] = reference_probabilities(
        nodes, awkward_data.rows.limit(1), [ForestLimits(99, 0)]
    )
    for row in forest.explain(forest.score(awkward_data.rows)).collect():
        assert baseline + sum(row.effects.values()) == pytest.approx(
            row.churn_probability
        )


def test_scores_are_independent_of_batch_size(nodes, awkward_data, monkeypatch):
    shares_df = nodes.selectExpr(
        "*", "churn_weight / (retain_weight + churn_weight) AS churn_share"
    )
    packed_trees = tree_walk.pack_trees(shares_df.toArrow())
    arrow_table = awkward_data.rows.toArrow()
    columns = {
        name: arrow_table[name].combine_chunks() for name in arrow_table.column_names
    }

    single_batch_sums = tree_walk.sum_shares(packed_trees, columns, [(99, 99)])
    monkeypatch.setattr(tree_walk, "_MAX_OUTCOMES", 1000)
    assert tree_walk.sum_shares(packed_trees, columns, [(99, 99)]) == single_batch_sums


def test_threshold_value_and_unseen_category_take_left_branch(spark):
    trees = make_stump(0, "tenure", 12.0, 0.0, 0.5) + make_stump(
        1, "contract", "Annual", 0.0, 1.0
    )
    records = [
        make_record(contract="annual"),
        make_record(tenure=13),
        make_record(contract="Annual"),
    ]
    scored_df = Forest(make_df(spark, trees, NODE_SCHEMA)).score(
        make_df(spark, records, RECORD_SCHEMA)
    )
    assert column_values(scored_df, "churn_probability") == [0.0, 0.25, 0.5]


def test_leaf_only_trees_give_constant_scores_and_zero_importance(spark):
    forest = Forest(
        make_df(spark, [make_leaf(0, 0, 0, 0.25), make_leaf(1, 1, 0, 0.5)], NODE_SCHEMA)
    )
    assert (
        column_values(forest.score(spark.range(3)), "churn_probability") == [0.375] * 3
    )
    assert set(column_values(forest.importance(), "importance")) == {0.0}


def test_broadcast_size_includes_category_strings(spark, monkeypatch):
    monkeypatch.setattr(forest_module, "MAX_SHARD_BYTES", 1000)
    forest = Forest(
        make_df(spark, make_stump(0, "contract", "x" * 1000, 0.0, 1.0), NODE_SCHEMA)
    )
    with pytest.raises(ValueError, match="too large to broadcast"):
        forest.score(make_df(spark, [make_record()], RECORD_SCHEMA))


def test_rejects_forest_over_total_size_limit(nodes, monkeypatch):
    monkeypatch.setattr(forest_module, "MAX_FOREST_BYTES", 1000)
    with pytest.raises(ValueError, match="forest is too large"):
        Forest(nodes).score(nodes)


def test_rejects_empty_forest(spark):
    with pytest.raises(ValueError, match="no trees"):
        Forest(make_df(spark, [], NODE_SCHEMA)).score(spark.range(1))
