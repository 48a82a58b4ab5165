"""Tests for donor row assignment and shuffle count in feature permutation."""

import re
from hashlib import md5
from unittest.mock import patch

import pytest

from holdfast.models import permutation
from holdfast.models.forest import Forest
from holdfast.models.store import load_forest
from holdfast.schema import NODE_SCHEMA, RECORD_SCHEMA, SUBSCRIBER_SPEC
from tests.support import (
    make_df,
    physical_plan,
    make_record,
    session_settings,
    make_stump,
    sorted_rows,
)

FEATURES = RECORD_SCHEMA.names[1:]


def edge_case_records(n_rows):
    """Build synthetic records with null, empty and repeated IDs and strings, and duplicate rows."""
    ids = [None, "", "hot"]
    categories = [None, "", " ", "No", "no", "ü", "Ａ", "\U0001f600"]
    return [
        (
            make_record()
            if i % 5 == 4
            else make_record(
                customer_id=ids[i % 3] if i % 2 else f"c{i}",
                gender=categories[i // 2 % 8],
                contract=categories[i // 3 % 8],
                tenure=i if i % 7 else None,
            )
        )
        for i in range(n_rows)
    ]


def make_labelled_df(spark, records):
    return make_df(spark, records, RECORD_SCHEMA).selectExpr(
        "*", "double(tenure % 2) AS label"
    )


def reference_permutation(records):
    def sort_key(row):
        id_hash = md5((row["customer_id"] or "").encode()).hexdigest()
        return id_hash, [(row[name] is not None, row[name]) for name in FEATURES]

    rows = sorted(records, key=sort_key)
    offset = len(records) // 2
    for row, donor in zip(rows, rows[offset:] + rows[:offset]):
        label = None if row["tenure"] is None else float(row["tenure"] % 2)
        for feature_no, feature in enumerate(["", *SUBSCRIBER_SPEC.features], -1):
            yield feature_no, *[
                (donor if name == feature else row)[name] for name in FEATURES
            ], label


def assert_permutation_matches_reference(spark, model_path, records):
    permuted_df = permutation._permute_features(
        make_labelled_df(spark, records), load_forest(spark, model_path), len(records)
    )
    actual = sorted_rows(permuted_df.select("feature_no", *FEATURES, "label"))
    assert sorted(actual, key=repr) == sorted(reference_permutation(records), key=repr)


@pytest.mark.parametrize("n_rows", [0, 1, 2, 3, 127, 128, 129, 130, 385])
def test_permutation_rotates_values_by_half_the_row_count(
    spark, tenure_model, many_partitions, n_rows
):
    assert_permutation_matches_reference(spark, tenure_model, edge_case_records(n_rows))


@pytest.mark.parametrize("n_rows", [40, 41])
def test_pairs_ranked_rows_with_donors_in_one_shuffle(
    spark, tenure_model, many_partitions, n_rows
):
    df = make_labelled_df(spark, edge_case_records(n_rows))
    forest = load_forest(spark, tenure_model)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(permutation._permute_features(df, forest, n_rows))
    shuffled_columns = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    assert (
        sum("tenure" in names or "_donor" in names for names in shuffled_columns) == 1
    )
    assert "SortMergeJoin" not in plan


def test_low_cardinality_features_are_integer_encoded_without_changing_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(permutation, "MAX_INLINE_CATEGORIES", 2)
    splits = [
        ("gender", ""),
        ("gender", "ü"),
        *[("contract", category) for category in ("", " ", "No")],
    ]
    nodes = [
        node
        for i, split in enumerate(splits)
        for node in make_stump(i, *split, 0.0, 0.5**i)
    ]
    forest = Forest(make_df(spark, nodes, NODE_SCHEMA))
    records = edge_case_records(101)

    with patch.object(
        permutation, "_with_donors", wraps=permutation._with_donors
    ) as with_donors_spy:
        permuted_df = permutation._permute_features(
            make_labelled_df(spark, records), forest, 101
        )
    dtypes = dict(with_donors_spy.call_args.args[0].dtypes)
    assert (dtypes["gender"], dtypes["contract"]) == ("int", "string")

    reference_rows = [
        dict(zip(permuted_df.columns, row)) for row in reference_permutation(records)
    ]
    expected_df = forest.score(make_df(spark, reference_rows, permuted_df.schema))
    assert sorted_rows(forest.score(permuted_df).drop("gender")) == sorted_rows(
        expected_df.drop("gender")
    )
