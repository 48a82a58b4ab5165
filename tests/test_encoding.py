"""Tests for encoding and naive Bayes: MLlib parity and vocabularies too large to inline."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, classification
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql.functions import concat, greatest, lit

from holdfast.models.naive_bayes import NaiveBayes
from holdfast.operators import lookup
from holdfast.operators.encoding import Encoding
from holdfast.plans import (
    streams,
)
from holdfast.schema import SUBSCRIBER_SPEC
from holdfast.sources.tables import create_small_df
from tests.support import (
    column_values,
    make_feed_row,
    physical_plan,
    session_settings,
    make_subscriber,
    write_warehouse,
)


def prefix_categories(df):
    """Prefix every categorical value, since MLlib's encoder rejects empty strings."""
    columns = SUBSCRIBER_SPEC.categoricals
    return df.withColumns({name: concat(lit("="), name) for name in columns})


@pytest.fixture(scope="module")
def mllib_encoder(sample_data):
    columns = list(SUBSCRIBER_SPEC.categoricals)
    index_cols = [f"{name}_no" for name in columns]
    one_hot_cols = [f"{name}_hot" for name in columns]
    stages = [
        StringIndexer(inputCols=columns, outputCols=index_cols, handleInvalid="keep"),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, *SUBSCRIBER_SPEC.numerics], outputCol="features"
        ),
    ]
    pipeline = Pipeline(stages=stages).fit(prefix_categories(sample_data.train))
    return lambda df: pipeline.transform(prefix_categories(df))


@pytest.fixture(scope="module")
def free_text_dir(tmp_path_factory):
    """Build a synthetic warehouse whose ``contract`` has one hot value and a free-text long tail."""

    def make_contract(index: int) -> str:
        return "Monthly" if index % 3 == 0 else f"note {index % 1000}"

    n_rows = 6 * lookup.MAX_INLINE_CATEGORIES
    subscribers = [
        make_subscriber(
            customer_id=f"c{n}",
            contract=make_contract(n),
            tenure=n,
            churn=["No", "Yes"][n % 2],
        )
        for n in range(n_rows)
    ]
    feed = [
        make_feed_row(contract=make_contract(n) + "!" * (n % 50 == 1))
        for n in range(n_rows)
    ]
    directory = tmp_path_factory.mktemp("free_text")
    return write_warehouse(directory, subscribers=subscribers, subscriber_feed=feed)


def collect_dense_vectors(df, name):
    return np.array([row[0].toArray() for row in df.select(name).collect()])


def test_feature_vectors_match_mllib_pipeline(sample_data, mllib_encoder):
    encoding = Encoding.fit(sample_data.train)
    np.testing.assert_array_equal(
        collect_dense_vectors(
            encoding.assemble(encoding.index(sample_data.rows)), "features"
        ),
        collect_dense_vectors(mllib_encoder(sample_data.rows), "features"),
    )


def test_naive_bayes_scores_match_mllib(sample_data, mllib_encoder):
    def encode_as_counts(df):
        counts = {name: greatest(name, lit(0)) for name in SUBSCRIBER_SPEC.numerics}
        return mllib_encoder(df.withColumns(counts))

    mllib_model = classification.NaiveBayes().fit(encode_as_counts(sample_data.train))
    expected = collect_dense_vectors(
        mllib_model.transform(encode_as_counts(sample_data.test)), "rawPrediction"
    )
    scored_df = NaiveBayes.fit(sample_data.train).score(sample_data.test)
    np.testing.assert_allclose(
        scored_df.select("raw_retain", "raw_churn").collect(), expected, 1e-10
    )


def test_lookup_does_not_truncate_long_categories(spark):
    long_prefix = "n" * (lookup.MAX_INLINE_BYTES // 3)
    entries = [("plan", f"{long_prefix}a", 1), ("plan", f"{long_prefix}b", 2)]
    lookup_df = create_small_df(
        spark, entries, "feature string, category string, value int"
    )
    df = create_small_df(spark, [(f"{long_prefix}b",), (long_prefix,)], "plan string")
    assert column_values(
        lookup.FeatureLookup(lookup_df).attach(df, {"plan": "no"}), "no"
    ) == [2, None]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (10, False)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(6).selectExpr("id", "id % 3 AS key")
    lookup_df = create_small_df(
        spark, [(0, "zero"), (1, "one")], "key long, name string"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup.join_side_table(df, lookup_df, "key")
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
        assert (
            column_values(joined_df.orderBy("id"), "name") == ["zero", "one", None] * 2
        )
