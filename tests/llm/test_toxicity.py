"""Toxicity model tests, using nonsense words as placeholders for real insults."""

import numpy as np
import pytest

from holdfast.llm.ordinal import fit_ordinal
from holdfast.llm.queries import read_documents, read_labels, toxicity_grades
from holdfast.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from holdfast.sources.tables import create_small_df
from tests.llm.samples import (
    row_multiset,
    make_corpus_df,
    edge_case_documents,
    generate_text,
)

INSULT_BY_GRADE = {0: "", 1: "zorp", 2: "Blixnard!", 5: "grumwax"}


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def graded_model(spark):
    grades = [0, 0, 0, 1, 2, 5] * 40
    texts = [
        f"{generate_text(seed, 30)} {INSULT_BY_GRADE[grade]}"
        for seed, grade in enumerate(grades)
    ]
    labels = [
        *enumerate(grades, 20),
        (None, 1),
        (1, None),
        (2, -1),
        (8, 0),
        (25, 0),
        (999, 1),
    ]
    docs_df = make_corpus_df(spark, [*edge_case_documents(), *enumerate(texts, 20)])
    return fit_toxicity_model(docs_df, make_labels_df(spark, labels))


def test_ordinal_regression_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5, 0.0])
    thresholds = np.array([-0.5, 1.0, 2.5])
    features = (rng.random((10_000, 4)) < 0.4) * rng.uniform(0.5, 2, (10_000, 4))
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=10_000))
    indices = np.nonzero(features)
    fitted = fit_ordinal(
        grades, *indices, features[indices], n_grades=4, n_features=4, penalty=0.01
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.12)


def test_predicted_severity_matches_grades_on_unseen_text(spark, graded_model):
    texts = [
        (grade, f"{insult} {generate_text(900, 30)}")
        for grade, insult in INSULT_BY_GRADE.items()
    ]
    rows = sorted(score_toxicity(make_corpus_df(spark, texts), graded_model).collect())
    assert [(row.grade, row.toxic) for row in rows] == [
        (0, False),
        (1, True),
        (2, True),
        (5, True),
    ]
    assert [row.expected_severity for row in rows] == pytest.approx(
        [0, 1, 2, 5], abs=0.2
    )


def test_detects_toxic_passage_at_end_of_long_document(spark, graded_model):
    long_text = f"{generate_text(901, 30_000)} {'you grumwax, ' * 20}"
    assert (
        score_toxicity(make_corpus_df(spark, [(1, long_text)]), graded_model)
        .first()
        .toxic
    )


def test_generalizes_to_unseen_inflections_of_rare_insults(spark):
    insults = [""] * 200 + ["zorp"] * 100 + ["krxan", "krxelo", "krxibu", "krxot"]
    texts = [
        f"{generate_text(seed, 30)} {insult}" for seed, insult in enumerate(insults)
    ]
    labels_df = make_labels_df(
        spark, [(seed, int(bool(insult))) for seed, insult in enumerate(insults)]
    )
    model = fit_toxicity_model(make_corpus_df(spark, enumerate(texts)), labels_df)

    unseen = [
        (1, f"{generate_text(900, 30)} krxumi"),
        (2, f"{generate_text(901, 30)} zorp"),
        (3, generate_text(902, 30)),
    ]
    assert row_multiset(drop_toxic(make_corpus_df(spark, unseen), model), "doc_id") == {
        (3,): 1
    }


def test_edge_case_documents_are_non_toxic_and_preserve_columns(spark, graded_model):
    docs_df = make_corpus_df(
        spark, [*edge_case_documents(), (None, "ZORP"), (8, "so, grumwax.")]
    )
    assert row_multiset(score_toxicity(docs_df, graded_model), "toxic") == {
        (False,): 16,
        (True,): 2,
    }
    assert row_multiset(drop_toxic(docs_df, graded_model), "*") == row_multiset(
        make_corpus_df(spark, edge_case_documents()), "*"
    )
    assert score_toxicity(make_corpus_df(spark, []), graded_model).isEmpty()


@pytest.mark.parametrize(
    "given", [[], [(4, 1), (8, 1)], [(4, 1), (8, 1), (9, 1), (10, 0)]]
)
def test_degenerate_training_data_drops_no_documents(spark, given):
    docs_df = make_corpus_df(spark, edge_case_documents())
    assert (
        drop_toxic(
            docs_df, fit_toxicity_model(docs_df, make_labels_df(spark, given))
        ).count()
        == 16
    )


def test_holdout_error_rates_are_within_bounds(spark, data_root):
    docs_df, labels_df = (
        read(spark, f"{data_root}/sf0.1") for read in (read_documents, read_labels)
    )
    model = fit_toxicity_model(docs_df, labels_df.filter("doc_id % 4 > 0"))
    holdout_df = docs_df.filter("doc_id % 4 = 0").join(labels_df, "doc_id")
    ground_truth_df = labels_df.withColumnRenamed("toxic", "label")
    scored_df = score_toxicity(holdout_df, model).join(ground_truth_df, "doc_id")
    confusion = row_multiset(scored_df, "label", "toxic")
    # Some low-quality documents are labelled toxic but no longer contain any toxic words.
    high_quality_confusion = row_multiset(
        scored_df.filter("quality = 1"), "label", "toxic"
    )
    assert model.grades == (0, 1, 2)
    assert high_quality_confusion[1, False] <= 0.02 * high_quality_confusion[1, True]
    assert confusion[1, False] <= 0.06 * confusion[1, True]
    assert confusion[0, True] <= 0.005 * confusion[0, False]


def test_every_sample_document_gets_a_grade(spark, tiny_data_dir):
    graded_df = toxicity_grades(spark, tiny_data_dir).filter(
        "expected_severity BETWEEN 0 AND 2"
    )
    assert row_multiset(graded_df, "doc_id") == row_multiset(
        read_documents(spark, tiny_data_dir), "doc_id"
    )
