import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from holdfast.llm.quality import (
    BAD,
    RULES,
    Rule,
    assess_quality,
    fit_label_model,
    compute_quality_metrics,
)
from holdfast.llm.queries import quality_verdicts, read_labels
from holdfast.sources.tables import create_small_df
from tests.llm.samples import (
    row_multiset,
    make_corpus_df,
    edge_case_documents,
    generate_text,
    read_sample_documents,
)
from tests.support import physical_plan

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_base_counts(doc_id, text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_edge_case_metrics_match_reference(spark):
    ngram = "a b c d e f g h"
    texts = [
        "la " * 8,
        "la " * 9,
        "la " * 5000,
        f"{ngram} x {ngram}\n{ngram} i",
        f"{ngram[:-1]} y {ngram}",
        "same\nsame\r\nsame\n \n \nsame\n<#>",
        f"{generate_text(7, 15)} {generate_text(8, 70)} {generate_text(7, 15)}",
        f"{generate_text(7, 15)} {generate_text(8, 69)} {generate_text(7, 15)}",
    ]
    documents = [*edge_case_documents(), *enumerate(texts, 20)]
    quality_df = assess_quality(make_corpus_df(spark, documents))
    assert row_multiset(quality_df, *BASE_COLUMNS) == Counter(
        reference_base_counts(*document) for document in documents
    )
    assert quality_df.where("base_failed AND kept OR probability IS NULL").isEmpty()
    assert row_multiset(quality_df.where("doc_id IN (5, 8)"), "kept") == {(True,): 3}


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.98, 0.9, 0.95, 0.7, 0.85])
    accuracy_on_bad = np.array([0.9, 0.6, 0.5, 0.8, 0.7])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    model = fit_label_model(
        create_small_df(spark, zip(votes.tolist()), "votes array<int>"), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_quality_filter_is_robust_to_noisy_rule(spark):
    good_texts = [generate_text(seed, 120) for seed in range(150)]
    bad_texts = [
        generate_text(seed, 120).upper().replace(" ", "$$$ ") for seed in range(30)
    ]
    noisy_rule = Rule("coin_toss", good="word_chars % 2 = 0", bad="word_chars % 2 = 1")
    quality_rows = assess_quality(
        make_corpus_df(spark, enumerate(good_texts + bad_texts)), [noisy_rule, *RULES]
    ).collect()
    assert sorted(row.doc_id for row in quality_rows if row.kept) == list(range(150))
    assert sum(row.kept and row.votes[0] == BAD for row in quality_rows) > 50


def test_sample_predictions_match_held_out_labels(spark, data_dir):
    quality_df = quality_verdicts(spark, data_dir)
    assert row_multiset(quality_df, *BASE_COLUMNS) == Counter(
        reference_base_counts(*row) for row in read_sample_documents(data_dir)
    )
    labelled_df = quality_df.where("n_words >= 20").join(
        read_labels(spark, data_dir), "doc_id"
    )
    keep_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.95 and keep_rate_by_label[0] < 0.05


def test_handles_empty_table_and_metrics_use_no_python_udfs(spark):
    assert assess_quality(make_corpus_df(spark, [])).isEmpty()
    plan = physical_plan(
        compute_quality_metrics(make_corpus_df(spark, edge_case_documents()))
    )
    assert not re.search("Python|Pandas|Arrow", plan)
