import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from holdfast.llm import shuffles
from holdfast.llm.batches import rebatch_by_key
from holdfast.llm.passages import locate_passages
from holdfast.llm.queries import repeated_passages
from holdfast.llm.queries_sql import REPEATED_PASSAGES_SQL
from holdfast.llm.substring_dedup import remove_repeated_passages
from tests.llm.samples import (
    make_corpus_df,
    edge_case_documents,
    generate_text,
    run_document_sql,
)
from tests.support import assert_tables_equal, session_settings


def reference_substring_dedup(documents, width):
    def extract_ngrams(text):
        words = (text or "").encode().split()
        return words, [
            tuple(words[i : i + width]) for i in range(len(words) - width + 1)
        ]

    ranks = [math.inf if doc_id is None else doc_id for doc_id, _ in documents]
    min_rank = {}
    for rank, (_, text) in zip(ranks, documents):
        for ngram in extract_ngrams(text)[1]:
            min_rank[ngram] = min(rank, min_rank.get(ngram, rank))
    for rank, (doc_id, text) in zip(ranks, documents):
        words, ngrams = extract_ngrams(text)
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if min_rank[ngram] < rank
            for offset in range(width)
        }
        yield doc_id, len(words), len(removed), *(
            word for i, word in enumerate(words) if i not in removed
        )


def result_multiset(rows):
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, *r.text.encode().split()) for r in rows
    )


def test_passages_match_only_whole_words_within_one_text():
    passages = pa.array([b"b c", b"c c"])
    texts = pa.array([b"ab c b", b"c c c", b"a b c b cd"])
    (matches,) = locate_passages(passages, texts)
    assert sorted(zip(*matches)) == [(0, 2, 1, 3), (1, 1, 0, 2), (1, 1, 1, 3)]


def test_rebatch_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3], [4], [4])
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1], [2, 2, 2], [3], [4, 4]]


def test_edge_case_deduplication_matches_reference(spark):
    shared_passage = generate_text(30, 13)
    texts = [
        f"first {shared_passage}",
        f"Kept.\n\nToo,  {shared_passage.replace(' ', '\t')}\n and\r\nthis",
        generate_text(30, 13).rpartition(" ")[0],
        f"{generate_text(31, 20)} {generate_text(31, 20)}",
        "la " * 3000,
        "la " * 13 + "di",
        f"{generate_text(32, 99)} {generate_text(2, 30_000)[1000:90_000]} {generate_text(33, 99)}",
    ]
    documents = [*edge_case_documents(), *enumerate(texts, 20)]
    rows = remove_repeated_passages(make_corpus_df(spark, documents)).collect()
    assert result_multiset(rows) == Counter(reference_substring_dedup(documents, 13))
    (deduped_row,) = (row for row in rows if row.doc_id == 21)
    assert (deduped_row.text, list(map(tuple, deduped_row.spans))) == (
        "Kept.\n\nToo,  and\r\nthis",
        [(2, 15)],
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("width", "alphabet"), [(13, "ab"), (4, "abcdefgh")])
def test_matches_reference_with_skewed_anchors_and_small_batches(
    spark, monkeypatch, width, alphabet
):
    monkeypatch.setattr(shuffles, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(width)
    texts = [" ".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(100)]
    documents = list(enumerate(texts))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        rows = remove_repeated_passages(
            make_corpus_df(spark, documents), width, hot_windows=10
        ).collect()
    assert result_multiset(rows) == Counter(reference_substring_dedup(documents, width))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus_df(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    expected = run_document_sql(REPEATED_PASSAGES_SQL, data_dir)
    assert_tables_equal(repeated_passages(spark, data_dir), expected)
