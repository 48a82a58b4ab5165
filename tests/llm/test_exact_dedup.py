from collections import Counter, defaultdict

import pytest

from holdfast.llm import shuffles
from holdfast.llm.corpus import row_key, text_or_empty
from holdfast.llm.exact_dedup import (
    PolynomialHashConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
    fingerprint_texts,
)
from holdfast.llm.queries import exact_duplicates
from holdfast.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.llm.samples import (
    row_multiset,
    make_corpus_df,
    edge_case_documents,
    generate_text,
    run_document_sql,
)
from tests.support import assert_tables_equal

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def ranked_duplicate_groups(documents):
    ids_by_text = defaultdict(list)
    for doc_id, text in documents:
        ids_by_text[text or ""].append(doc_id)
    return [
        sorted(ids, key=lambda i: (i is None, -(i or 0)))
        for ids in ids_by_text.values()
    ]


def reference_exact_dedup(documents):
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked_duplicate_groups(documents)
        for rank, doc_id in enumerate(ids)
    )


def test_chunked_hash_matches_full_text_hash(spark):
    text = generate_text(1, 200)
    hash_config = PolynomialHashConfig(chunk_bytes=37)
    texts_df = make_corpus_df(spark, [(1, text)]).select(row_key(), text_or_empty())
    full_hash = sum(
        byte * hash_config.base**position for position, byte in enumerate(text.encode())
    )
    expected = len(text.encode()), *(
        full_hash % modulus for modulus in hash_config.moduli
    )
    assert (
        tuple(fingerprint_texts(texts_df, hash_config).first().fingerprint) == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_handles_edge_cases_and_large_group_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "MAX_BROADCAST_BYTES", 0)
    long_text = generate_text(2, 30_000)
    variants = [
        long_text,
        long_text[:-1] + "!",
        "One",
        "one ",
        "é",
        "é",
        *["copy " * 300] * 100,
    ]
    documents = [*edge_case_documents(), *enumerate(variants, 20)]
    result_df = find_exact_duplicates(
        make_corpus_df(spark, documents), PolynomialHashConfig(chunk_bytes=1000)
    )
    assert row_multiset(result_df, *RESULT_COLUMNS) == reference_exact_dedup(documents)


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    # With a base of 1, all permutations of the same bytes collide.
    documents = list(enumerate(["abcdef", "abcdfe", "abdcef"] * 12))
    result_df = find_exact_duplicates(
        make_corpus_df(spark, documents), PolynomialHashConfig(chunk_bytes=2, base=1)
    )
    assert row_multiset(result_df, *RESULT_COLUMNS) == reference_exact_dedup(documents)


def test_dedup_keeps_one_unmodified_row_per_text(spark):
    docs_df = make_corpus_df(spark, edge_case_documents())
    deduplicated_df = drop_exact_duplicates(docs_df)
    rows = row_multiset(deduplicated_df, "*")
    assert deduplicated_df.columns == docs_df.columns and rows <= row_multiset(
        docs_df, "*"
    )
    assert Counter(row[0] for row in rows.elements()) == Counter(
        ids[0] for ids in ranked_duplicate_groups(edge_case_documents())
    )


def test_empty_table_has_no_duplicates(spark):
    assert find_exact_duplicates(make_corpus_df(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    expected = run_document_sql(EXACT_DUPLICATES_SQL, data_dir)
    assert_tables_equal(exact_duplicates(spark, data_dir), expected)
