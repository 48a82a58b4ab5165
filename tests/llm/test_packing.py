import zlib
from collections import Counter

import numpy as np
import pytest

from holdfast.llm.packing import split_into_segments, pack_documents
from holdfast.llm.queries import SEQUENCE_END_ID, packed_sequences
from tests.llm.samples import (
    row_multiset,
    make_corpus_df,
    edge_case_documents,
    read_sample_documents,
)


def reference_greedy_chunks(doc_id, ids, max_length):
    start = 0
    while start < len(ids):
        length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
        segment = np.array(ids[start : start + length], "<u4")
        yield doc_id, start, length, len(ids), segment.tobytes()
        start += length


def test_segment_lengths_follow_binary_decomposition():
    doc_indices, lengths = split_into_segments(np.array([2348, 1, 4096]), 2048)
    assert lengths.tolist() == [2048, 256, 32, 8, 4, 1, 2048, 2048]
    assert doc_indices.tolist() == [0, 0, 0, 0, 0, 1, 2, 2]


@pytest.mark.usefixtures("many_partitions")
def test_packs_each_token_of_edge_case_documents_exactly_once(
    spark, vocabulary, plain_ids
):
    packed_df = pack_documents(
        make_corpus_df(spark, edge_case_documents()),
        vocabulary,
        end_id=9,
        max_length=64,
    )
    assert row_multiset(
        packed_df, "doc_id", "start", "length", "doc_tokens", "ids"
    ) == Counter(
        segment
        for doc_id, text in edge_case_documents()
        for segment in reference_greedy_chunks(doc_id, [*plain_ids(text), 9], 64)
    )
    sequence_ids, lengths = zip(
        *sorted(row_multiset(packed_df, "sequence_id", "length").elements())
    )
    assert sequence_ids == tuple(range(len(sequence_ids)))
    assert list(lengths) == sorted(lengths, reverse=True)


def test_empty_table_produces_no_sequences(spark, vocabulary):
    assert pack_documents(make_corpus_df(spark, []), vocabulary, end_id=1).isEmpty()


def test_max_length_must_be_power_of_two(spark, vocabulary):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(make_corpus_df(spark, []), vocabulary, end_id=1, max_length=1000)


def test_packs_sample_corpus_without_padding(spark, tiny_data_dir, plain_ids):
    packed_df = packed_sequences(spark, tiny_data_dir)
    assert row_multiset(
        packed_df, "doc_id", "start", "length", "doc_tokens", "ids_crc32", "offset"
    ) == Counter(
        (*metadata, zlib.crc32(ids), 0)
        for doc_id, text in read_sample_documents(tiny_data_dir)
        for *metadata, ids in reference_greedy_chunks(
            doc_id, [*plain_ids(text), SEQUENCE_END_ID], 2048
        )
    )
