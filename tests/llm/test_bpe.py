import base64
import sys
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import codec as codec_module
from holdfast.llm.bpe import decode_documents, encode_documents
from holdfast.llm.codec import Codec
from holdfast.llm.queries import RANK_FILE, token_round_trip
from holdfast.llm.vocabulary import (
    Vocabulary,
    bytes_to_token,
    token_to_bytes,
    vocabulary_path,
)
from holdfast.sources.tables import create_small_df
from tests.llm.samples import (
    row_multiset,
    make_corpus_df,
    edge_case_documents,
    generate_text,
    read_sample_documents,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

FRAGMENTS = [
    *" \n\t\r'sSa1.,é日👩\x00\x1c\x85\xa0 　",
    "  ",
    "'re",
    "the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@pytest.fixture(scope="module")
def by_ranks():
    lines = map(bytes.split, vocabulary_path(RANK_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def rank_codec():
    return Codec(Vocabulary.from_ranks(vocabulary_path(RANK_FILE)))


def rows(flat_values, bounds):
    return [flat_values[start:end].tolist() for start, end in pairwise(bounds)]


def test_byte_to_token_mapping_round_trips():
    assert token_to_bytes(bytes_to_token(bytes(range(256)))) == bytes(range(256))
    assert bytes_to_token(b" a\n") == "ĠaĊ"


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(codec, tokenizer, texts):
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    ids, bounds = codec.encode(pa.array(texts))
    offsets = np.stack(codec.offsets(pa.array(texts), ids, bounds), axis=1)
    assert rows(ids, bounds) == [encoding.ids for encoding in expected]
    assert rows(offsets, bounds) == [
        list(map(list, encoding.offsets)) for encoding in expected
    ]
    assert codec.decode(ids, bounds).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS_STRATEGY)
def test_rank_file_encoding_matches_tiktoken(rank_codec, by_ranks, texts):
    assert rows(*rank_codec.encode(pa.array(texts))) == list(
        map(by_ranks.encode_ordinary, texts)
    )


def test_unicode_whitespace_encoding_matches_tiktoken(rank_codec, by_ranks):
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()] + [
        "᠎"
    ]
    texts = [f"a{space} {space}\n b{space}  " for space in spaces]
    assert rows(*rank_codec.encode(pa.array(texts))) == list(
        map(by_ranks.encode_ordinary, texts)
    )


def test_word_cache_eviction_preserves_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(codec_module, "_MAX_KNOWN_WORDS", 50)
    codec = Codec(vocabulary)
    for text in (generate_text(seed % 3, 40) for seed in range(8)):
        assert rows(*codec.encode(pa.array([text, ""]), end_id=7)) == [
            [*plain_ids(text), 7],
            [7],
        ]


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.from_json(vocabulary_path("word_bpe_49k.json"))


def test_edge_case_documents_round_trip(spark, vocabulary, plain_ids):
    encoded_df = encode_documents(
        make_corpus_df(spark, edge_case_documents()), vocabulary
    )
    assert row_multiset(encoded_df, "doc_id", "token_ids") == Counter(
        (doc_id, tuple(plain_ids(text))) for doc_id, text in edge_case_documents()
    )
    assert row_multiset(
        decode_documents(encoded_df, vocabulary), "doc_id", "text", "head", "tail"
    ) == Counter(
        (doc_id, text or "", b"", b"") for doc_id, text in edge_case_documents()
    )


def test_decode_returns_partial_utf8_bytes_in_head_and_tail(
    spark, vocabulary, plain_ids
):
    ids = plain_ids("a👩b")
    token_rows = [
        (1, ids[:2]),
        (2, ids[2:]),
        (3, None),
        (4, [None, -1, vocabulary.size]),
    ]
    encoded_df = create_small_df(spark, token_rows, "doc_id long, token_ids array<int>")
    first, second, null, unknown = sorted(
        decode_documents(encoded_df, vocabulary).collect()
    )
    assert (first.text, (first.tail + second.head).decode(), second.text) == (
        "a",
        "👩",
        "b",
    )
    assert (null.text, unknown.text) == ("", "\N{REPLACEMENT CHARACTER}" * 3)


def test_empty_table_round_trips(spark, vocabulary):
    assert decode_documents(
        encode_documents(make_corpus_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_round_trip_digests_match_tiktoken(spark, tiny_data_dir, by_ranks):
    def build_expected_row(doc_id, text):
        ids = by_ranks.encode_ordinary(text or "")
        contents = " ".join(map(str, ids)), text or ""
        return (
            doc_id,
            len(ids),
            *(sha256(content.encode()).hexdigest() for content in contents),
        )

    result_df = token_round_trip(spark, tiny_data_dir)
    assert row_multiset(
        result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ) == Counter(
        build_expected_row(*document)
        for document in read_sample_documents(tiny_data_dir)
    )
