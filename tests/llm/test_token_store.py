import shutil
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from holdfast.llm.bit_packing import min_bit_width, pack_bits, unpack_bits
from holdfast.llm.queries import STORE_END_ID, stored_tokens
from holdfast.llm.token_store import (
    fetch_documents,
    read_token_store,
    write_token_store,
)
from holdfast.sources.tables import create_small_df
from tests.llm.samples import (
    row_multiset,
    make_corpus_df,
    edge_case_documents,
    read_sample_documents,
)
from tests.support import session_settings

# This EOS token ID needs 17 bits, so most documents do not start on a byte boundary.
LARGE_EOS_ID = 70_000


@pytest.fixture(scope="module")
def odd_store(spark, vocabulary, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a store"
    multi_block_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with session_settings(spark, multi_block_conf):
        write_token_store(
            make_corpus_df(spark, edge_case_documents()),
            str(path),
            vocabulary,
            LARGE_EOS_ID,
        )
    return path


def test_min_bit_width_for_vocabulary_size():
    assert [min_bit_width(n) for n in (1, 2, 3, 256, 257, 50_257, 2**32)] == [
        1,
        1,
        2,
        8,
        9,
        16,
        32,
    ]


@settings(deadline=None, max_examples=300)
@given(
    bits=st.integers(1, 32),
    values=st.lists(st.integers(0, 2**32 - 1)),
    skip=st.integers(0, 20),
)
def test_bit_packing_is_little_endian_and_round_trips(bits, values, skip):
    ids = [value % 2**bits for value in values]
    packed_int = sum(value << bits * position for position, value in enumerate(ids))
    packed = pack_bits(np.array(ids, "<u4"), bits).tobytes()
    assert packed == packed_int.to_bytes((len(ids) * bits + 7) // 8, "little")
    skip = min(skip, len(ids))
    assert (
        unpack_bits(packed, bits, len(ids) - skip, skip * bits).tolist() == ids[skip:]
    )


def test_id_exceeding_bit_width_raises():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], "<u4"), 3)


def test_edge_case_documents_round_trip_in_order(spark, odd_store, plain_ids):
    rows = sorted(
        read_token_store(spark, str(odd_store)).collect(), key=lambda row: row.start
    )
    assert Counter((row.doc_id, row.ids) for row in rows) == Counter(
        (doc_id, np.array([*plain_ids(text), LARGE_EOS_ID], "<u4").tobytes())
        for doc_id, text in edge_case_documents()
    )
    assert [row.doc_id for row in rows] == [None] * 3 + [-5, *range(1, 9), 8, 9, 9, 10]
    *offsets, n_ids = accumulate((row.n_tokens for row in rows), initial=0)
    assert [row.start for row in rows] == offsets
    shard_sizes = [shard.stat().st_size for shard in odd_store.glob("*.bin")]
    assert len(shard_sizes) == 3 and 0 <= sum(shard_sizes) - n_ids * 17 / 8 < len(rows)


def test_fetches_documents_by_id(spark, odd_store):
    doc_ids_df = create_small_df(
        spark, [(2,), (7,), (7,), (9,), (99,), (None,)], "doc_id long"
    )
    expected_df = read_token_store(spark, str(odd_store)).filter("doc_id IN (2, 7, 9)")
    assert row_multiset(
        fetch_documents(doc_ids_df, str(odd_store)), "*"
    ) == row_multiset(expected_df, "*")


def test_orphaned_shard_is_ignored_and_truncated_shard_raises(
    spark, odd_store, tmp_path
):
    store_copy = shutil.copytree(odd_store, tmp_path / "copy")
    shard = min(store_copy.glob("*.bin"))
    (store_copy / "shard-000000-abandoned.bin").write_bytes(shard.read_bytes()[:5])
    assert read_token_store(spark, str(store_copy)).count() == len(
        edge_case_documents()
    )
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="ends before byte"):
        read_token_store(spark, str(store_copy)).collect()


def test_empty_store_reads_as_empty_and_is_not_overwritten(spark, vocabulary, tmp_path):
    path = str(tmp_path / "store")
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, path)
    write_token_store(make_corpus_df(spark, []), path, vocabulary, STORE_END_ID)
    assert read_token_store(spark, path).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(make_corpus_df(spark, []), path, vocabulary, STORE_END_ID)


def test_sample_corpus_round_trips(spark, tiny_data_dir, plain_ids):
    expected, start = Counter(), 0
    for doc_id, text in sorted(read_sample_documents(tiny_data_dir)):
        ids = np.array([*plain_ids(text), STORE_END_ID], "<u4")
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert row_multiset(stored_tokens(spark, tiny_data_dir), "*") == expected
