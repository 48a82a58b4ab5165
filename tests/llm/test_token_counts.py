from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from holdfast.llm.token_counts import count_document_tokens, list_token_files
from holdfast.sources.tables import create_small_df
from tests.llm.samples import row_multiset

SEPARATOR_ID = 0x0100


def reference_token_counts(ids):
    documents, start = [], 0
    for position, token in enumerate(ids):
        if token == SEPARATOR_ID:
            documents.append((len(documents), start, position - start, True))
            start = position + 1
    if start < len(ids):
        documents.append((len(documents), start, len(ids) - start, False))
    return Counter(documents)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("id_type", "block_ids", "header", "ending"),
    [("<u2", 7, b"", [1, 1]), (">u4", 1000, b"head", [SEPARATOR_ID])],
)
def test_counts_tokens_across_block_and_file_boundaries(
    spark, tmp_path, id_type, block_ids, header, ending
):
    # Two consecutive IDs of 1 contain the separator's byte pattern at an unaligned offset.
    random_ids = (
        np.random.default_rng(0)
        .choice([1, 2, SEPARATOR_ID], 200, p=[0.6, 0.2, 0.2])
        .tolist()
    )
    ids = [SEPARATOR_ID, SEPARATOR_ID, *random_ids, *[3] * 150, *random_ids, *ending]
    for i, shard in enumerate(
        np.split(np.array(ids, id_type), [0, *range(14, 540, 42)])
    ):
        (tmp_path / f"shard {i}.bin").write_bytes(header + shard.tobytes())
    (tmp_path / "notes.txt").write_text("not a token file")

    listing_df = list_token_files(spark, str(tmp_path), "*.bin")
    nulls_df = create_small_df(
        spark, [(None, 4), ("file:/nowhere", None)], "path string, length long"
    )
    files_df = (
        listing_df.union(listing_df)
        .union(nulls_df)
        .withColumns({"offset": lit(1), "ends": lit(2)})
    )
    counts_df = count_document_tokens(
        files_df, SEPARATOR_ID, id_type, block_ids, len(header)
    )
    assert row_multiset(
        counts_df, "document", "start", "n_tokens", "terminated"
    ) == reference_token_counts(ids)


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_document_tokens(
        list_token_files(spark, str(tmp_path)), SEPARATOR_ID
    ).isEmpty()


def test_file_truncated_mid_token_raises(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(bytes(5))
    with pytest.raises(PythonException, match="middle of an id"):
        count_document_tokens(list_token_files(spark, str(tmp_path)), SEPARATOR_ID)
