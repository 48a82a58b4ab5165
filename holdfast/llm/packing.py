"""Build training sequences by power-of-two decomposition.

Each document is split into as many full-length segments as fit, and the remainder is split by its
binary representation: 2,348 tokens become 2,048 + 256 + 32 + 8 + 4. Each segment is its own
sequence, so no sequence spans documents or needs padding. A trainer samples each batch from one
bucket of equal-length sequences.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, spark_partition_id

from holdfast.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    split_batches,
)
from holdfast.llm.bpe import prepare_tokenizer_input
from holdfast.llm.codec import codec_for
from holdfast.llm.shuffles import broadcast_if_small, prefix_sums, store
from holdfast.llm.vocabulary import Vocabulary

_SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, place long"
)


def split_into_segments(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each segment, in token order."""
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = doc_tokens[:, None] // sizes
    counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_tokens)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(sizes, len(doc_tokens)), counts.ravel())


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``length``, ``ids`` and lineage columns.

    ``ids`` holds token ids as little-endian unsigned 32-bit integers, beginning at offset ``start``
    in document ``doc_id``. The document has ``doc_tokens`` tokens, the last of which is ``end_id``.
    Sequence ids are consecutive from 0, ordered by descending length and then by input order, so
    each bucket is a contiguous id range.

    A null or empty text yields only the end id, and a long text yields multiple sequences. Every
    row is packed, including rows with null or duplicate ids. Empty input yields no sequences.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")

    def tokenize_and_segment(batches: Batches) -> Iterator[Columns]:
        bucket_counts: dict[int, int] = {}
        for batch in split_batches(batches, "text"):
            ids, doc_offsets = codec_for(vocabulary).encode(batch["text"], end_id)
            doc_indices, lengths = split_into_segments(np.diff(doc_offsets), max_length)
            offsets = lengths_to_offsets(lengths)
            positions = np.empty_like(lengths)
            for length, count in zip(*np.unique(lengths, return_counts=True)):
                positions[lengths == length] = bucket_counts.get(length, 0) + np.arange(
                    count
                )
                bucket_counts[length] = bucket_counts.get(length, 0) + count
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": offsets[:-1] - doc_offsets[doc_indices],
                "length": lengths,
                "doc_tokens": np.diff(doc_offsets)[doc_indices],
                "ids": to_binary_array(ids, offsets),
                "place": positions,
            }

    # Each task counts its segments per bucket, so only the counts are shuffled, not the token ids.
    segments = map_batches(
        prepare_tokenizer_input(docs), tokenize_and_segment, _SEGMENT_SCHEMA
    )
    segments = store(segments.withColumn("task", spark_partition_id()))
    segment_counts = segments.groupBy("length", "task").count()
    id_offsets = store(
        prefix_sums(segment_counts, [desc("length"), "task"], {"first_id": "count"})
    )
    sequence_id = (col("first_id") + col("place")).alias("sequence_id")
    return segments.join(broadcast_if_small(id_offsets), ["length", "task"]).select(
        sequence_id, "length", "ids", "doc_id", "start", "doc_tokens"
    )
