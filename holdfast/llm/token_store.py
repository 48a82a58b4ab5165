"""Store a tokenised corpus as bit-packed binary shards with an index for random access.

A store is a directory. Each ``shard-*.bin`` file is a sequence of byte-aligned blocks. A block holds
the token ids of consecutive whole documents, packed at the minimum bit width for the vocabulary.
The Parquet table ``index`` has one row per block: ``shard``, ``byte_offset``, ``bits``, ``start``
(the block's global token offset), and the ``doc_ids`` and ``lengths`` of its documents.

Each task attempt writes a uniquely named shard, and the index is written last. A store without an
index is incomplete, and shards from failed attempts are never referenced. Executors access shards
through PyArrow, so the directory must be on a shared mount, HDFS or an object store it supports.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, get, lit, posexplode, xxhash64

from holdfast.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    split_batches,
)
from holdfast.llm.bit_packing import min_bit_width, pack_bits, unpack_bits
from holdfast.llm.bpe import prepare_tokenizer_input
from holdfast.llm.codec import codec_for
from holdfast.llm.raw_files import create_file, read_range
from holdfast.llm.shuffles import interim_tables, prefix_sums, get_shuffle_partitions
from holdfast.llm.vocabulary import Vocabulary
from holdfast.sources.storage import Location

_BLOCK_INDEX_SCHEMA = (
    "shard string, byte_offset long, bits int, doc_ids array<long>, lengths array<long>"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_store(
    docs: DataFrame, path: str, vocabulary: Vocabulary, eos_id: int
) -> None:
    """Tokenise each document, append ``eos_id``, and write the token ids to a new directory.

    Documents are sorted by ascending ``doc_id``, nulls first. Rows with duplicate ids are all
    written, ordered by text hash. Null or empty text produces only the EOS token, long documents
    are not split across blocks, and empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    folder_uri = Location(spark, path).create_folder().uri
    bit_width = min_bit_width(max(vocabulary.size, eos_id + 1))

    def write_shard(batches: Batches) -> Iterator[Columns]:
        blocks = split_batches(batches, "text")
        if (first_block := next(blocks, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        shard_name = f"shard-{partition_id:06d}-{uuid.uuid4().hex[:12]}.bin"
        with create_file(f"{folder_uri}/{shard_name}") as file:
            for block in chain([first_block], blocks):
                token_ids, offsets = codec_for(vocabulary).encode(block["text"], eos_id)
                yield {
                    "task": [partition_id],
                    "n_ids": [len(token_ids)],
                    "shard": [shard_name],
                    "byte_offset": [file.tell()],
                    "bits": [bit_width],
                    "doc_ids": [block["doc_id"].to_pylist()],
                    "lengths": [np.diff(offsets)],
                }
                file.write(pack_bits(token_ids, bit_width))

    sorted_docs = prepare_tokenizer_input(docs).orderBy("doc_id", xxhash64("text"))
    with interim_tables(spark) as materialize:
        blocks = materialize(
            map_batches(
                sorted_docs, write_shard, f"task int, n_ids long, {_BLOCK_INDEX_SCHEMA}"
            )
        )
        index = prefix_sums(blocks, ["task", "byte_offset"], {"start": "n_ids"})
        index.drop("task", "n_ids").write.parquet(f"{path}/index")


def _read_block_index(spark: SparkSession, path: str) -> DataFrame:
    if not Location(spark, f"{path}/index/_SUCCESS").exists():
        raise FileNotFoundError(f"no finished token store at {path}")
    index = spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, start long").parquet(
        f"{path}/index"
    )
    return index.withColumn("bit_offset", 8 * col("byte_offset"))


def _read_extents(extents: DataFrame, path: str) -> DataFrame:
    """Read each extent of consecutive documents with a single byte-range read."""
    folder_uri = Location(extents.sparkSession, path).uri

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for extent in chain.from_iterable(batch.to_pylist() for batch in batches):
            offsets = lengths_to_offsets(extent["lengths"])
            first_byte, skip_bits = divmod(extent["bit_offset"], 8)
            n_tokens = int(offsets[-1])
            bit_width = extent["bits"]
            n_bytes = -(-(skip_bits + n_tokens * bit_width) // 8)
            packed = read_range(f"{folder_uri}/{extent['shard']}", first_byte, n_bytes)
            yield {
                "doc_id": extent["doc_ids"],
                "start": extent["start"] + offsets[:-1],
                "n_tokens": extent["lengths"],
                "ids": to_binary_array(
                    unpack_bits(packed, bit_width, n_tokens, skip_bits), offsets
                ),
            }

    # Repartition for parallelism: the index is thousands of times smaller than the data it references.
    return map_batches(
        extents.repartition(get_shuffle_partitions(extents)),
        read_partition,
        _DOCUMENT_SCHEMA,
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned
    32-bit integers. A missing or truncated shard raises an error.
    """
    return _read_extents(_read_block_index(spark, path), path)


def fetch_documents(requested_ids: DataFrame, path: str) -> DataFrame:
    """Like ``read_token_store``, but read only the byte ranges of the requested ``doc_id`` values."""
    entries = _read_block_index(requested_ids.sparkSession, path).select(
        "*", posexplode("doc_ids").alias("place", "doc_id")
    )
    matches = entries.select("shard", "byte_offset", "place", "doc_id").join(
        requested_ids.select("doc_id"), "doc_id", "left_semi"
    )
    preceding_lengths = F.slice("lengths", 1, col("place"))
    token_offset = aggregate(
        preceding_lengths, lit(0).cast("long"), lambda acc, length: acc + length
    )
    extents = matches.join(
        _read_block_index(requested_ids.sparkSession, path), ["shard", "byte_offset"]
    ).select(
        "shard",
        "bits",
        (col("bit_offset") + token_offset * col("bits")).alias("bit_offset"),
        (col("start") + token_offset).alias("start"),
        array("doc_id").alias("doc_ids"),
        array(get("lengths", col("place"))).alias("lengths"),
    )
    return _read_extents(extents, path)
