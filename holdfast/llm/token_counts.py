"""Per-document token counts for flat, unindexed token files delimited by a separator token.

Files are split into fixed-size blocks that are scanned independently. Prefix sums over the
per-block token and separator counts give each block its global token offset and document index.
Fragments at block boundaries are then aggregated by document.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    col,
    explode,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
)

from holdfast.llm.batches import Batches, Columns, map_batches
from holdfast.llm.raw_files import read_range
from holdfast.llm.shuffles import (
    broadcast_if_small,
    prefix_sums,
    get_shuffle_partitions,
    store,
)

_BLOCK_SCAN_SCHEMA = "path string, offset long, n_ids long, ends array<long>"


def list_token_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively list each file's ``path`` (a URI) and ``length`` without opening it."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(path).select(col("_metadata.file_path").alias("path"), "length")


def _natural_sort_key(path_col: str) -> Column:
    """Build a natural sort key, so that ``shard_2`` sorts before ``shard_10``."""
    padded = regexp_replace(path_col, r"(\d+)", "0" * 19 + "$1")
    return regexp_replace(padded, r"0*(\d{20,})", "$1")


def _scan_blocks(
    files_df: DataFrame,
    separator_id: int,
    dtype: np.dtype,
    block_tokens: int,
    header_bytes: int,
) -> DataFrame:
    """Return each block's token count and the offsets immediately after its separators."""
    block_bytes = block_tokens * dtype.itemsize

    def scan(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for path, length, offset in zip(*batch.to_pydict().values()):
                if (length - header_bytes) % dtype.itemsize:
                    raise ValueError(f"{path} ends in the middle of an id")
                content = read_range(path, offset, min(block_bytes, length - offset))
                ids = np.frombuffer(content, dtype)
                ends = np.flatnonzero(ids == separator_id) + 1
                yield {
                    "path": [path],
                    "offset": [offset],
                    "n_ids": [len(ids)],
                    "ends": [ends],
                }

    start = lit(header_bytes).cast("long")
    step = lit(block_bytes).cast("long")
    blocks_df = (
        files_df.select("path", "length")
        .filter(col("path").isNotNull() & (col("length") > header_bytes))
        .distinct()
        .withColumn("offset", explode(sequence(start, col("length") - 1, step)))
    )
    return map_batches(
        blocks_df.repartition(get_shuffle_partitions(files_df)),
        scan,
        _BLOCK_SCAN_SCHEMA,
    )


def count_document_tokens(
    files_df: DataFrame,
    separator_id: int,
    dtype: str = "<u2",
    block_tokens: int = 2**22,
    header_bytes: int = 0,
) -> DataFrame:
    """Count tokens per document in files from ``list_token_files``, reading ids as ``dtype``.

    Files are read as one stream in natural path order, so a document may span any number of blocks
    and files. ``document`` is the zero-based document index, ``start`` is its token offset in the
    stream, and ``n_tokens`` is its length excluding the separator. Consecutive separators produce a
    document with 0 tokens. Tokens after the last separator form a document with ``terminated`` set
    to false.

    Empty files and rows with a null path or length are skipped, and duplicate file entries are
    counted once. Empty input returns an empty DataFrame. A file that ends in a truncated token id
    raises an error.
    """
    blocks_df = store(
        _scan_blocks(
            files_df, separator_id, np.dtype(dtype), block_tokens, header_bytes
        )
    )
    counts_df = blocks_df.select(
        "path", "offset", "n_ids", size("ends").alias("n_ends")
    )
    order_by = [_natural_sort_key("path"), "path", "offset"]
    offsets_df = prefix_sums(
        counts_df, order_by, {"ids_before": "n_ids", "documents_before": "n_ends"}
    )
    joined_df = blocks_df.join(
        broadcast_if_small(store(offsets_df.drop("n_ids"))), ["path", "offset"]
    )

    fragment_bounds = arrays_zip(
        array_prepend("ends", lit(0).cast("long")).alias("begin"),
        array_append("ends", col("n_ids")).alias("end"),
    )
    is_terminated = col("place") < col("n_ends")
    fragments_df = (
        joined_df.select("*", posexplode(fragment_bounds).alias("place", "cut"))
        .filter(col("cut.end") > col("cut.begin"))
        .select(
            (col("documents_before") + col("place")).alias("document"),
            (col("ids_before") + col("cut.begin")).alias("start"),
            (col("cut.end") - col("cut.begin") - is_terminated.cast("long")).alias(
                "n_tokens"
            ),
            is_terminated.alias("terminated"),
            (is_terminated & (col("place") > 0)).alias("whole"),
        )
    )
    merged_df = (
        fragments_df.filter(~col("whole"))
        .groupBy("document")
        .agg(F.min("start"), F.sum("n_tokens"), F.max("terminated"))
    )
    return fragments_df.filter("whole").drop("whole").union(merged_df)
