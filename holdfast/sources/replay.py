"""Replay archived tables into stream input folders to run streaming jobs on historical data."""

import math
from collections.abc import Iterator
from itertools import pairwise
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    sha2,
    timestamp_micros,
    unix_micros,
    when,
)

from holdfast.operators.quantiles import approx_quantiles
from holdfast.sources.storage import Location

_MIN_FILE_ROWS = 10_000

_SAFE_NAME_PATTERN = r"\.?\w[\w=-]{0,200}"
_SAFE_PATH_PATTERN = rf"\A(?:{_SAFE_NAME_PATTERN}/){{0,10}}(?:{_SAFE_NAME_PATTERN}\.csv(?:\.tmp)?|_SUCCESS)\z"


def split_by_time(df: DataFrame, time_column: str, n_splits: int) -> list[DataFrame]:
    """Split a DataFrame into consecutive time ranges with roughly equal row counts.

    Every row belongs to exactly one split. Rows with a null timestamp go to the first.
    """
    timestamp = col(time_column)
    probabilities = [i / n_splits for i in range(1, n_splits)]
    quantiles = df.agg(approx_quantiles(unix_micros(timestamp), probabilities)).first()[
        0
    ]
    bounds = [
        timestamp_micros(lit(micros))
        for micros in quantiles or [0] * len(probabilities)
    ]
    predicates = [
        timestamp.isNull() | (timestamp <= bounds[0]),
        *[(timestamp > start) & (timestamp <= end) for start, end in pairwise(bounds)],
        timestamp > bounds[-1],
    ]
    return [df.filter(predicate) for predicate in predicates]


def write_stream_input(df: DataFrame, folder: str, n_batches: int = 1) -> int:
    """Append rows to a stream input folder as Parquet, preserving order and avoiding a shuffle.

    Returns the files per trigger needed to read them in about ``n_batches`` micro-batches.
    """
    spark = df.sparkSession
    input_dir = Location(df.sparkSession, folder)
    rows_per_batch = max(1, math.ceil(df.count() / n_batches))
    rows_per_core = math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism)
    rows_per_file = min(rows_per_batch, max(rows_per_core, _MIN_FILE_ROWS))

    n_existing_files = input_dir.count_matches("*.parquet")
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder, mode="append")
    return max(
        1,
        math.ceil(
            (input_dir.count_matches("*.parquet") - n_existing_files) / n_batches
        ),
    )


def _safe_restore_path() -> Column:
    """Return an archived file's original path if it is safe, otherwise a hash-based path.

    An uncompressed file named ``.gz`` would be treated as gzip, Spark fails on colons, and ``..``
    would allow path traversal. Files hidden by their own name or a parent folder's stay hidden.
    """
    path = col("file_path")
    hidden_prefix = regexp_extract(path, r"(?:\A|/)([_.])", 1)
    hashed_path = concat(lit("renamed/"), hidden_prefix, sha2(path, 256), lit(".csv"))
    return when(path.rlike(_SAFE_PATH_PATTERN), path).otherwise(hashed_path)


def restore_landing_folder(files_df: DataFrame, folder: str) -> None:
    """Restore the original folder tree from archived ``file_path, file_text`` rows.

    Spark's writers cannot set file names, so tasks write through Arrow file systems. Task retries
    are idempotent: they write the same bytes to the same paths.
    """
    uri = Location(files_df.sparkSession, folder).create_folder().arrow_uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for path, text in zip(batch["path"].to_pylist(), batch["file_text"]):
                target = PurePosixPath(root, path)
                file_system.create_dir(str(target.parent))
                with file_system.open_output_stream(
                    str(target), compression=None
                ) as stream:
                    stream.write(text.as_buffer())
            yield batch.select(["path"])

    sanitized_df = files_df.select(_safe_restore_path().alias("path"), "file_text")
    sanitized_df.mapInArrow(write_files, "path string").write.save(
        format="noop", mode="append"
    )
