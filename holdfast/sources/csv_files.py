"""CSV readers and writers, and the lossless dialect used for all CSV output."""

import csv
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    regexp_replace,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from holdfast.session import batched_listing
from holdfast.sources.storage import MULTILINE_MARKER, Location, overwrite_output

MULTILINE_CONF_KEY = "spark.holdfast.csv.lineBreaks"

_DIALECT = {"header": "true", "escape": '"'}

# Spark's defaults would trim whitespace and truncate timestamps to milliseconds.
WRITE_OPTIONS = _DIALECT | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them if
# nullValue is something else, so use a sentinel that starts with a Unicode noncharacter.
_KEEP_EMPTY_TEXT = {"nullValue": f"{chr(0xFFFE)}null"}

# By default, the reader treats NUL as an additional escape character and drops it.
_READ_OPTIONS = _DIALECT | {"charToEscapeQuoteEscaping": '"'}

# In multiline mode, an unescaped quote would otherwise consume the records that follow it.
_STRICT_QUOTE_OPTIONS = {"mode": "FAILFAST", "unescapedQuoteHandling": "RAISE_ERROR"}

LOSSLESS_READ_OPTIONS = _READ_OPTIONS | _KEEP_EMPTY_TEXT | {"multiLine": "true"}


def write_csv(
    df: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> None:
    """Write a DataFrame as CSV files with headers, overwriting any previous output."""
    overwrite_output(df, path, "csv", partition_by, **WRITE_OPTIONS, **options)
    (Location(df.sparkSession, path) / MULTILINE_MARKER).create_text("")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    keep_empty_text: bool = False,
    line_breaks: bool = True,
    **options: str | bool,
) -> DataFrame:
    """Read CSV files recursively with an explicit schema, matching columns by position.

    ``line_breaks`` allows multiline quoted values, but limits parallelism to one task per file.
    """
    reader = spark.read.options(
        **_READ_OPTIONS, multiLine=line_breaks, recursiveFileLookup=True
    )
    if keep_empty_text:
        reader = reader.options(**_KEEP_EMPTY_TEXT)
    with batched_listing(spark):
        return reader.options(**options).schema(schema).csv(path)


def _read_non_blank_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read non-blank lines. ``opens`` is the path hash in a file's first split, otherwise null."""
    with batched_listing(spark):
        raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    line = make_valid_utf8(regexp_replace("value", r"\r\z", ""))
    file_id = when(
        col("_metadata.file_block_start") == 0, xxhash64("_metadata.file_path")
    )
    return raw_df.select(line.alias("line"), file_id.alias("opens")).filter(
        trim("line") != ""
    )


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw ``line`` recursively, skipping blanks and headers. Large files are split."""

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_id = pa.nulls(1, pa.int64())
        for batch in filter(len, batches):
            file_ids = batch["opens"]
            same_file = pc.equal(
                file_ids, pa.concat_arrays([prev_id, file_ids[:-1]])
            ).fill_null(False)
            yield batch.filter(pc.or_(same_file, file_ids.is_null())).select(["line"])
            prev_id = file_ids[-1:]

    return _read_non_blank_lines(spark, path).mapInArrow(drop_headers, "line string")


def _find_column_index(name: str, header: list[str], path: str) -> int:
    for normalize in str.lower, lambda column: column.lower().replace("_", "").strip():
        indices = [
            i for i, column in enumerate(header) if normalize(column) == normalize(name)
        ]
        if len(indices) > 1:
            raise ValueError(f"the header at {path} repeats the column {name}")
        if indices:
            return indices[0]
    raise ValueError(f"the header at {path} lacks the column {name}")


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    declared: StructType,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read the declared columns by name, ignoring case and, as a fallback, underscores.

    Extra columns are dropped, values that cannot be cast become null, and all files must have the
    same header. Each line is one row, so an unescaped quote affects only that row, unless multiline
    mode is enabled by ``line_breaks``, the session's ``MULTILINE_CONF_KEY`` or the marker file
    created by ``write_csv``. In multiline mode, a truncated record raises an error.
    """
    if line_breaks is None:
        has_marker = (Location(spark, path) / MULTILINE_MARKER).exists()
        line_breaks = (
            has_marker or spark.conf.get(MULTILINE_CONF_KEY, "false").lower() == "true"
        )
    header_row = (
        _read_non_blank_lines(spark, path).filter(col("opens").isNotNull()).first()
    )
    header = next(csv.reader([header_row.line])) if header_row else declared.names
    indices = [_find_column_index(name, header, path) for name in declared.names]

    # Spark can only validate file headers against a schema with unique column names.
    positional_names = [f"_c{index}" for index in range(len(header))]
    names_unique = len({column.lower() for column in header if column}) == len(header)
    names = header if names_unique else positional_names
    string_schema = StructType([StructField(name, StringType()) for name in names])
    options = {"enforceSchema": not names_unique} | (
        _STRICT_QUOTE_OPTIONS if line_breaks else {}
    )
    raw_df = read_csv(spark, path, string_schema, line_breaks=line_breaks, **options)
    return raw_df.toDF(*positional_names).select(
        [
            col(positional_names[index]).try_cast(field.dataType).alias(field.name)
            for index, field in zip(indices, declared)
        ]
    )
