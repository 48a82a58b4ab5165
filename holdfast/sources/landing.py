"""Readers for the landing folder, where upstream systems deliver files.

Files and folders whose names start with ``_`` or ``.`` are hidden, as is everything under them.
"""

import bz2
import gzip
import hashlib
import json
import logging
import zlib
from collections.abc import Iterator, Mapping
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_like, regexp_replace
from pyspark.sql.types import StructType

from holdfast.session import batched_listing, small_file_settings
from holdfast.sources.csv_files import LOSSLESS_READ_OPTIONS
from holdfast.sources.storage import Location
from holdfast.sources.tables import overwrite_table, create_small_df

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_DECOMPRESSORS = {
    ".gz": gzip.decompress,
    ".bz2": bz2.decompress,
    ".deflate": zlib.decompress,
}

# Checksum sidecar files that Hadoop creates when writing to a local file system.
_CHECKSUM_FILE_PATTERN = r"(^|/)\.[^/]*\.crc$"

_MAX_LOGGED_FOLDERS = 20


def _is_hidden(relative_path: Column | str) -> Column:
    return regexp_like(relative_path, lit(r"(^|/)[_.]"))


def list_recursive(spark: SparkSession, path: str) -> DataFrame:
    """List a folder recursively as relative ``file_path``, ``is_folder``, ``size`` and ``hidden``.

    Spark's own listing omits hidden and empty entries. Instead, top-level folders are distributed
    across tasks, which traverse them using Arrow file systems.
    """
    uri = Location(spark, path).arrow_uri
    schema = pa.schema(
        {"file_path": pa.string(), "is_folder": pa.bool_(), "size": pa.int64()}
    )
    schema_ddl = "file_path string, is_folder boolean, size long"

    def expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(uri)
            for batch in batches:
                yield batch.cast(schema)
                for folder in batch["file_path"].filter(batch["is_folder"]).to_pylist():
                    selector = FileSelector(
                        str(PurePosixPath(root, folder)), True, recursive
                    )
                    infos = file_system.get_file_info(selector)
                    paths = [
                        str(PurePosixPath(info.path).relative_to(root))
                        for info in infos
                    ]
                    is_folder = [info.type == FileType.Directory for info in infos]
                    yield pa.record_batch(
                        [paths, is_folder, [info.size for info in infos]], schema
                    )

        return entries_df.mapInArrow(expand_batches, schema_ddl)

    top_level_df = expand_folders(
        create_small_df(spark, [("", True, None)], schema_ddl), recursive=False
    )
    repartitioned_df = top_level_df.filter(col("file_path") != "").repartition(
        spark.sparkContext.defaultParallelism
    )
    return (
        expand_folders(repartitioned_df, recursive=True)
        .filter(~col("file_path").rlike(_CHECKSUM_FILE_PATTERN))
        .withColumn("hidden", _is_hidden("file_path"))
    )


def report_skipped_folders(spark: SparkSession, path: str, report_path: str) -> None:
    """Write the outermost hidden folders under ``path`` to a table and log a warning."""
    parent = regexp_replace("file_path", "[^/]*$", "")
    hidden_df = (
        list_recursive(spark, path)
        .filter("is_folder AND hidden")
        .filter(~_is_hidden(parent))
    )
    try:
        report_df = overwrite_table(
            hidden_df.select(col("file_path").alias("folder")), report_path
        )
    except PythonException as error:
        log.warning(
            "hidden folders are skipped, but Arrow cannot list %s: %s", path, error
        )
        return
    if folders := [
        row.folder for row in report_df.orderBy("folder").head(_MAX_LOGGED_FOLDERS)
    ]:
        log.warning(
            "skipping hidden folders, all listed at %s: %s",
            report_path,
            ", ".join(folders),
        )


def _decode_files(
    files_df: DataFrame, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Decode files to a relative ``file_path`` and ``file_text``, or a decompression ``fault``.

    Spark reads the bytes, so I/O errors fail the task and are retried. Only corrupt content is
    reported in ``fault``, and a corrupt file is never partially ingested.
    """
    spark = files_df.sparkSession
    root = unquote(urlsplit(Location(spark, path).uri).path)
    quarantine_uri = quarantine_path and Location(spark, quarantine_path).arrow_uri
    schema = pa.schema(dict.fromkeys(("file_path", "file_text", "fault"), pa.string()))

    def write_quarantine_record(record: dict[str, str]) -> None:
        """Write the record as JSON, with a deterministic name so task retries are idempotent."""
        file_system, folder = FileSystem.from_uri(quarantine_uri)
        file_system.create_dir(folder)
        name = hashlib.sha256(record["file_path"].encode()).hexdigest()
        with file_system.open_output_stream(f"{folder}/{name}.json") as stream:
            stream.write(json.dumps(record).encode())

    def decode_file(uri: str, content: bytes) -> dict[str, str]:
        file = PurePosixPath(unquote(urlsplit(uri).path))
        relative_parts = file.parts[len(PurePosixPath(root).parts) :]
        record = {"file_path": "/".join(relative_parts) or file.name}
        try:
            decompressed = _DECOMPRESSORS.get(file.suffix, bytes)(content)
        except (OSError, EOFError, ValueError, zlib.error) as error:
            record["fault"] = str(error)
            if quarantine_uri:
                write_quarantine_record(record)
            return record
        return record | {"file_text": decompressed.decode("utf-8-sig", "replace")}

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(decode_file, *batch.to_pydict().values())), schema
            )

    decoded_df = files_df.select("_metadata.file_path", "content").mapInArrow(
        decode_batches, "file_path string, file_text string, fault string"
    )
    # Spark does not filter out hidden names that look like partitions or Parquet summary files.
    return decoded_df.filter(~_is_hidden("file_path"))


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all non-hidden, non-empty files as ``file_path``, ``file_text`` and ``fault``."""
    with batched_listing(spark), small_file_settings(spark):
        return _decode_files(
            spark.read.load(path, "binaryFile", recursiveFileLookup=True), path
        )


def _read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str,
    files_per_trigger: int,
    archive_path: str | None,
    options: Mapping[str, str],
) -> DataFrame:
    """Open a file stream that includes subfolders and old files.

    By default, Spark skips subfolders and files more than a week older than the newest file.
    """
    source_options = {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
        "maxFilesPerTrigger": files_per_trigger,
    }
    if archive_path:
        source_options |= {"cleanSource": "archive", "sourceArchiveDir": archive_path}
    with batched_listing(spark):
        return spark.readStream.load(
            path, file_format, schema, **source_options, **options
        )


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str,
    files_per_trigger: int,
    archive_path: str | None = None,
) -> DataFrame:
    """Stream Parquet files, or CSV files written by holdfast, with an explicit schema."""
    options = LOSSLESS_READ_OPTIONS if file_format == "csv" else {}
    return _read_file_stream(
        spark, path, schema, file_format, files_per_trigger, archive_path, options
    )


def stream_deliveries(
    spark: SparkSession,
    path: str,
    quarantine_path: str,
    files_per_trigger: int,
    archive_path: str | None = None,
) -> DataFrame:
    """Stream incoming files with the same columns as ``read_landing_folder``.

    Each corrupt file is recorded in a separate JSON file under ``quarantine_path``.
    """
    with small_file_settings(spark):
        files_df = _read_file_stream(
            spark,
            path,
            _BINARY_FILE_SCHEMA,
            "binaryFile",
            files_per_trigger,
            archive_path,
            {},
        )
    return _decode_files(files_df, path, quarantine_path)
