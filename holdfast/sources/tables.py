"""Table readers that use explicit schemas to avoid a schema inference pass."""

import logging
import re
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast import schema
from holdfast.session import batched_listing
from holdfast.sources.csv_files import read_csv, read_csv_by_header
from holdfast.sources.storage import (
    HIDDEN_PREFIXES,
    Location,
    count_partitions,
    overwrite_output,
)

log = logging.getLogger(__name__)

WAREHOUSE_SCHEMAS = {
    "subscribers": schema.EXTRACT_SCHEMA,
    "subscriber_feed": schema.FEED_SCHEMA,
    "landing_files": schema.LANDING_SCHEMA,
    "score_log": schema.SCORED_SCHEMA,
    "holdout_scores": schema.HOLDOUT_SCHEMA,
    "model_nodes": schema.NODE_SCHEMA,
}

_PARQUET_MAGIC = b"PAR1"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table by name."""
    return spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise a ``ValueError`` if any columns are missing, listing them with ``source_name``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{source_name} lacks the column(s) {', '.join(missing)}")


def detect_file_format(spark: SparkSession, path: str) -> str:
    """Return 'parquet' or 'csv' based on the first data file at or under ``path``."""
    first_file = next(Location(spark, path).data_files(), None)
    if first_file is None:
        raise FileNotFoundError(f"no data files at {path}")
    # Check the extension first because a file that a stream is still writing has no content yet.
    is_parquet = first_file.path.endswith(".parquet") or first_file.starts_with(
        _PARQUET_MAGIC
    )
    return "parquet" if is_parquet else "csv"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files recursively, with partition discovery if all share the same layout."""
    root = Location(spark, path)
    folders = next(root.data_files()).path.removeprefix(root.path).split("/")[1:-1]
    with batched_listing(spark):
        recursive_df = spark.read.parquet(path, recursiveFileLookup=True)
        if not (folders and all("=" in name for name in folders)):
            return recursive_df
        # Strip file names and partition values from the paths to compare partition layouts.
        layouts = {
            re.sub(r"=[^/]*|[^/]*$", "", file) for file in recursive_df.inputFiles()
        }
        return spark.read.parquet(path) if len(layouts) == 1 else recursive_df


def read_files(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Recursively read Parquet, or CSV written by holdfast, with the declared schema."""
    if detect_file_format(spark, path) == "csv":
        return read_csv(spark, path, declared, keep_empty_text=True)
    # Applying the schema at read time would silently fill missing columns with nulls.
    df = read_parquet(spark, path)
    require_columns(df, declared.names, path)
    return df.to(declared)


def read_input(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read Parquet or CSV input from an external system, matching columns by name."""
    is_csv = detect_file_format(spark, path) == "csv"
    return (read_csv_by_header if is_csv else read_files)(spark, path, declared)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read the labelled extract from Parquet or from CSV with a header."""
    return read_input(spark, path, schema.EXTRACT_SCHEMA)


def read_output(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read job output at or under ``path``, or return an empty DataFrame if there is none yet."""
    root = Location(spark, path)
    if root.count_matches("*/_spark_metadata"):
        # Spark only uses a file sink's commit log when reading that sink's folder directly.
        names = [
            name for name in root.child_names() if not name.startswith(HIDDEN_PREFIXES)
        ]
        child_dfs = [
            read_output(spark, f"{root.path}/{name}", declared) for name in names
        ]
        return reduce(DataFrame.union, child_dfs, create_small_df(spark, [], declared))
    try:
        return read_files(spark, path, declared)
    except FileNotFoundError:
        log.info("no output at %s yet", path)
        return create_small_df(spark, [], declared)


def read_scored(
    spark: SparkSession, path: str, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Read all scored output at ``path``, given the ``extra_columns`` it was written with."""
    return read_output(spark, path, schema.build_scored_schema(extra_columns))


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame backed by the written files."""
    overwrite_output(df, path, "parquet", partition_by)
    with batched_listing(df.sparkSession):
        return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], row_schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python workers a list would require."""
    declared = (
        StructType.fromDDL(row_schema) if isinstance(row_schema, str) else row_schema
    )
    records = [dict(zip(declared.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(declared)), declared
    )


def ensure_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores before expensive per-row work.

    Large tables already have more splits than cores and are not shuffled.
    """
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(n_cores)
        if 2 * count_partitions(scan_df) <= n_cores
        else scan_df
    )
