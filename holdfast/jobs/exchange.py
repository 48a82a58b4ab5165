"""CSV exchange with external systems: outbound exports and inbound file validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    input_file_name,
    lit,
    raise_error,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from holdfast import console
from holdfast.operators.deliveries import (
    DELIVERY_ROWS,
    audit_files,
    batch_name,
    inferred_types,
    assign_deliveries,
    parse_files,
    quarantined_lines,
)
from holdfast.schema import EXTRACT_SCHEMA, SUBSCRIBER_SPEC
from holdfast.sources.csv_files import read_csv, write_csv
from holdfast.sources.landing import list_recursive, read_landing_folder
from holdfast.sources.storage import Location, count_partitions
from holdfast.sources.tables import read_extract, overwrite_table

DELIVERIES_PER_FOLDER = 200

# Each file gets its own parser, which by default allocates buffers for a million characters and
# 20,480 columns. A coalesced task retains one parser per split, so the buffers must be small.
# Longer files and values just refill the buffer.
_SMALL_BUFFER_CSV_OPTIONS = {"inputBufferSize": "16384", "maxColumns": "256"}


def export_extract(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Export the labelled extract as CSV with headers, overwriting any previous export.

    Returns the export as read back. All values round-trip except empty strings, which become null.
    """
    write_csv(read_extract(spark, input_path), output_path)
    return read_csv(spark, output_path, EXTRACT_SCHEMA)


def export_deliveries(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rows_per_delivery: int = DELIVERY_ROWS,
) -> None:
    """Write the extract without its label column as CSV deliveries for the scoring stream.

    Each delivery is one file. The delivery number is the partition value in ``first_batch=N`` plus
    the counter at the end of the file name.
    """
    records = read_extract(spark, input_path).drop(SUBSCRIBER_SPEC.label_column)
    first_batch = col("delivery_no") - col("delivery_no") % DELIVERIES_PER_FOLDER
    # File creation, not data volume, dominates the cost, so the tasks must not be coalesced.
    n_tasks = max(spark.sparkContext.defaultParallelism, count_partitions(records))
    partitioned_df = (
        assign_deliveries(records, rows_per_delivery)
        .select(first_batch.alias("first_batch"), *records.columns)
        .repartition(n_tasks, "first_batch")
    )
    write_csv(
        partitioned_df,
        output_path,
        "first_batch",
        maxRecordsPerFile=str(rows_per_delivery),
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read ``export_deliveries`` output, adding a ``batch_name`` derived from each file path."""
    fields = [
        field for field in EXTRACT_SCHEMA if field.name != SUBSCRIBER_SPEC.label_column
    ]
    path_pattern = r"/first_batch=(\d+)/[^/]*c(\d+)\.csv$"
    base_no, file_no = (
        regexp_extract(input_file_name(), path_pattern, n) for n in (1, 2)
    )
    records = read_csv(spark, path, StructType(fields), **_SMALL_BUFFER_CSV_OPTIONS)
    df = records.select(
        batch_name(base_no.cast("long") + file_no.cast("long")), *records.columns
    )
    # Spark assumes a 4 MB open cost per file, which would create a task for every few deliveries.
    n_partition_dirs = Location(spark, path).count_matches("first_batch=*")
    return df.coalesce(max(spark.sparkContext.defaultParallelism, n_partition_dirs))


def audit_and_quarantine(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Overwrite the quarantine with lines that would score incorrectly; return the file audit."""
    overwrite_table(quarantined_lines(files), quarantine_path)
    return audit_files(files)


def audit_landing_folder(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Validate every file in a landing folder against the declared schema.

    Writes the ``audit``, ``quarantine`` and ``inferred_types`` tables and returns ``audit``. Hidden
    files and files in hidden folders are marked 'ignored', and corrupt archives 'unreadable'.
    """
    files = read_landing_folder(spark, input_path)
    overwrite_table(inferred_types(files), f"{output_path}/inferred_types")
    readable_files = files.filter(col("fault").isNull())
    audit = audit_and_quarantine(readable_files, f"{output_path}/quarantine")
    skip_status = when(col("hidden"), "ignored").when(col("size") == 0, "empty")
    all_files = (
        list_recursive(spark, input_path)
        .filter(~col("is_folder"))
        .join(audit, "file_path", "full")
        .withColumn(
            "file_status", coalesce("file_status", skip_status.otherwise("unreadable"))
        )
    )
    saved_audit = overwrite_table(
        all_files.select(audit.columns).fillna(0), f"{output_path}/audit"
    )
    console.show("Files by status", saved_audit.groupBy("file_status").count())
    return saved_audit


def load_landing_folder(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Parse every file in a landing folder into one typed table, flagging malformed lines.

    Fails if an archive cannot be decompressed.
    """
    message = concat("file_path", lit(" cannot be unpacked: "), "fault")
    text = when(col("fault").isNull(), col("file_text")).otherwise(raise_error(message))
    files = read_landing_folder(spark, input_path).withColumn("file_text", text)
    return overwrite_table(parse_files(files), output_path)
