"""CSV queries: parse and audit the deliveries archived in ``landing_files``, and export data."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.exchange import (
    audit_and_quarantine,
    export_deliveries,
    export_extract,
    read_deliveries,
)
from holdfast.operators import deliveries
from holdfast.sources.storage import new_scratch_path
from holdfast.sources.tables import read_table, ensure_parallelism, table_path


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "landing_files"))


def landing_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landing files with the declared schema and flag malformed lines."""
    return deliveries.parse_files(_read_landing_files(spark, data_dir))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that would be scored incorrectly and return each landing file's status."""
    return audit_and_quarantine(
        _read_landing_files(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def landing_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's inferred types, to show where schemas would differ between files."""
    return deliveries.inferred_types(_read_landing_files(spark, data_dir))


def extract_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the extract to CSV and read it back."""
    export_path = new_scratch_path(spark, "extract")
    return export_extract(spark, table_path(data_dir, "subscribers"), export_path)


def unlabelled_batch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all customers as unlabelled CSV batches of 50 rows and read them back."""
    export_path = new_scratch_path(spark, "deliveries")
    export_deliveries(spark, table_path(data_dir, "subscribers"), export_path)
    return read_deliveries(spark, export_path)
