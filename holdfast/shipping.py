"""Distribute this package to executors so that Python workers can import it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from holdfast.sources.storage import Location, new_scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to executors once per SparkContext, unless loaded from ``--py-files``."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_location = Location(spark, f"{new_scratch_path(spark, package_dir.name)}.zip")
    zip_location.create_file(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.uri)
    _shipped_contexts.add(spark.sparkContext)
