"""SparkSession setup for the CLI, and context managers for temporary Spark configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    # The progress bar would interleave with the tables that the jobs print.
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoints written by ``materialize`` once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site adds milliseconds to every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session or create one. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=_JOB_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit parallel file listing to one task per core. Spark defaults to one per directory."""
    num_cores = str(spark.sparkContext.defaultParallelism)
    return session_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores}
    )


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Reduce per-file driver overhead when reading many small files.

    Spark's default open cost of 4 MB packs only a few files into each task. File listing also
    fetches block locations, but data locality doesn't help a task that reads hundreds of files.
    """
    return session_defaults(
        spark,
        {
            "spark.sql.files.openCostInBytes": "32k",
            "spark.sql.sources.ignoreDataLocality": "true",
        },
    )
