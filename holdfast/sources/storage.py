"""Working storage shared by all executors, and file utilities for any Hadoop path."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"
HIDDEN_PREFIXES = ("_", ".")

# Marker file indicating that CSV files in the same folder may contain multiline values.
MULTILINE_MARKER = "_line_breaks"

# Name prefixes of the files and folders created by a Spark write, including an interrupted one.
_OUTPUT_NAME_PATTERN = re.compile(
    rf"\.?(part-\d|_SUCCESS|_temporary|spark-staging-|{MULTILINE_MARKER})"
)
_PARTITION_NAME_PATTERN = re.compile(r"\w+=")


def get_working_dir(spark: SparkSession) -> str:
    """Return the shared working directory configured by ``spark.checkpoint.dir``.

    In local mode, this falls back to a temporary directory that is deleted on exit. Executors on
    a cluster could not access that directory, so the setting is required there.
    """
    working_dir = (
        spark.conf.get(CHECKPOINT_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if working_dir:
        return working_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_CONF_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="holdfast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the working directory."""
    return f"{get_working_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the working directory, freezing its rows, partitions and order."""
    spark = df.sparkSession
    working_dir = get_working_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(working_dir)
    checkpoint_df = df.checkpoint()
    # coalesce(1) tells the planner there is a single partition, so it skips downstream shuffles.
    return (
        checkpoint_df.coalesce(1)
        if count_partitions(checkpoint_df) == 1
        else checkpoint_df
    )


def count_partitions(df: DataFrame) -> int:
    """Count the partitions of a scan or materialized DataFrame. Other inputs trigger execution."""
    return df.rdd.getNumPartitions()


def _contains_only_output(folder: "Location") -> bool:
    def is_output(name: str) -> bool:
        if _PARTITION_NAME_PATTERN.match(name):
            return _contains_only_output(folder / name)
        return bool(_OUTPUT_NAME_PATTERN.match(name))

    return not folder.is_file() and all(map(is_output, folder.child_names()))


def overwrite_output(
    df: DataFrame, path: str, file_format: str, partition_by: str | None, **options: str
) -> None:
    """Overwrite previous Spark output. Raise ``FileExistsError`` if the path has other content."""
    if not _contains_only_output(Location(df.sparkSession, path)):
        raise FileExistsError(
            f"{path} holds files that no job wrote; choose another output path"
        )
    writer = df.write.options(**options, partitionOverwriteMode="static")
    writer.save(path, file_format, mode="overwrite", partitionBy=partition_by)


class Location:
    """A file or folder accessed through the same Hadoop file systems that Spark uses."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries that have no default file system."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    @property
    def arrow_uri(self) -> str:
        """``uri`` with a scheme that Arrow file systems recognize."""
        return re.sub("^s3[an]:", "s3:", self.uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def file_size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def child_names(self) -> Iterator[str]:
        """Lazily yield the entry names in this folder, or nothing if it is not a folder."""
        if self._fs.isDirectory(self._path):
            listing = self._fs.listStatusIterator(self._path)
            while listing.hasNext():
                yield listing.next().getPath().getName()

    def data_files(self) -> Iterator["Location"]:
        """Lazily yield the files at or under this path that are visible to Spark's readers."""
        if self.is_file():
            yield self
        for name in self.child_names():
            if not name.startswith(HIDDEN_PREFIXES):
                yield from (self / name).data_files()

    def count_matches(self, pattern: str) -> int:
        """Count the entries in this folder that match a glob pattern."""
        return len(self._fs.globStatus((self / pattern)._path) or ())

    def starts_with(self, signature: bytes) -> bool:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readNBytes(len(signature))) == signature

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        self.create_file(text.encode())

    def create_file(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(
            self._spark, f"{self.path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(content)
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)

    def create_folder(self) -> "OwnFolder":
        """Create this folder, which must not exist, and return a handle that can delete it."""
        if self.exists() or not self._fs.mkdirs(self._path):
            raise FileExistsError(self.path)
        return OwnFolder(self._spark, self.path)


class OwnFolder(Location):
    """A folder created by this process. This is the only location type that supports deletion."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)
