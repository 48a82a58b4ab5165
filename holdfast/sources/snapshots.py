"""Versioned snapshots for atomically replacing tables and models while they are in use."""

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.storage import Location, OwnFolder

_VERSION_PATTERN = re.compile(r"v([0-9]+)")
_MANIFEST_FILE = "_manifest.json"

# Versions published by this process and their dependencies, keyed by store URI and version number.
_published_versions: defaultdict[str, dict[int, tuple[OwnFolder, Sequence[int]]]] = (
    defaultdict(dict)
)


@dataclass(frozen=True)
class Snapshot:
    """The tables and metadata of one committed version."""

    number: int
    tables: dict[str, DataFrame]
    properties: dict[str, Any]
    builds_on: list[int]


class SnapshotStore:
    """A versioned set of Parquet tables in which the latest committed version is current.

    Overwriting in place would leave readers with no data if the write failed. Instead, a version
    is committed by writing its manifest last. Only one writer per folder is supported at a time.
    A process expires the versions it published, except for the last ``keep`` and their
    dependencies. Versions from previous runs are retained for rollback.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 3) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._keep = keep

    def has_versions(self) -> bool:
        """Return whether any version exists, committed or not."""
        return bool(self._version_numbers())

    def latest(self) -> Snapshot | None:
        for version in sorted(self._version_numbers(), reverse=True):
            if (self._version(version) / _MANIFEST_FILE).exists():
                return self.read(version)
        return None

    def read(self, version: int) -> Snapshot:
        version_dir = self._version(version)
        manifest = json.loads((version_dir / _MANIFEST_FILE).read_text())
        tables = {
            name: self._read(f"{version_dir.path}/{name}", schema)
            for name, schema in manifest["schemas"].items()
        }
        return Snapshot(
            version, tables, manifest["properties"], manifest.get("builds_on", [])
        )

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        dependencies: Sequence[int] = (),
        **properties: Any,
    ) -> None:
        """Commit a new version. ``dependencies`` lists the earlier versions it requires."""
        version = max(self._version_numbers(), default=0) + 1
        version_dir = self._version(version).create_folder()
        for name, df in tables.items():
            df.write.parquet(f"{version_dir.path}/{name}")
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        manifest = {
            "schemas": schemas,
            "properties": properties,
            "builds_on": list(dependencies),
        }
        (version_dir / _MANIFEST_FILE).create_text(json.dumps(manifest))

        published = _published_versions[self._root.uri]
        published.pop(version, None)
        published[version] = version_dir, dependencies
        retained = list(published)[-self._keep :]
        for expired in set(published).difference(
            retained, *(published[v][1] for v in retained)
        ):
            published.pop(expired)[0].remove()

    def _read(self, path: str, schema: dict[str, Any]) -> DataFrame:
        return self._spark.read.schema(StructType.fromJson(schema)).parquet(path)

    def _version(self, version: int) -> Location:
        return self._root / f"v{version:08d}"

    def _version_numbers(self) -> list[int]:
        matches = map(_VERSION_PATTERN.fullmatch, self._root.child_names())
        return [int(match[1]) for match in matches if match]
