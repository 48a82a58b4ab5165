"""Persistent table of current risk per customer. Upsert cost scales roughly with batch size."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.history import merge_risk_records
from holdfast.sources.snapshots import Snapshot, SnapshotStore

_CUSTOMERS_TABLE = "customers"


def _merge_layers(dfs: list[DataFrame]) -> DataFrame:
    return (
        dfs[0]
        if len(dfs) == 1
        else merge_risk_records(reduce(DataFrame.unionByName, dfs))
    )


class RiskTable:
    """A merge-on-read table of ``current_risk`` rows, stored in LSM-style layers.

    Each batch becomes a new layer and is compacted with preceding layers up to twice its size.
    Successive layers thus at least halve in size, keeping layer count and write amplification low.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = SnapshotStore(spark, path)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert a batch with one row per customer. A failed merge leaves the table unchanged."""
        layers = self._layers()
        dfs = [updates_df]
        n_rows = updates_df.count()
        while (
            layers
            and (layer_size := layers[-1].tables[_CUSTOMERS_TABLE].count())
            <= 2 * n_rows
        ):
            dfs.append(layers.pop().tables[_CUSTOMERS_TABLE])
            n_rows += layer_size
        self._folder.publish(
            {_CUSTOMERS_TABLE: _merge_layers(dfs)}, [layer.number for layer in layers]
        )

    def read(self) -> DataFrame:
        """Return one row per customer. Requires at least one prior merge."""
        return _merge_layers(
            [layer.tables[_CUSTOMERS_TABLE] for layer in self._layers()]
        )

    def _layers(self) -> list[Snapshot]:
        latest = self._folder.latest()
        return [*map(self._folder.read, latest.builds_on), latest] if latest else []
