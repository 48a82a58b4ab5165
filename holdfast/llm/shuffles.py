"""Helpers for materializing intermediate tables and for skew-resistant joins and aggregations."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64, zeroifnull

from holdfast.llm.batches import SLICE_BYTES
from holdfast.operators.ordering import running_totals
from holdfast.session import session_defaults
from holdfast.sources.storage import Location, new_scratch_path

MAX_BROADCAST_BYTES = 2**25

_NARROW_ROW_BYTES = 128
_SALT = "_salt"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Sending an Arrow batch to Python holds several off-heap copies of it, so cap batches at the slice
# size that the batch functions process.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}


def _write_and_read(frame: DataFrame, path: str) -> DataFrame:
    with session_defaults(
        frame.sparkSession, _SHUFFLE_CLEANUP_CONF | _ARROW_BATCH_CONF
    ):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def store(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory so it survives executor loss."""
    return _write_and_read(frame, new_scratch_path(frame.sparkSession, "corpus"))


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``store`` whose tables are deleted when the context exits."""
    temp_dir = Location(spark, new_scratch_path(spark, "interim")).create_folder()
    table_ids = count()
    try:
        yield lambda frame: _write_and_read(frame, f"{temp_dir.path}/{next(table_ids)}")
    finally:
        temp_dir.remove()


def get_shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _is_broadcastable(stored_df: DataFrame, extra_bytes: Column | int = 0) -> bool:
    row_bytes = lit(_NARROW_ROW_BYTES).cast("long") + extra_bytes
    return stored_df.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(
    stored_df: DataFrame, extra_bytes: Column | int = 0
) -> DataFrame:
    """Add a broadcast hint if the table's estimated size fits; otherwise a join will shuffle it.

    ``extra_bytes`` is the per-row size in addition to a few numeric columns.
    """
    return (
        broadcast(stored_df) if _is_broadcastable(stored_df, extra_bytes) else stored_df
    )


def _add_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        _SALT, pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows)))
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a narrow, materialized lookup table with unique join keys.

    If the table is too large to broadcast, the join is salted on ``spread_by``. Lookup rows are
    replicated only to the salts in use: once for a rare key, at most once per task for a hot key.
    """
    if _is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), key, "left")
    salted_df = _add_salt(rows, spread_by)
    salted_lookup_df = salted_df.select(key, _SALT).distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, _SALT], "left").drop(_SALT)


def with_group_totals(
    stored_df: DataFrame,
    key: str,
    spread_by: str,
    aggregations: Mapping[str, tuple[Callable[[Column | str], Column], Column | str]],
) -> DataFrame:
    """Add group-level aggregates (``F.sum``, ``F.min`` or ``F.max``) to every row.

    Groups are partially aggregated by salt first, so no task has to process a whole group.
    """
    salted_df = _add_salt(stored_df, spread_by)
    window = Window.partitionBy(key)
    totals_df = (
        salted_df.groupBy(key, _SALT)
        .agg(
            *[
                agg_fn(value).alias(name)
                for name, (agg_fn, value) in aggregations.items()
            ]
        )
        .withColumns(
            {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregations.items()
            }
        )
    )
    return salted_df.join(totals_df, [key, _SALT]).drop(_SALT)


def prefix_sums(
    frame: DataFrame, order_by: Sequence[Column | str], sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add exclusive prefix sums over ``order_by``, which must define a total order.

    ``sum_cols`` maps each output column name to the column to sum.
    """
    columns = {name: F.col(column) for name, column in sum_cols.items()}
    totals_df = running_totals(
        frame.withColumn("_all", lit(0)), "_all", order_by, columns
    )
    exclusive_sums = [
        (F.col(f"running_{name}") - col).alias(name) for name, col in columns.items()
    ]
    return totals_df.select(*frame.columns, *exclusive_sums)
