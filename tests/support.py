"""Shared row factories and assertion helpers. All rows built here are synthetic."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.schema import RECORD_SCHEMA, SUBSCRIBER_SPEC
from holdfast.sources.tables import WAREHOUSE_SCHEMAS, table_path

CSV_HEADER = ",".join(RECORD_SCHEMA.names)


def make_timestamp(**offset: float) -> datetime:
    return datetime(2025, 4, 1, tzinfo=UTC) + timedelta(**offset)


def make_record(**values: object) -> dict:
    defaults = {
        "customer_id": "c1",
        "senior_citizen": 0,
        "tenure": 12,
        "monthly_charges": 50.0,
        "total_charges": 600.0,
    }
    return dict.fromkeys(SUBSCRIBER_SPEC.categoricals, "Yes") | defaults | values


def make_subscriber(**values: object) -> dict:
    return make_record(total_charges="600.0", churn="No") | values


def make_feed_row(**values: object) -> dict:
    return make_record(batch_id=0, exported_at=make_timestamp()) | values


def make_csv_line(**values: object) -> str:
    fields = make_record(**values)
    return ",".join(str(fields[name]) for name in RECORD_SCHEMA.names)


def make_scored_row(**values: object) -> dict:
    return {
        "customer_id": "c1",
        "tenure": 12,
        "contract": "Monthly",
        "monthly_charges": 50.0,
        "internet_service": "Fibre",
        "churn_probability": 0.8,
        "churn_prediction": "WILL CHURN",
        "risk_tier": "HIGH RISK",
        "processed_at": make_timestamp(),
    } | values


def make_leaf(node_id: int, tree_id: int, depth: int, churn_rate: float) -> dict:
    return {
        "node_id": node_id,
        "tree_id": tree_id,
        "node_depth": depth,
        "retain_weight": 1 - churn_rate,
        "churn_weight": churn_rate,
    }


def make_stump(
    tree_id: int, feature: str, split_value: str | float, left: float, right: float
) -> list[dict]:
    """Build the three nodes of a decision stump with the given leaf churn rates."""
    root_id = 3 * tree_id
    split = {
        "feature": feature,
        "category" if isinstance(split_value, str) else "threshold": split_value,
        "left_id": root_id + 1,
        "right_id": root_id + 2,
        "gain": 0.25,
    }
    return [
        make_leaf(root_id, tree_id, 0, 0.5) | split,
        make_leaf(root_id + 1, tree_id, 1, left),
        make_leaf(root_id + 2, tree_id, 1, right),
    ]


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[Mapping], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_warehouse(directory: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write a warehouse directory with the given rows, leaving all other tables empty."""
    for name, schema in WAREHOUSE_SCHEMAS.items():
        write_parquet(
            Path(table_path(str(directory), name)), rows_by_table.get(name, []), schema
        )
    return str(directory)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in WAREHOUSE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows in a deterministic order that tolerates small floating-point differences."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | datetime)
        ]
        timestamps = [value.timestamp() for value in row if isinstance(value, datetime)]
        return (
            exact_values,
            timestamps,
            [f"{value + 0.0:.7e}" for value in row if isinstance(value, float)],
        )

    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=sort_key
    )


def column_values(df: DataFrame, name: str) -> list:
    """Collect a column's values into a list, preserving row order."""
    return df.select(name).toArrow()[0].to_pylist()


def data_files(directory: Path | str) -> list[Path]:
    """Recursively list the part files in a directory, sorted by path."""
    return sorted(Path(directory).rglob("part-*"))


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    is_dataframe = isinstance(expected, DataFrame)
    expected_schema = (
        expected.schema if is_dataframe else from_arrow_schema(expected.schema)
    )
    assert actual.schema.simpleString() == expected_schema.simpleString()
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def goes_right(node: Mapping, row: Mapping) -> bool:
    value = row[node["feature"]]
    return (
        value > node["threshold"]
        if node["category"] is None
        else value == node["category"]
    )


def pairwise_auc(labels: Sequence[float], scores: Sequence[float]) -> float | None:
    """Compute the exact ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    if not (positives.size and negatives.size):
        return None
    return float(np.mean(positives > negatives) + np.mean(positives == negatives) / 2)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
