"""Round-trip tests for exports made up of many small delivery files."""

import random

import pytest

from holdfast.jobs import exchange
from holdfast.schema import EXTRACT_SCHEMA
from holdfast.sources.storage import count_partitions
from tests.support import (
    assert_tables_equal,
    column_values,
    make_df,
    session_settings,
    make_subscriber,
    write_parquet,
)


def round_trip_export(spark, directory, rows, rows_per_delivery):
    extract_path = write_parquet(directory / "extract.parquet", rows, EXTRACT_SCHEMA)
    exchange.export_deliveries(
        spark, extract_path, f"{directory}/the export", rows_per_delivery
    )
    return exchange.read_deliveries(spark, f"{directory}/the export")


@pytest.mark.parametrize(("per_folder", "tasks_per_core"), [(8, 2), (10_000, 1)])
def test_reads_one_partition_per_directory_and_at_least_one_per_core(
    spark, tmp_path, monkeypatch, per_folder, tasks_per_core
):
    monkeypatch.setattr(exchange, "DELIVERIES_PER_FOLDER", per_folder)
    n_cores = spark.sparkContext.defaultParallelism
    batch_names = [f"batch_{i:04d}" for i in range(16 * n_cores)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        actual_df = round_trip_export(
            spark, tmp_path, [make_subscriber(customer_id=n) for n in batch_names], 1
        )
        assert count_partitions(actual_df) == tasks_per_core * n_cores
        assert sorted(actual_df.select("batch_name", "customer_id").collect()) == [
            *zip(batch_names, batch_names)
        ]


def test_round_trip_preserves_edge_case_rows_and_values_exceeding_read_buffer(
    spark, tmp_path
):
    # Synthetic text that deliberately includes CSV special characters.
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('a ü,""\\\r\n', k=size)) for size in [*range(400), 50_000]
    ]
    rows = [make_subscriber(customer_id=text, total_charges=text) for text in texts]
    rows += [
        {},
        {},
        make_subscriber(),
        make_subscriber(),
        make_subscriber(customer_id=None, gender="x " * 20_000),
    ]

    actual_df = round_trip_export(spark, tmp_path, rows, 200)
    expected_df = make_df(spark, rows, EXTRACT_SCHEMA).drop("churn").replace("", None)
    assert_tables_equal(actual_df.drop("batch_name"), expected_df)
    batch_names = [f"batch_{i // 200:04d}" for i in range(len(rows))]
    assert sorted(column_values(actual_df, "batch_name")) == batch_names


def test_empty_extract_round_trips(spark, tmp_path):
    assert round_trip_export(spark, tmp_path, [], 50).collect() == []
