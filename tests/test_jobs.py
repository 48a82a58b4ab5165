"""Tests for batch job file and console output, idempotency and failure handling."""

import csv

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from holdfast.jobs import exchange, monitoring, reports, scoring
from holdfast.plans import profiling_sql
from holdfast.plans.exchange import unlabelled_batch_export
from holdfast.schema import EXTRACT_SCHEMA, RECORD_SCHEMA, SCORED_SCHEMA
from holdfast.sources.csv_files import write_csv
from holdfast.sources.tables import read_table, table_path
from tests.support import (
    CSV_HEADER,
    assert_tables_equal,
    column_values,
    make_csv_line,
    data_files,
    make_df,
    make_timestamp,
    make_record,
    run_sql,
    make_scored_row,
    session_settings,
    sorted_rows,
)


def read_csv_rows(path):
    with path.open(newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def test_batch_scoring_reads_csv_and_overwrites_output(spark, tenure_model, tmp_path):
    input_path = tmp_path / "records.csv"
    output_dir = str(tmp_path / "scored")
    for tenure in 20, 2:
        input_path.write_text(
            f"{CSV_HEADER}\n{make_csv_line(tenure=tenure, total_charges=' ')}\n"
        )
        scoring.score_table(spark, tenure_model, str(input_path), output_dir)
    [row] = spark.read.parquet(output_dir).collect()
    assert (row.tenure, row.risk_tier) == (2, "HIGH RISK") and row.processed_at


def test_split_csv_read_skips_only_header_and_blank_lines(spark, tmp_path):
    lines = "".join(f"{make_csv_line(tenure=f' {n} ')}\r\n" for n in range(200))
    for name in "a.csv", "b.csv":
        (tmp_path / name).write_text(f"\n \n{CSV_HEADER}\n{lines}  \n\t\n")
    size_limits = {
        "files.maxPartitionBytes": "5000",
        "execution.arrow.maxRecordsPerBatch": "9",
    }
    with session_settings(
        spark, {f"spark.sql.{key}": value for key, value in size_limits.items()}
    ):
        tenures = column_values(
            scoring.read_records(spark, str(tmp_path)).fillna(-1), "tenure"
        )
    assert sorted(tenures) == sorted(2 * list(range(-1, 200)))


def test_batch_scoring_requires_only_features_used_by_forest(
    spark, tenure_model, data_dir, tmp_path
):
    input_dir = str(tmp_path / "records")
    output_dir = str(tmp_path / "scored")
    make_df(spark, [make_record()], RECORD_SCHEMA).drop("tech_support").write.parquet(
        input_dir
    )
    assert scoring.score_table(spark, tenure_model, input_dir, output_dir).count() == 1
    with pytest.raises(ValueError, match="tech_support"):
        scoring.score_table(
            spark, table_path(data_dir, "model_nodes"), input_dir, output_dir
        )
    assert spark.read.parquet(output_dir).count() == 1


def test_exploration_writes_class_shares_and_histograms(
    spark, awkward_dir, tmp_path, capsys
):
    reports.explore_extract(
        spark, table_path(awkward_dir, "subscribers"), str(tmp_path)
    )
    assert "450 rows, 21 columns" in capsys.readouterr().out
    for name, sql in [
        ("class_shares", profiling_sql.CLASS_SHARES_SQL),
        ("histograms", profiling_sql.CLASS_HISTOGRAMS_SQL),
    ]:
        assert_tables_equal(
            spark.read.parquet(f"{tmp_path}/{name}"), run_sql(sql, awkward_dir)
        )


def test_feed_check_writes_drift_imputations_and_unseen_categories(
    spark, awkward_dir, tmp_path
):
    extract_path, feed_path = (
        table_path(awkward_dir, name) for name in ("subscribers", "subscriber_feed")
    )
    monitoring.check_feed(spark, extract_path, feed_path, str(tmp_path))
    for name, sql in [
        ("drift", profiling_sql.DAILY_DRIFT_SQL),
        ("filled_values", profiling_sql.FILL_AUDIT_SQL),
        ("unseen_categories", profiling_sql.UNSEEN_CATEGORIES_SQL),
    ]:
        assert_tables_equal(
            spark.read.parquet(f"{tmp_path}/{name}"), run_sql(sql, awkward_dir)
        )


def test_high_risk_export_is_sorted_by_rank_and_overwrites_output(
    spark, many_partitions, tmp_path, capsys
):
    rows = [
        make_scored_row(customer_id=f"c{n}", churn_probability=0.8 + n / 1000)
        for n in range(60)
    ]
    rows += [make_scored_row(risk_tier="LOW RISK")] * 20
    scored_dir = str(tmp_path / "scored")
    export_dir = tmp_path / "export"
    write_csv(make_df(spark, rows, SCORED_SCHEMA), scored_dir)
    for _ in range(2):
        reports.report_high_risk(spark, scored_dir, str(export_dir))

    exported_rows = [
        row for part in data_files(export_dir) for row in read_csv_rows(part)
    ]
    assert len(data_files(export_dir)) > 1
    assert [row["customer_id"] for row in exported_rows] == [
        f"c{n}" for n in reversed(range(60))
    ]
    assert list(exported_rows[0]) == SCORED_SCHEMA.names
    stdout = capsys.readouterr().out
    assert "80 records processed, 60 at high risk (75.0%)" in stdout
    assert "|c40 " in stdout and "|c39 " not in stdout and "processed_at" not in stdout


def test_report_is_skipped_when_scored_output_is_missing(spark, tmp_path, capsys):
    ranked_df = reports.report_high_risk(
        spark, str(tmp_path / "absent"), str(tmp_path / "export")
    )
    assert ranked_df.count() == 0 and not (tmp_path / "export").exists()
    assert "skipping" in capsys.readouterr().out


def test_compaction_partitions_by_date_and_is_idempotent(spark, tmp_path):
    rows = [
        make_scored_row(processed_at=make_timestamp(hours=hours))
        for hours in range(-12, 12)
    ]
    scored_dir = str(tmp_path / "scored")
    table_dir = tmp_path / "table"
    write_csv(make_df(spark, rows, SCORED_SCHEMA), scored_dir)
    for _ in range(2):
        assert column_values(
            scoring.compact_scored(spark, scored_dir, str(table_dir)), "n_rows"
        ) == [12, 12]
    partitions = ["score_date=2025-03-31", "score_date=2025-04-01"]
    assert [part.parent.name for part in data_files(table_dir)] == partitions

    assert (
        scoring.compact_scored(spark, str(tmp_path / "absent"), str(table_dir)).count()
        == 0
    )
    assert [part.parent.name for part in data_files(table_dir)] == partitions


def test_late_or_failed_batch_does_not_overwrite_current_risk(spark, tmp_path):
    def make_batch(**overrides):
        return make_df(spark, [make_scored_row(**overrides)], SCORED_SCHEMA)

    scoring.merge_current_risk(
        make_batch(churn_probability=0.2, risk_tier="LOW RISK"), str(tmp_path)
    )
    failing_df = (
        make_batch()
        .repartition(2)
        .withColumn("risk_tier", raise_error("made-up").cast("string"))
    )
    with pytest.raises(PySparkException, match="made-up"):
        scoring.merge_current_risk(failing_df, str(tmp_path))
    current_risk_df = scoring.merge_current_risk(
        make_batch(processed_at=make_timestamp(days=-1)), str(tmp_path)
    )
    assert sorted_rows(current_risk_df) == [
        ("c1", make_timestamp(), 0.2, "LOW RISK", make_timestamp(days=-1), 0.8)
    ]


def test_small_upserts_avoid_full_rewrite_and_retain_few_versions(spark, tmp_path):
    def upsert(ids, day):
        rows = [
            make_scored_row(customer_id=f"c{n}", processed_at=make_timestamp(days=day))
            for n in ids
        ]
        return scoring.merge_current_risk(
            make_df(spark, rows, SCORED_SCHEMA), str(tmp_path)
        )

    upsert(range(500), day=0)
    base_files = set(data_files(tmp_path))
    for i in range(496, 504):
        current_risk_df = upsert([i], day=1)
    new_files = [str(part) for part in set(data_files(tmp_path)) - base_files]
    assert (
        base_files < set(data_files(tmp_path))
        and spark.read.parquet(*new_files).count() < 30
    )
    assert len(list(tmp_path.iterdir())) <= 6
    assert current_risk_df.count() == 504
    assert (
        current_risk_df.filter(col("processed_at") == make_timestamp(days=1)).count()
        == 8
    )


def test_exported_batches_contain_each_record_once_without_label(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(exchange, "DELIVERIES_PER_FOLDER", 2)
    extract_path = table_path(awkward_dir, "subscribers")
    exchange.export_deliveries(spark, extract_path, str(tmp_path))
    assert [len(read_csv_rows(part)) for part in data_files(tmp_path)] == [50] * 9

    exchange.export_deliveries(spark, extract_path, str(tmp_path), rows_per_delivery=20)
    assert len({part.parent for part in data_files(tmp_path)}) == 12
    assert all(
        list(read_csv_rows(part)[0]) == RECORD_SCHEMA.names
        for part in data_files(tmp_path)
    )
    exported_df = exchange.read_deliveries(spark, str(tmp_path))
    expected_sizes = [(f"batch_{i:04d}", 20 if i < 22 else 10) for i in range(23)]
    assert sorted_rows(exported_df.groupBy("batch_name").count()) == expected_sizes
    expected_df = (
        read_table(spark, awkward_dir, "subscribers").drop("churn").replace("", None)
    )
    assert_tables_equal(exported_df.drop("batch_name"), expected_df)


def test_sample_customers_are_exported_in_full_batches(spark, tiny_data_dir):
    n_rows = read_table(spark, tiny_data_dir, "subscribers").count()
    batch_names = column_values(
        unlabelled_batch_export(spark, tiny_data_dir), "batch_name"
    )
    assert sorted(batch_names) == [f"batch_{i // 50:04d}" for i in range(n_rows)]


def test_landing_audit_reports_ignored_empty_and_unreadable_files(spark, tmp_path):
    expected_statuses = {
        ".a.csv.tmp": "ignored",
        "_old/b.csv": "ignored",
        "empty.csv": "empty",
        "sound ü%20.csv": "ok",
        "torn.csv.gz": "unreadable",
    }
    landing_dir = tmp_path / "the landing"
    (landing_dir / "_old").mkdir(parents=True)
    for name in expected_statuses:
        (landing_dir / name).write_text("" if name == "empty.csv" else CSV_HEADER)
    audit_df = exchange.audit_landing_folder(
        spark, str(landing_dir), str(tmp_path / "output")
    )
    assert (
        dict(audit_df.select("file_path", "file_status").collect()) == expected_statuses
    )


def test_landing_audit_flags_bad_files_and_overwrites_quarantine(spark, tmp_path):
    # Synthetic input files, two of which are deliberately corrupted.
    valid_line = make_csv_line()
    malformed_line = make_csv_line(tenure="long")
    lines_by_file = {
        "a/1.csv": [CSV_HEADER, valid_line],
        "a/b/2.csv": [CSV_HEADER, malformed_line],
        "3.csv": ["id", valid_line],
    }
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    (landing_dir / "a/b").mkdir(parents=True)
    for name, lines in lines_by_file.items():
        (landing_dir / name).write_text("\n".join(lines))

    def read_quarantine():
        return sorted(
            spark.read.parquet(f"{output_dir}/quarantine")
            .select("reason", "line")
            .collect()
        )

    audit_df = exchange.audit_landing_folder(spark, str(landing_dir), output_dir)
    assert column_values(audit_df.orderBy("file_path"), "file_status") == [
        "bad_header",
        "ok",
        "bad_lines",
    ]
    assert read_quarantine() == [
        ("bad_header", valid_line),
        ("bad_header", "id"),
        ("malformed", malformed_line),
    ]
    parsed_df = exchange.load_landing_folder(
        spark, str(landing_dir), str(tmp_path / "parsed")
    )
    assert column_values(parsed_df.orderBy("file_path"), "malformed") == [
        False,
        False,
        True,
    ]

    (landing_dir / "3.csv").write_text(CSV_HEADER)
    exchange.audit_landing_folder(spark, str(landing_dir), output_dir)
    assert read_quarantine() == [("malformed", malformed_line)]
