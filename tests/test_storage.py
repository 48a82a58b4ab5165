"""Tests for lossless CSV round trips, atomic snapshot writes and model persistence."""

import math
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from holdfast.models.forest import Forest
from holdfast.models.naive_bayes import NaiveBayes
from holdfast.models.store import Deployment, load_model, save_model
from holdfast.operators.encoding import fit_slots
from holdfast.schema import EXTRACT_SCHEMA, NODE_SCHEMA, RECORD_SCHEMA, SCORED_SCHEMA
from holdfast.session import session_defaults
from holdfast.sources.csv_files import MULTILINE_CONF_KEY, write_csv
from holdfast.sources.snapshots import SnapshotStore
from holdfast.sources.storage import (
    CHECKPOINT_CONF_KEY,
    Location,
    new_scratch_path,
    get_working_dir,
)
from holdfast.sources.tables import read_extract, read_scored
from tests.support import (
    CSV_HEADER,
    assert_tables_equal,
    column_values,
    make_csv_line,
    make_df,
    make_timestamp,
    make_leaf,
    make_record,
    make_scored_row,
    session_settings,
    make_subscriber,
    write_parquet,
)


def make_failing_df(spark):
    return spark.range(9).selectExpr(
        "IF(id < 8, id, raise_error('made-up fault')) AS id"
    )


@pytest.mark.parametrize(
    "special",
    [
        pytest.param(
            'a ,"\\\n\r\t#\N{ZERO WIDTH NO-BREAK SPACE}', id="quotes and line breaks"
        ),
        pytest.param("a ,\\\t#\0", id="NUL"),
        pytest.param('a"\n\0', id="NUL beside quotes and line breaks"),
    ],
)
def test_scored_output_csv_round_trip_is_lossless(spark, tmp_path, special):
    # Generate random strings from characters that CSV readers and writers treat specially.
    rng = random.Random(1)
    texts = [
        None,
        *("".join(rng.choices(special, k=rng.randrange(5))) for _ in range(2000)),
    ]
    rows = [
        make_scored_row(
            customer_id=text,
            tenure=i,
            contract=rng.choice(texts),
            monthly_charges=rng.choice([None, math.nan, -math.inf, 1e-320, 0.1 + 0.2]),
            processed_at=make_timestamp(microseconds=i),
        )
        for i, text in enumerate(texts)
    ]
    scored_df = make_df(spark, rows, SCORED_SCHEMA)
    write_csv(scored_df, str(tmp_path / "out"))
    assert_tables_equal(read_scored(spark, str(tmp_path / "out")), scored_df)


def test_unclosed_quote_does_not_silently_drop_subsequent_rows(spark, tmp_path):
    # Synthetic extract with a deliberately unclosed quote in the eleventh record.
    lines = [
        make_csv_line(tenure=n, contract='"open' if n == 10 else "Annual")
        for n in range(1000)
    ]
    path = tmp_path / "extract.csv"
    path.write_text(f"{CSV_HEADER},churn\n" + "".join(f"{line},No\n" for line in lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert sorted(column_values(read_extract(spark, str(path)), "tenure")) == list(
            range(1000)
        )
    with session_settings(spark, {MULTILINE_CONF_KEY: "true"}):
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            read_extract(spark, str(path)).collect()


def test_read_extract_resolves_columns_by_header_name(spark, tmp_path):
    rows = [
        make_subscriber(partner="No", contract='two\n"lines"', monthly_charges=math.nan)
    ]
    extract_df = make_df(spark, rows, EXTRACT_SCHEMA)
    renamed_df = extract_df.toDF(
        *(name.title().replace("_", "") for name in extract_df.columns)
    )
    write_csv(
        renamed_df.selectExpr("'shop' AS channel", *renamed_df.columns[::-1]),
        str(tmp_path),
    )
    assert_tables_equal(read_extract(spark, str(tmp_path)), extract_df)


@pytest.mark.parametrize(
    ("header", "problem"),
    [
        (CSV_HEADER, "lacks the column churn"),
        (f"{CSV_HEADER},churn,TENURE", "repeats the column tenure"),
    ],
)
def test_read_extract_rejects_invalid_header(spark, tmp_path, header, problem):
    (tmp_path / "extract.csv").write_text(header)
    with pytest.raises(ValueError, match=problem):
        read_extract(spark, str(tmp_path))


def test_read_extract_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER},churn\n{make_csv_line()},No\n")
    (tmp_path / "b.csv").write_text(f"churn,{CSV_HEADER}\nNo,{make_csv_line()}\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_extract(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("folders", [["", "a", "a/b"], ["day=1", "day=2/a", "late"]])
def test_read_scored_reads_subdirectories_recursively(spark, tmp_path, folders):
    for folder in folders:
        write_parquet(
            tmp_path / folder / "rows.parquet", [make_scored_row()] * 2, SCORED_SCHEMA
        )
    assert read_scored(spark, str(tmp_path)).count() == 6


def test_schema_column_can_be_a_partition_column(spark, tmp_path):
    scored_df = make_df(
        spark, [make_scored_row(), make_scored_row(risk_tier="LOW RISK")], SCORED_SCHEMA
    )
    scored_df.write.parquet(str(tmp_path / "log"), partitionBy="risk_tier")
    assert_tables_equal(read_scored(spark, str(tmp_path / "log")), scored_df)


def test_read_extract_rejects_table_missing_required_column(spark, tmp_path):
    unlabelled_path = write_parquet(
        tmp_path / "records.parquet", [make_record()], RECORD_SCHEMA
    )
    with pytest.raises(ValueError, match="churn"):
        read_extract(spark, unlabelled_path)


def test_scratch_paths_use_session_working_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(get_working_dir(spark))
    cluster_session = SimpleNamespace(conf={CHECKPOINT_CONF_KEY: "hdfs:///shared"})
    assert get_working_dir(cluster_session) == "hdfs:///shared"


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_CONF_KEY):
        get_working_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("name", ["notes.txt", ".profile"])
def test_write_csv_does_not_overwrite_non_spark_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep")
    for target in tmp_path, tmp_path / name:
        with pytest.raises(FileExistsError, match="another output path"):
            write_csv(spark.range(1), str(target))
    assert (tmp_path / name).read_text() == "keep"


@pytest.mark.parametrize("name", ["notes.txt", "day=0/notes.txt", "a=b.txt"])
def test_write_csv_does_not_overwrite_files_added_to_existing_output(
    spark, tmp_path, name
):
    df = spark.range(1).selectExpr("id", "id AS day")
    write_csv(df, str(tmp_path), partition_by="day")
    (tmp_path / name).write_text("keep")
    with pytest.raises(FileExistsError, match="another output path"):
        write_csv(df, str(tmp_path), partition_by="day")
    assert (tmp_path / name).read_text() == "keep"


def test_write_csv_overwrites_partial_output_from_interrupted_write(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "part-00007.csv").write_text("id\n7\n")
    write_csv(spark.range(1), str(tmp_path))
    assert column_values(spark.read.csv(str(tmp_path), header=True), "id") == ["0"]


def test_create_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Location(spark, str(tmp_path)).create_folder()


def test_session_defaults_preserve_existing_settings_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_defaults(spark, {configured_key: "999", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key, None) is None


def test_failed_write_keeps_previous_snapshot_as_latest(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    assert store.latest() is None
    store.publish({"ids": spark.range(2)}, note="first")
    with pytest.raises(PySparkException, match="made-up fault"):
        store.publish({"ids": make_failing_df(spark)}, note="second")
    assert store.latest().properties == {"note": "first"}
    assert store.latest().tables["ids"].count() == 2

    store.publish({"ids": spark.range(3)})
    assert store.latest().tables["ids"].count() == 3


def test_retention_deletes_only_versions_published_by_current_process(spark, tmp_path):
    (tmp_path / "v00000001").mkdir()
    for _ in range(4):
        SnapshotStore(spark, str(tmp_path), keep=2).publish({})
    assert sorted(int(version.name[1:]) for version in Path(tmp_path).iterdir()) == [
        1,
        4,
        5,
    ]


def test_save_model_preserves_encoding_and_replaces_previous_model(
    spark, tmp_path, awkward_data
):
    path = str(tmp_path)
    slots = fit_slots(awkward_data.train)
    forest = Forest(make_df(spark, [make_leaf(0, 0, 0, 0.25)], NODE_SCHEMA), slots)
    save_model(spark, Deployment("first", forest), path)
    assert_tables_equal(load_model(spark, path).model.slots, slots)

    naive_bayes = NaiveBayes.fit(awkward_data.train)
    save_model(spark, Deployment("second", naive_bayes, awkward_data.medians), path)
    loaded = load_model(spark, path)
    assert (loaded.name, loaded.medians) == ("second", awkward_data.medians)
    assert column_values(
        loaded.model.score(awkward_data.rows), "churn_probability"
    ) == column_values(naive_bayes.score(awkward_data.rows), "churn_probability")


def test_load_model_raises_clear_error_for_missing_or_incomplete_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        load_model(spark, str(tmp_path / "absent"))
    write_parquet(
        tmp_path / "v00000001/nodes/part-0.parquet",
        [make_leaf(0, 0, 0, 0.5)],
        NODE_SCHEMA,
    )
    with pytest.raises(FileNotFoundError, match="no saved model"):
        load_model(spark, str(tmp_path))
