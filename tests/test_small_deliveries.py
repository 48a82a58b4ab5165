"""Tests for stream scoring with many small input files."""

from holdfast.schema import RECORD_SCHEMA
from holdfast.sources.tables import read_scored
from holdfast.streaming.runner import Pace
from holdfast.streaming.scoring import score_stream
from tests.support import column_values, session_settings


def test_small_files_share_tasks_and_are_all_scored(spark, tenure_model, tmp_path):
    input_dir, output_dir, checkpoint_dir = (
        tmp_path / name for name in ("inbox", "output", "checkpoint")
    )
    input_dir.mkdir()
    customer_ids = [f"c{i:03}" for i in range(120)]
    for customer_id in customer_ids:
        (input_dir / f"{customer_id}.csv").write_text(
            f"{','.join(RECORD_SCHEMA.names)}\n{customer_id}\n"
        )

    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.minPartitionNum": "2",
    }
    with session_settings(spark, partition_conf):
        paths = map(str, (input_dir, output_dir, checkpoint_dir))
        pace = Pace.catch_up(spark, len(customer_ids))
        score_stream(spark, tenure_model, *paths, pace=pace, console=False)

    assert (
        sorted(column_values(read_scored(spark, str(output_dir)), "customer_id"))
        == customer_ids
    )
    assert len(list(output_dir.glob("part-*"))) <= 3
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
