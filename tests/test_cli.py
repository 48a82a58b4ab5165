"""Tests for CLI argument parsing and end-to-end job execution."""

import pytest

from holdfast import cli
from holdfast.functions.risk import TierThresholds
from holdfast.sources.tables import read_scored, read_table, table_path
from holdfast.streaming.runner import Pace, StopCondition


def parse_job_arguments(command_line):
    return cli.get_job_kwargs(cli.build_parser().parse_args(command_line.split()))


@pytest.mark.parametrize("command", cli.JOBS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "PATH" in capsys.readouterr().out


def test_parses_stream_trigger_and_tier_options():
    job_kwargs = parse_job_arguments(
        "stream --model m --input i --output o --checkpoint c"
        " --trigger-interval 1m --files-per-trigger 9 --until idle --high 0.9 --no-console"
    )
    assert job_kwargs["pace"] == Pace("1m", 9, StopCondition.IDLE)
    assert job_kwargs["tiers"] == TierThresholds(high=0.9)
    assert job_kwargs["console"] is False


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert (
        cli.main(f"explore --input {tmp_path}/absent --output {tmp_path}/out".split())
        == 1
    )
    assert "no data files" in capsys.readouterr().err


def test_rejects_output_path_containing_input(capsys):
    assert (
        cli.main("compact --input work/scored/day=1 --output work/scored/".split()) == 1
    )
    assert "must not contain" in capsys.readouterr().err


def test_named_query_writes_output(spark, tiny_data_dir, tmp_path, capsys):
    command_line = f"query --name high_risk_summary --warehouse {tiny_data_dir} --output {tmp_path}/out"
    assert cli.main(command_line.split()) == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1
    assert "n_high_risk" in capsys.readouterr().out


def test_pipeline_runs_end_to_end(spark, tiny_data_dir, tmp_path):
    extract_path = table_path(tiny_data_dir, "subscribers")
    work_dir = tmp_path
    for command_line in [
        f"train-forest --input {extract_path} --model {work_dir}/model --num-trees 5 --max-depth 6",
        f"evaluate --model {work_dir}/model --input {extract_path} --output {work_dir}/quality",
        f"export-deliveries --input {extract_path} --output {work_dir}/landing",
        f"stream --model {work_dir}/model --input {work_dir}/landing --output {work_dir}/scored"
        f" --checkpoint {work_dir}/checkpoint --until caught-up --files-per-trigger 6",
        f"report --input {work_dir}/scored --output {work_dir}/calls",
    ]:
        assert cli.main(command_line.split()) == 0

    scored_df = read_scored(spark, f"{work_dir}/scored")
    assert scored_df.count() == read_table(spark, tiny_data_dir, "subscribers").count()
    n_high_risk = scored_df.filter("risk_tier = 'HIGH RISK'").count()
    assert read_scored(spark, f"{work_dir}/calls").count() == n_high_risk > 0
    assert (
        spark.read.parquet(f"{work_dir}/quality").filter("segment = 'all'").first().auc
        > 0.75
    )
