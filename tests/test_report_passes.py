"""Tests for the number of times the high-risk report scans the scored output."""

from holdfast.jobs import reports
from holdfast.sources.tables import read_table


def test_report_scans_scored_rows_once_to_rank_and_once_to_count(
    spark, awkward_dir, tmp_path, monkeypatch
):
    scored_df = read_table(spark, awkward_dir, "score_log")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = scored_df.mapInArrow(count_rows, scored_df.schema)
    monkeypatch.setattr(reports, "read_scored", lambda *_: instrumented_df)
    ranked_df = reports.report_high_risk(spark, awkward_dir, str(tmp_path / "report"))
    assert ranked_df.count() == scored_df.filter("risk_tier = 'HIGH RISK'").count() > 0
    assert rows_read.value == 2 * scored_df.count()
