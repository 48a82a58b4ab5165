"""Reporting jobs for the labelled extract and the scored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from holdfast import console
from holdfast.functions.risk import is_high_risk
from holdfast.operators.profiling import class_histograms, class_shares
from holdfast.operators.reports import (
    TOP_ROWS,
    rank_high_risk,
    risk_summary,
    top_high_risk,
)
from holdfast.sources.csv_files import write_csv
from holdfast.sources.storage import materialize
from holdfast.sources.tables import read_extract, read_scored, overwrite_table


def explore_extract(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write the class distribution and per-class histograms as tables for plotting.

    Returns the histogram table.
    """
    extract = read_extract(spark, input_path)
    console.show_shape("Extract", extract)
    shares = overwrite_table(class_shares(extract), f"{output_path}/class_shares")
    console.show("Class shares", shares.orderBy(desc("n_rows")))
    return overwrite_table(class_histograms(extract), f"{output_path}/histograms")


def report_high_risk(
    spark: SparkSession, input_path: str, output_path: str, top_rows: int = TOP_ROWS
) -> DataFrame:
    """Summarise the scored output and export high-risk records as CSV in descending risk order.

    Reading the part files in name order preserves the ranking. Returns the ranked records. If
    there is no scored output, prints a notice and leaves any previous export unchanged.
    """
    scored = read_scored(spark, input_path)
    # A sort scans its input twice; materialize the few matching rows to avoid reparsing all files.
    ranked = rank_high_risk(materialize(scored.filter(is_high_risk())))
    summary = risk_summary(scored).first()
    if not summary.n_processed:
        print(
            f"Nothing has been scored at {input_path} yet; skipping the high-risk report."
        )
        return ranked

    print(
        f"{summary.n_processed:,} records processed, "
        f"{summary.n_high_risk:,} at high risk ({summary.high_risk_pct:.1f}%)"
    )
    console.show(
        f"The {top_rows} riskiest records", top_high_risk(ranked, top_rows), top_rows
    )
    write_csv(ranked.drop("risk_rank"), output_path)
    return ranked
