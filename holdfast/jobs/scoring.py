"""Batch scoring jobs and maintenance of the scored output."""

from pyspark.sql import DataFrame, SparkSession

from holdfast import console
from holdfast.functions.risk import DEFAULT_TIERS, TierThresholds
from holdfast.models.calibration import (
    apply_calibration,
    fit_calibration,
    compute_brier_scores,
)
from holdfast.models.scoring import (
    TOP_REASONS,
    assign_risk,
    explain_high_risk,
    score_records,
)
from holdfast.models.store import load_forest, load_model
from holdfast.operators.deliveries import parse_lines
from holdfast.operators.history import current_risk
from holdfast.operators.reports import daily_score_summary, with_score_date
from holdfast.operators.risk_table import RiskTable
from holdfast.operators.splitting import TrainingData
from holdfast.schema import DELIVERY_COLUMNS, RECORD_SCHEMA
from holdfast.sources.csv_files import read_record_lines
from holdfast.sources.snapshots import SnapshotStore
from holdfast.sources.storage import materialize
from holdfast.sources.tables import (
    detect_file_format,
    read_extract,
    read_parquet,
    read_scored,
    overwrite_table,
    ensure_parallelism,
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records to score from Parquet, or from CSV deliveries using the stream's parser."""
    if detect_file_format(spark, path) == "csv":
        return parse_lines(read_record_lines(spark, path)).select(RECORD_SCHEMA.names)
    return read_parquet(spark, path)


def _delivery_columns(records: DataFrame) -> list[str]:
    return [name for name in DELIVERY_COLUMNS if name in records.columns]


def score_table(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    *,
    tiers: TierThresholds = DEFAULT_TIERS,
    fill_with_medians: bool = False,
) -> DataFrame:
    """Batch-score Parquet or CSV records, e.g. for a backfill, overwriting any previous output.

    Returns the written table. Delivery columns are passed through if present in the input.
    """
    deployment = load_model(spark, model_path)
    records = read_records(spark, input_path)
    scored = score_records(
        ensure_parallelism(records),
        deployment,
        tiers=tiers,
        extra_columns=_delivery_columns(records),
        fill_with_medians=fill_with_medians,
    )
    return overwrite_table(scored, output_path)


def explain_table(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    *,
    tiers: TierThresholds = DEFAULT_TIERS,
    top_reasons: int = TOP_REASONS,
) -> DataFrame:
    """Write explanations of a random forest's high-risk predictions for customer outreach."""
    forest = load_forest(spark, model_path)
    records = read_records(spark, input_path)
    reasons = explain_high_risk(
        ensure_parallelism(records),
        forest,
        tiers=tiers,
        extra_columns=_delivery_columns(records),
        top_reasons=top_reasons,
    )
    return overwrite_table(reasons, output_path)


def calibrate_and_score(
    spark: SparkSession,
    model_path: str,
    extract_path: str,
    input_path: str,
    map_path: str,
    output_path: str,
) -> DataFrame:
    """Calibrate a model's probabilities against observed churn rates, then score the input.

    Class weights inflate a random forest's probabilities. The calibration map is fitted on the
    extract's training split, saved, and evaluated on the test split. Returns the written table of
    scored records, with an additional ``calibrated_probability`` column.
    """
    deployment = load_model(spark, model_path)
    store = SnapshotStore(spark, map_path)
    data = TrainingData.from_extract(read_extract(spark, extract_path))
    train, test = (
        assign_risk(deployment.model.score(df)) for df in (data.train, data.test)
    )
    store.publish({"map": fit_calibration(train)})
    calibration = store.latest().tables["map"]
    console.show(
        "Held-out mean squared error",
        compute_brier_scores(apply_calibration(test, calibration)),
    )

    records = read_records(spark, input_path)
    scored = score_records(
        ensure_parallelism(records),
        deployment,
        extra_columns=_delivery_columns(records),
    )
    return overwrite_table(apply_calibration(scored, calibration), output_path)


def compact_scored(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Compact the scoring stream's small files into one table partitioned by date.

    Returns a daily summary of the written table. Rebalancing coalesces small partitions and splits
    large ones to produce evenly sized files. If there are no scored rows, e.g. because the input
    path is mistyped, any existing table is left unchanged.
    """
    scored = with_score_date(read_scored(spark, input_path))
    if scored.isEmpty():
        return daily_score_summary(scored)
    rebalanced = scored.hint("rebalance", "score_date")
    return daily_score_summary(
        overwrite_table(rebalanced, output_path, partition_by="score_date")
    )


def merge_current_risk(scored: DataFrame, table_path: str) -> DataFrame:
    """Upsert a batch of scored rows into the table of each customer's latest risk and return it.

    The merge is idempotent and order-independent. A failed merge leaves the table unchanged.
    """
    table = RiskTable(scored.sparkSession, table_path)
    table.merge(materialize(current_risk(scored)))
    return table.read()


def load_current_risk(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Upsert a directory of scored output into the table of each customer's latest risk."""
    return merge_current_risk(read_scored(spark, input_path), output_path)
