"""End-to-end job: training, stream scoring and the high-risk report."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.reports import report_high_risk
from holdfast.jobs.training import train_forest
from holdfast.models.trees import DEFAULT_SETTING, ForestSetting
from holdfast.sources.tables import read_scored
from holdfast.streaming.runner import Pace
from holdfast.streaming.scoring import score_stream


def train_score_report(
    spark: SparkSession,
    extract_path: str,
    input_path: str,
    output_path: str,
    *,
    input_format: str = "csv",
    setting: ForestSetting = DEFAULT_SETTING,
) -> DataFrame:
    """Train a random forest, score all available records and write the high-risk report.

    The steps share data only through the ``model``, ``scored``, ``checkpoint`` and ``high_risk``
    subdirectories of the output path. Returns the scored output.
    """
    model_path = f"{output_path}/model"
    scored_path = f"{output_path}/scored"
    train_forest(spark, extract_path, model_path, setting)
    score_stream(
        spark,
        model_path,
        input_path,
        scored_path,
        f"{output_path}/checkpoint",
        input_format=input_format,
        pace=Pace.catch_up(spark),
        console=False,
    )
    report_high_risk(spark, scored_path, f"{output_path}/high_risk")
    return read_scored(spark, scored_path)
