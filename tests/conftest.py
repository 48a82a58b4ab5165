import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from holdfast.operators.splitting import TrainingData
from holdfast.schema import NODE_SCHEMA
from holdfast.sources.tables import read_table
from tests.awkward_tables import write_edge_case_warehouse
from tests.support import session_settings, make_stump, write_parquet


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR names no sample tables"
    )


@pytest.fixture(scope="session")
def data_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny_data_dir(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sample_data(spark: SparkSession, data_dir: str) -> TrainingData:
    return TrainingData.from_extract(read_table(spark, data_dir, "subscribers"))


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, awkward_dir: str) -> TrainingData:
    return TrainingData.from_extract(read_table(spark, awkward_dir, "subscribers"))


@pytest.fixture(scope="session")
def tenure_model(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a forest that predicts 0.9 for tenure <= 6 months and 0.1 otherwise."""
    path = tmp_path_factory.mktemp("model") / "nodes.parquet"
    return write_parquet(path, make_stump(0, "tenure", 6.0, 0.9, 0.1), NODE_SCHEMA)


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing, which would hide partition-boundary bugs on small data."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
