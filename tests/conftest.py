import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings
from pyspark.sql import SparkSession

from airshed.session import build_session
from tests.awkward_rows import write_edge_case_tables

# Keep max_examples low: each example covers a batch of values and triggers a Spark job.
hypothesis_settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "airshed tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("workspace")),
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    """Return the path to a dataset large enough to evaluate estimates and models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest sample tables with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def use_settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for one test and restore it on teardown."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
