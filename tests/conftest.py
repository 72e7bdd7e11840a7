import logging
import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from cohortspark.session import get_session
from tests.odd_tables import write_edge_case_tables

# Every example runs a Spark job, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")
logging.getLogger("cohortspark").setLevel(logging.INFO)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = get_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # These settings let tests share the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables small enough to keep tests fast."""
    return _samples("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Directory of sample tables with enough users to evaluate estimates and trained models."""
    return _samples("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables consisting mostly of dirty rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd tables"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _samples(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
