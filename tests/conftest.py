"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from hypothesis import settings

from flightlens.ml import learners
from flightlens.session import create_session_builder
from flightlens.sources.reports import OutputFolder
from tests.odd_tables import write_edge_case_tables

# Tests run thousands of tiny jobs, which are too short to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)

settings.register_profile(
    "spark", max_examples=6, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    """Return the directory of a sample with about 3,000 flights."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the directory of a sample with about 30,000 flights, enough for models to learn the signal."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with nulls, NaN, extreme values, ties and unusual strings."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def few_trees(monkeypatch):
    """Limit every ensemble to a few trees. Tests marked ``full_size`` use the production sizes."""
    monkeypatch.setitem(learners.FOREST_PARAMS, "numTrees", 10)
    monkeypatch.setitem(learners.SHALLOW_BOOSTING_PARAMS, "maxIter", 3)
    monkeypatch.setitem(learners.DEEP_CLASSIFIER_PARAMS, "maxIter", 2)
    monkeypatch.setitem(learners.DEEP_REGRESSOR_PARAMS, "maxIter", 2)


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))
