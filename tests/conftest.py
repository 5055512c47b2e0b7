"""Shared fixtures for the Spark session and the test data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from gagespark.session import build_session
from gagespark.sources.folders import replacing
from tests.comparing import get_physical_plan
from tests.plant import generate_edge_case_tables, write_tables
from tests.sessions import CLUSTER_LIKE_CONF, session_settings

# Each example is a whole table, so a few examples give enough coverage.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Test runtime is dominated by code compilation and file creation, not by data volume.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            session_settings(spark, {key: value})
        )


@pytest.fixture
def like_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(sample_root):
    return f"{sample_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(sample_root):
    return f"{sample_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def written_plans(monkeypatch, configure):
    """Capture the physical plan of each DataFrame written during a test, keyed by output directory name."""
    plans = {}

    def capture_plan(df, path):
        plans[Path(path).name] = get_physical_plan(df)
        return replacing(df, path)

    configure("spark.sql.maxMetadataStringLength", "2000")
    monkeypatch.setattr("gagespark.sources.logs.replacing", capture_plan)
    return plans


@pytest.fixture
def counted_tables(spark, monkeypatch):
    """Record the columns of each DataFrame that triggers a separate `count()` job during a test."""
    counted_columns = []
    df_class = type(spark.range(0))
    original_count = df_class.count
    monkeypatch.setattr(
        df_class,
        "count",
        lambda df: counted_columns.append(df.columns) or original_count(df),
    )
    return counted_columns
