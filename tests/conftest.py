import os
from pathlib import Path

import pytest

from lapledger.runtime.session import build_session, session_settings
from lapledger.runtime.sizing import TASK_ROWS_SETTING
from lapledger.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import create_df, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session with a large UTC offset to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        # Codegen, plan descriptions and stage setup dominate the runtime on tiny tables.
        "spark.default.parallelism": "3",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
    }
    session = build_session("lapledger-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "awkward"])
def data_dir(request) -> str:
    """Run a test on both typical tables and tables with edge-case rows and hot keys."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def feed(spark):
    """Return a factory that builds a raw_session_results DataFrame from rows."""
    return lambda *rows: create_df(spark, "raw_session_results", list(rows))


@pytest.fixture
def tiny_tasks(spark):
    """Lower the per-task row limit to force the query plans used for large tables."""
    with session_settings(spark, {TASK_ROWS_SETTING: 9}):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request):
    """Run a test with both the small-table and the large-table query plans."""
    if request.param == "split groups":
        request.getfixturevalue("tiny_tasks")
