import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tabseries.frames import literal_frame
from tabseries.session import build_session
from tests.awkward_tables import make_edge_case_rows, write_tables
from tests.small_store import history, snapshots, store
from tests.support import LARGE_TABLE_SETTINGS, session_settings

__all__ = ["history", "snapshots", "store"]

settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
settings.load_profile("spark")

TEST_SETTINGS = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("local[*,2]", TEST_SETTINGS | warehouse_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_tables(spark, data_dir, make_edge_case_rows())
    return str(data_dir)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda ddl, rows: literal_frame(spark, rows, ddl)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request, spark):
    with session_settings(
        spark, LARGE_TABLE_SETTINGS if request.param == "large" else {}
    ):
        yield
