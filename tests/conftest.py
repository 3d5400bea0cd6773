import os
from contextlib import contextmanager

import pytest

from staymart.operators.sizes import HOT_ROWS_SETTING
from staymart.scratch import clearing_scratch
from staymart.session import build_session
from staymart.sources.warehouse import Warehouse
from tests.samples import generate_edge_case_tables, write_tables

MAX_TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so test in one that observes DST.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(f"local[*,{MAX_TASK_ATTEMPTS}]", settings)
    session.sparkContext.setLogLevel("ERROR")
    with clearing_scratch(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["awkward_dir", "small_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), database=False)


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides one Spark config value."""

    @contextmanager
    def override_conf(key: str, value: str):
        original_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)

    return override_conf


@pytest.fixture
def as_if_large(setting):
    """Simulate large inputs: no auto-broadcast or partition coalescing, hot-key threshold of 12."""
    with (
        setting(HOT_ROWS_SETTING, "12"),
        setting("spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield
