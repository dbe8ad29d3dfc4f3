import os
from pathlib import Path

import pytest

from tests.warehouses import make_edge_case_tables, write_warehouse
from tillcast.session import build_session
from tillcast.sources import keyed_table
from tillcast.sources.folders import create_marker


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    """Path to a warehouse with 8 stores."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium() -> str:
    """Path to a warehouse with 80 stores."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a warehouse covering every expected data quality issue."""
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a warehouse whose tables are all empty."""
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["medium", "awkward"])
def source(request) -> str:
    """Warehouse path, parametrized over the regular and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Fail the next write to a table after its data is written but before its commit marker is."""

    def inject_failure(table: str) -> None:
        def fail_once(spark, path: str, text: str) -> None:
            if f"/{table}/_commits/" not in path:
                return create_marker(spark, path, text)
            monkeypatch.setattr(keyed_table, "create_marker", create_marker)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(keyed_table, "create_marker", fail_once)

    return inject_failure
