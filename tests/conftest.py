import os
from pathlib import Path

import pytest

from instep import Store, build_session
from instep.plans import writes
from instep.sources import table
from tests.support import connect_duckdb_views


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.001",
        help="comma-separated folders under TEST_DATA_DIR on which to compare queries with SQL",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        names = metafunc.config.getoption("--datasets", "sf0.001").split(",")
        metafunc.parametrize("dataset", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a large UTC offset to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Test tables are tiny, so a small page size and young generation reduce memory overhead.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-Xms1g -Xmn400m -XX:TieredStopAtLevel=1 "
        "-XX:ReservedCodeCacheSize=400m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("instep-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def dataset(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def duck(dataset):
    return connect_duckdb_views(dataset)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(params=["small table", "large table", "large table and change"])
def any_table_size(request, monkeypatch):
    """Run a test once for each size-dependent merge strategy."""
    if request.param != "small table":
        monkeypatch.setattr(table, "SMALL_TABLE_BYTES", 0)
    if request.param == "large table and change":
        monkeypatch.setattr(writes, "MAX_BROADCAST_KEY_VALUES", 0)


@pytest.fixture
def large_tables(monkeypatch):
    monkeypatch.setattr(table, "SMALL_TABLE_BYTES", 0)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
