import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from aislewise.session import get_session
from tests import shops
from tests.support import LARGE_SCALE_CONF, QueryRunner, create_session


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive",
        action="store_true",
        help="run every query on every data set and plan",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = get_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale(spark) -> SparkSession:
    """Return a session that treats every input as large, forcing the large-scale query plans."""
    return create_session(spark, LARGE_SCALE_CONF)


@pytest.fixture(scope="session", params=["spark", "large_scale"])
def any_scale(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    generated_dirs = {
        name: tmp_path_factory.mktemp(name) for name in shops.SHOP_FACTORIES
    }
    for name, path in generated_dirs.items():
        shops.write_tables(path, shops.SHOP_FACTORIES[name]())
    sample_dirs = {
        name: os.path.join(os.environ["TEST_DATA_DIR"], name)
        for name in ("sf0.01", "sf0.1")
    }
    return {name: str(path) for name, path in {**generated_dirs, **sample_dirs}.items()}


@pytest.fixture(scope="session")
def runner(spark, data_dirs) -> Iterator[QueryRunner]:
    with QueryRunner(spark, data_dirs) as query_runner:
        yield query_runner
