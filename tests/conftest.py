import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target

from tests import odd_rows
from tests.support import add_rows
from wardflow import Warehouse
from wardflow.session import start_session
from wardflow.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The test inputs are too small to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset so that tests fail if a result depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"), name=None)


@pytest.fixture(scope="session")
def ahead(spark):
    """Provide a function that returns ``compute(**parameters)`` for the current case of a parametrized test.

    A small job leaves most cores idle, so the first call submits all selected cases of the test to a thread pool.
    """
    futures = {}
    pool = ThreadPoolExecutor(5)

    def get_result(request, compute):
        if request.node not in futures:
            for item in request.session.items:
                if item.function is request.function:
                    futures[item] = pool.submit(
                        inheritable_thread_target(spark)(compute),
                        **item.callspec.params
                    )
        return futures.pop(request.node).result()

    yield get_result
    pool.shutdown(cancel_futures=True)
