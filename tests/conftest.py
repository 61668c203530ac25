from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

import pytest
from pyspark.sql import SparkSession

from shoppulse.session import build_session
from tests import awkward_logs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session with a non-UTC time zone, which must not affect any result."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Query planning dominates test time, so using only the C1 JIT compiler is faster.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("shoppulse-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def narrow_spark(spark: SparkSession) -> SparkSession:
    """A session with two shuffle partitions, for tests dominated by state store commits."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """The directory of the sample tables at the smallest scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of small tables with many ties, nulls, hot keys and boundary cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_logs.write_all_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def _started_cases() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(max_workers=6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, _started_cases
) -> Callable[[Callable], Any]:
    """Run a function concurrently for all of a test's parameter sets and return this case's result.

    Small Spark queries mostly wait on planning and scheduling, so this saves most of the run time.
    """
    pool, futures = _started_cases

    def run(check: Callable[..., Any]) -> Any:
        for item in request.session.items:
            if (
                getattr(item, "function", None) is request.function
                and item.nodeid not in futures
            ):
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        return futures[request.node.nodeid].result()

    return run
