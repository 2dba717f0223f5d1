"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import make_edge_case_tables, write_tables
from transfermart.operators import hot_keys
from transfermart.session import build_session
from transfermart.storage.scratch import Scratch
from transfermart.storage.warehouse import Warehouse

# Small jobs are dominated by single-threaded query planning, so run several concurrently.
PARALLEL_CASES = 6


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "25",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the generated, edge-case, single-row and empty datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    sf_dirs = {
        sf: f"{os.environ['TEST_DATA_DIR']}/{sf}"
        for sf in ("sf0.001", "sf0.01", "sf0.1")
    }
    edge_cases = make_edge_case_tables()
    datasets = {
        "odd": edge_cases,
        "single": {name: rows[:1] for name, rows in edge_cases.items()},
        "empty": {},
    }
    temp_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), datasets[name])
        for name in datasets
    }
    return sf_dirs | temp_dirs


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scratch(request) -> Iterator[Scratch]:
    """Yield scratch space bound to the test's Spark session, and delete it on teardown."""
    session_fixture = (
        "sliced_finely" if "sliced_finely" in request.fixturenames else "spark"
    )
    with Scratch(request.getfixturevalue(session_fixture)) as scratch_space:
        yield scratch_space


@pytest.fixture
def sliced_finely(spark, monkeypatch) -> SparkSession:
    """Return a session with many uncoalesced shuffle partitions and a low hot-key threshold."""
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def run_ahead(request) -> Iterator[Callable[[Callable], dict[tuple, Future]]]:
    """Yield a helper that runs a function concurrently for each selected case in the module.

    The helper returns futures keyed by each case's parameter values.
    """
    pool = ThreadPoolExecutor(PARALLEL_CASES)
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        item.callspec.params["case"] for item in items if "case" in item.fixturenames
    ]
    yield lambda func: {case: pool.submit(func, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
