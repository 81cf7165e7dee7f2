"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from heliofit import Scorer, build_session
from heliofit.operators import joins, quantiles
from tests import made_up

# Tests run thousands of short jobs, for which the JVM's optimising compiler never pays off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            # Use a large, fractional-hour UTC offset to expose any time zone dependence.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in made_up.make_all_tables().items():
        made_up.write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def scorer(spark, odd_folder):
    return Scorer.load(spark, odd_folder)


@pytest.fixture(scope="module")
def run_ahead(request):
    """Provide a runner that executes the ``query`` of a module's selected tests concurrently.

    The runner returns a future per query. Planning dominates query time on small tables, so
    concurrency saves most of the runtime.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    test_params = (test.callspec.params for test in tests if hasattr(test, "callspec"))
    queries = dict.fromkeys(
        params["query"] for params in test_params if "query" in params
    )

    def run_all(run_query):
        with ThreadPoolExecutor(6) as pool:
            return {query: pool.submit(run_query, query) for query in queries}

    return run_all


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force large-table code paths on small data: many tasks, salting and cell subdivision."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test once with default settings and once with :func:`as_if_huge`."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
