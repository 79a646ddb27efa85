import inspect
import logging
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfgraph.session import build_session
from tests import made_up

pytest.register_assert_rewrite("tests.comparing")

_MAX_CONCURRENT_TESTS = 7

# Test inputs are too small for full JIT optimization to pay off.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

_STARTED_TESTS_KEY = pytest.StashKey()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run a module's tests marked ``together`` in threads, as one small job leaves most cores idle.

    These tests may use only parametrized arguments and module- or session-scoped fixtures.
    """
    if not pyfuncitem.get_closest_marker("together"):
        return None
    if _STARTED_TESTS_KEY not in pyfuncitem.stash:
        request = pyfuncitem.funcargs["request"]
        with ThreadPoolExecutor(_MAX_CONCURRENT_TESTS) as pool:
            for test in pyfuncitem.session.items:
                if test.module is pyfuncitem.module and test.get_closest_marker(
                    "together"
                ):
                    test.stash[_STARTED_TESTS_KEY] = pool.submit(
                        test.function, **_resolve_test_arguments(test, request)
                    )
    pyfuncitem.stash[_STARTED_TESTS_KEY].result()
    return True


def _resolve_test_arguments(
    test: pytest.Function, request: pytest.FixtureRequest
) -> dict:
    params = test.callspec.params if hasattr(test, "callspec") else {}
    arg_names = inspect.signature(test.function).parameters
    return {
        name: params[name] if name in params else request.getfixturevalue(name)
        for name in arg_names
    }


@pytest.fixture(autouse=True)
def _fixture_access(request):
    """Add ``request`` to every test's ``funcargs`` for use by :func:`pytest_pyfunc_call`."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled, to simulate very large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data(small_data, medium_data, odd_data):
    """Map dataset names to directories, for tests that run on multiple datasets."""
    return {"small": small_data, "medium": medium_data, "odd": odd_data}


@pytest.fixture(scope="session")
def new_folder(tmp_path_factory):
    """Return a factory that creates an empty temporary directory on each call."""
    root = tmp_path_factory.mktemp("folders")
    return lambda: tempfile.mkdtemp(prefix="run", dir=root)


@pytest.fixture
def reported(caplog):
    """Return a function that gets the latest value of each job metric logged so far."""
    caplog.set_level(logging.INFO, "shelfgraph")

    def get_metrics() -> dict:
        reports = (
            record.figures for record in caplog.records if record.name == "shelfgraph"
        )
        return {name: value for report in reports for name, value in report.items()}

    return get_metrics
