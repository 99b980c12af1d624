import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from drivetrace.session import build_session
from tests.awkward_fleet import write_edge_case_fleet


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a DST time zone and Arrow batches that split groups, to catch code that depends on either setting.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def recorded() -> str:
    """Return the directory of tables containing typical recordings from a small fleet."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write the synthetic edge-case tables and return their directory."""
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def _started_cases():
    return {}


@pytest.fixture
def side_by_side(request, _started_cases):
    """Run a check for all selected cases of a parametrized test in a thread pool, and report this case's result.

    Jobs on small inputs are dominated by single-threaded query planning, so this makes the suite several times faster.
    """

    def run_concurrently(check) -> None:
        if request.node.nodeid not in _started_cases:
            with ThreadPoolExecutor(6) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        _started_cases[item.nodeid] = pool.submit(
                            check, **item.callspec.params
                        )
        _started_cases[request.node.nodeid].result()

    return run_concurrently
