import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, nullcontext
from pathlib import Path

import hypothesis
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from starsift.plans.catalog import catalog
from tests import odd_tables, small_dump
from tests.helpers import setting, treated_as_large

# Each example is a list of values, to amortize the fixed overhead of a Spark job.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        # Limit JIT compilation: with tiny tables, most time would otherwise go to compiling code that runs once.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the time zone, so test in one that observes daylight saving time.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample dataset (about 10,000 reviews)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with nulls, duplicates, hot keys and malformed values."""
    return odd_tables.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory with an empty version of every table."""
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def dump(tmp_path_factory):
    """Return the paths of the ``reviews``, ``businesses`` and ``stopwords`` text files."""
    return small_dump.write_dump(tmp_path_factory.mktemp("dump"))


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def all_results(request, spark, data_dir, odd_dir) -> dict[str, Future]:
    """Run the selected tests' queries concurrently, since one small query leaves most cores idle.

    The edge-case dataset is forced through the large-table code paths.
    """
    query_names = dict.fromkeys(
        mark.args[0]
        for item in request.session.items
        for mark in item.iter_markers("query")
    )

    def run_query(name: str) -> pa.Table:
        return catalog()[name].run(spark, data_dir).toArrow()

    with (
        treated_as_large(spark) if data_dir == odd_dir else nullcontext()
    ), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture
def result(request, all_results) -> pa.Table:
    """Return the result of the query named by the test's ``query`` marker, run on ``data_dir``."""
    return all_results[request.node.get_closest_marker("query").args[0]].result()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(setting(spark, key, value))


@pytest.fixture
def as_if_large(spark):
    with treated_as_large(spark):
        yield
