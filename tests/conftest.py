import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from tests.support.tables import write_tables
from transitlake.plans.layers import create_layers
from transitlake.registry import QUERIES
from transitlake.session import session_builder
from transitlake.storage.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support.compare")

# The tests run thousands of small query plans, for which the optimising JIT compiler never pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

RESULTS_KEY = pytest.StashKey[dict[str, dict[str, Future]]]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.executorEnv.PYTHONPATH", str(pytestconfig.rootpath))
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Return a factory that writes the given tables to a new directory, with all others empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def data_dir(sample) -> str:
    """Return the input directory for `result`. Override in a class or module to use other tables."""
    return sample


@pytest.fixture
def result(request, spark, data_dir, query) -> pa.Table:
    """Return the result of running the named `query` on `data_dir`.

    Small queries are dominated by planning, which is single-threaded, so the first test in a class
    or module runs the queries for all of its selected tests concurrently.
    """

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    parent = request.node.parent
    futures_by_dir = parent.stash.setdefault(RESULTS_KEY, {})
    if data_dir not in futures_by_dir:
        tests = (test for test in request.session.items if test.parent is parent)
        names = {
            test.callspec.params["query"]
            for test in tests
            if "result" in test.fixturenames
        }
        with ThreadPoolExecutor(os.cpu_count()) as pool:
            futures_by_dir[data_dir] = {
                name: pool.submit(run_query, name) for name in sorted(names)
            }
    return futures_by_dir[data_dir][query].result()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    tmp_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    create_layers(tmp_warehouse)
    return tmp_warehouse


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
