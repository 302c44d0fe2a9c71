import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from hailway.operators.joins import BROADCAST_LIMIT_SETTING
from hailway.queries.dataset import Dataset
from hailway.queries.index import all_queries
from hailway.session import build_session, materialize
from hailway.sources.lake import Lake
from hailway.sources.warehouse import scratch_warehouse
from tests import samples


def get_dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def pytest_generate_tests(metafunc):
    if marker := metafunc.definition.get_closest_marker("runs"):
        metafunc.parametrize(
            ("name", "inputs"),
            [(name, inputs) for name in marker.args for inputs in marker.kwargs["on"]],
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        "-XX:+UseParallelGC",
        "-XX:ReservedCodeCacheSize=512m",
        f"-Dderby.system.home={base_dir}",
    ]
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "tables"),
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            # A half-hour offset with daylight saving time exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling broadcast joins and shuffle partition coalescing."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def small(spark):
    return Dataset(spark, get_dataset_path("sf0.001"))


@pytest.fixture(scope="session")
def medium(spark):
    return Dataset(spark, get_dataset_path("sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return Dataset(
        spark,
        samples.write_dataset(
            tmp_path_factory.mktemp("awkward"), **samples.edge_case_tables()
        ),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Dataset(spark, samples.write_dataset(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def dataset(spark, tmp_path_factory):
    """Return a factory that builds a dataset from the given rows per table. Omitted tables are empty."""
    return lambda **tables: Dataset(
        spark, samples.write_dataset(tmp_path_factory.mktemp("dataset"), **tables)
    )


@pytest.fixture
def warehouse(spark):
    with scratch_warehouse(spark) as database:
        yield database


@pytest.fixture(scope="module")
def started(request, spark):
    """Run the module's queries concurrently on a shared session, since planning time dominates on small inputs."""

    def run_query(name, dataset_dir):
        return materialize(all_queries()[name](spark, dataset_dir))

    tests = [test for test in request.session.items if test.module is request.module]
    cases = dict.fromkeys(
        tuple(test.callspec.params.values())
        for test in tests
        if test.get_closest_marker("runs")
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (name, inputs): pool.submit(
            run_query, name, request.getfixturevalue(inputs).folder
        )
        for name, inputs in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data(request, inputs):
    return request.getfixturevalue(inputs)


@pytest.fixture
def result(started, name, inputs):
    return started[name, inputs].result()
