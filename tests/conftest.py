"""Shared fixtures for the Spark session and source data directories."""

import uuid

import pytest

from salesmart import Database, build_session
from salesmart.operators.partitioning import TASK_SIZE_SETTING
from tests import datasets
from tests.support import NO_BROADCAST_CONFIG, get_generated_tables_path, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        "-Duser.timezone=UTC",
        f"-Dderby.stream.error.file={base_dir / 'derby.log'}",
        # The suite runs thousands of jobs that are too short to benefit from the optimizing JIT compiler.
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    ]
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.checkpoint.dir": (base_dir / "shared").as_uri(),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def planned_as_large(configure):
    """Disable broadcast joins and lower the task size so that the ``busy`` fixture's lines need multiple tasks."""
    configure({**NO_BROADCAST_CONFIG, TASK_SIZE_SETTING: "50000"})


@pytest.fixture(scope="session")
def generated():
    return get_generated_tables_path("sf0.001")


@pytest.fixture(scope="session")
def hand_made(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("hand_made"), **datasets.HANDCRAFTED_TABLES
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def busy(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("busy"), **datasets.make_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated", "awkward", "empty"])
def any_source(request):
    """Parametrize a test over realistic, edge-case and empty source tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def database():
    """Return an empty in-memory Derby database embedded in the Spark JVM, which needs no server or port."""
    return Database(f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true")
