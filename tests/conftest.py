"""Shared fixtures. The session time zone is far from UTC to expose time-zone-dependent behavior."""

import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from cupel import Backups, Lake
from cupel.functions.frames import create_dataframe
from cupel.operators import key_filter, skew
from cupel.plans import rewrites
from cupel.session import get_or_create_session
from cupel.sources import csv_splits
from tests import awkward

DATASET_WRITERS = {"awkward": awkward.write_tables, "empty": awkward.write_empty_tables}

MAX_CONCURRENT_QUERY_TESTS = 6
OUTCOME_KEY = pytest.StashKey[Future]()

# Thresholds low enough that a few rows trigger the code paths for large tables, keys and files.
TINY_LIMITS = [
    (skew, "LARGE_KEY_ROWS", 6),
    (skew, "MIN_BYTES_TO_SAMPLE", 0),
    (skew, "COPIES_PER_CHUNK", 4),
    (key_filter, "MIN_BYTES_TO_FILTER", 0),
    (key_filter, "MIN_BYTES_TO_NARROW", 0),
    (key_filter, "MIN_SIZE_RATIO", 0),
    (rewrites, "MIN_BYTES_TO_SEARCH", 0),
    (csv_splits, "LARGE_FILE_BYTES", 100),
]


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward+large,empty",
        help="what the queries run on: folders under TEST_DATA_DIR, 'empty', 'awkward' or 'awkward:<seed>'; "
        "with '+large' after it, on the paths meant for large data",
    )
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="like '+large' after every set of tables",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


def pytest_pyfunc_call(pyfuncitem):
    """Report the stored outcome of a query test, which the `data_dir` fixture has already run."""
    if OUTCOME_KEY in pyfuncitem.stash:
        pyfuncitem.stash[OUTCOME_KEY].result()
        return True
    return None


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
    }
    session = get_or_create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request, spark, tmp_path_factory):
    """Return a dataset's directory after running its tests concurrently, as they mostly wait on small Spark jobs."""
    name, _, seed = request.param.removesuffix("+large").partition(":")
    if name in DATASET_WRITERS:
        folder = str(tmp_path_factory.mktemp(name))
        DATASET_WRITERS[name](folder, *([int(seed)] if seed else []))
    else:
        folder = os.path.join(
            os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"),
            name,
        )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        MAX_CONCURRENT_QUERY_TESTS
    ) as pool:
        is_large = request.param.endswith("+large") or request.config.getoption(
            "as_if_large"
        )
        for limit in TINY_LIMITS if is_large else []:
            patch.setattr(*limit)
        for test in request.session.items:
            if (
                "data_dir" in test.fixturenames
                and test.callspec.params["data_dir"] == request.param
            ):
                kwargs = test.callspec.params | dict(spark=spark, data_dir=folder)
                test.stash[OUTCOME_KEY] = pool.submit(
                    inheritable_thread_target(spark)(test.obj), **kwargs
                )
    return folder


@pytest.fixture
def frame(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows=(): create_dataframe(spark, rows, schema)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "my lake"))


@pytest.fixture
def backups(spark, tmp_path):
    return Backups(spark, str(tmp_path / "backups"))


@pytest.fixture
def write(tmp_path):
    """Return a function that writes text or bytes to a file under `tmp_path` and returns its full path."""

    def write_file(name, content):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        return str(path)

    return write_file


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Force small inputs through the large-data code paths and disable automatic broadcast joins."""
    for module, name, value in TINY_LIMITS:
        monkeypatch.setattr(module, name, value)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
