"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tastemill.plans import limits
from tastemill.session import build_session
from tests.odd_tables import make_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # Fail any test whose join becomes an implicit Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def lower_limits(settings: Callable[[dict], None]) -> Callable[..., None]:
    """Lower size limits by name so that small inputs exercise the plans meant for large ones."""
    return lambda **overrides: settings(
        {getattr(limits, name).key: n for name, n in overrides.items()}
    )


@pytest.fixture(scope="session")
def outcomes() -> dict[Callable, dict[str, Future]]:
    """Cache the futures from `side_by_side`, keyed by test function and case name."""
    return {}


@pytest.fixture
def side_by_side(request: pytest.FixtureRequest, outcomes: dict) -> Callable:
    """Run a test's check concurrently for all selected `name` values, reporting each separately.

    Query planning dominates the runtime on small tables, so serial runs leave most cores idle.
    """

    def run_check(check: Callable[[str], None], name: str) -> None:
        if request.function not in outcomes:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(6) as pool:
                outcomes[request.function] = {
                    case_name: pool.submit(check, case_name) for case_name in names
                }
        outcomes[request.function][name].result()

    return run_check


def get_test_data_dir(scale: str) -> str:
    """Return the directory under TEST_DATA_DIR for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
