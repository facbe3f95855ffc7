"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from flowledger.session import build_session
from tests.odd_ledgers import EdgeCaseLedgerGenerator
from tests.tables import write_ledgers


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # A large UTC offset and a DST transition within the data expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def get_scale_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_scale_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_scale_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_ledgers(
        tmp_path_factory.mktemp("odd"), **EdgeCaseLedgerGenerator(seed=1).tables()
    )
