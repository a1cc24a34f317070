"""Shared fixtures for the Spark session and the shop test datasets."""

import os
from contextlib import ExitStack

import pytest

from tests.shops import make_edge_case_exports, write_exports
from tillbook.jobs.refresh import STAGES, Refresh
from tillbook.session import build_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    with ExitStack() as cleanup:

        def set_conf(overrides):
            for key, value in overrides.items():
                previous_value = spark.conf.get(key, None)
                if previous_value is None:
                    cleanup.callback(spark.conf.unset, key)
                else:
                    cleanup.callback(spark.conf.set, key, previous_value)
                spark.conf.set(key, value)

        yield set_conf


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("odd"), make_edge_case_exports(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def refreshed(spark, tmp_path_factory):
    """Return a function that runs one full refresh per export directory, in its own namespace."""
    cache = {}

    def run_refresh(data_dir):
        if data_dir not in cache:
            warehouse_dir = tmp_path_factory.mktemp("warehouse")
            cache[data_dir] = Refresh.of(
                spark, data_dir, str(warehouse_dir), warehouse_dir.name
            ).run(*STAGES)
        return cache[data_dir]

    return run_refresh


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
