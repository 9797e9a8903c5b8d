"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import awkward
from tests.support import configured, data_dir
from wardsight.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.stage.maxConsecutiveAttempts": "100",
            # Fail any plan that contains a Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            # Use a zone with DST and a large UTC offset to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tight_limits(spark):
    """Force large-data code paths on small inputs: disable broadcasts and split groups."""
    settings = {
        MAX_BROADCAST_BYTES: "0",
        MAX_GROUP_ROWS: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(params=["default limits", "tight limits"])
def either_limits(request):
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    stop_event = threading.Event()

    def simulate_executor_loss():
        # Back off exponentially so that stages eventually complete, even on a slow machine.
        delay = 0.2
        while not stop_event.wait(delay := delay * 1.05):
            executor_id = spark_env.executorId()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(executor_id)
            for rdd_id in jsc.getPersistentRDDs().keySet().toArray():
                spark_env.blockManager().removeRdd(rdd_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_executor_loss)
        yield
        stop_event.set()
        future.result()


@pytest.fixture(scope="session")
def sample_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = dict.fromkeys(awkward.tables(), ()) | {
        "region_weights": awkward.REGION_WEIGHTS
    }
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)
