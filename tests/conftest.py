"""Shared pytest fixtures for the Spark session and test configuration."""

import os
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from pith.operators.shards import Shards
from pith.operators.signals import SIGNALS
from pith.plans.sizing import BROADCAST_ROWS, TASK_ROWS
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone far from UTC to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_limits(spark):
    """Lower the size thresholds so a few dozen edges trigger the plans for the largest graphs."""
    limits = {
        TASK_ROWS: 12,
        BROADCAST_ROWS: 2,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, limits):
        yield


@pytest.fixture
def small_limits(spark):
    """Lower the single-task and broadcast thresholds so a few thousand edges exceed both."""
    with settings(spark, {TASK_ROWS: 2500, BROADCAST_ROWS: 500}):
        yield


@pytest.fixture
def forbid(monkeypatch):
    """Fail the test if it calls any of the named expensive functions in ``pith.operators``."""

    def patch_to_fail(*names):
        for name in names:
            monkeypatch.setattr(
                f"pith.operators.{name}", Mock(side_effect=AssertionError(name))
            )

    return patch_to_fail


@pytest.fixture
def last_signals(monkeypatch):
    """Record the number of cross-shard signals sent in the last step of each ``Shards.run``."""
    counts, original_run = [], Shards.run

    def recording_run(shards, *args, **kwargs):
        result = original_run(shards, *args, **kwargs)
        messages = shards._mail.frame.where(f"kind = {SIGNALS}").collect()
        counts.append(
            sum(
                len(pa.ipc.open_stream(message.body).read_all()) for message in messages
            )
        )
        return result

    monkeypatch.setattr(Shards, "run", recording_run)
    return counts
