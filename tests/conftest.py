"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return path.rstrip("/")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("vitrine-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
