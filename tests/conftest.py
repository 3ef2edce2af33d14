"""Shared fixtures: one local Spark session with Hive support, and the test lake folders.

The folder holding the sf0.001, sf0.01 and sf0.1 lake folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def lake(data_dir) -> str:
    """The smallest lake folder."""
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lethe-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
        .enableHiveSupport()
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def workdir(spark) -> str:
    """A fresh folder under the session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir")
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix="case-", dir=root)


@pytest.fixture(scope="session")
def database(spark) -> str:
    """A database for catalog tables made by the tests."""
    root = spark.conf.get("spark.checkpoint.dir")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS lake LOCATION '{root}/lake.db'")
    return "lake"
