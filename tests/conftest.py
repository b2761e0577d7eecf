"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 copies of the
tables; every test process sets it.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small_dir(test_data_dir) -> str:
    return f"{test_data_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(test_data_dir) -> str:
    return f"{test_data_dir}/sf0.01"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("clickpath-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def fresh_tables(spark, tmp_path):
    """Point the derived-table store at a folder of this test's own."""
    previous = spark.conf.get("clickpath.tables.dir", None)
    spark.conf.set("clickpath.tables.dir", str(tmp_path / "tables"))
    yield str(tmp_path / "tables")
    if previous is None:
        spark.conf.unset("clickpath.tables.dir")
    else:
        spark.conf.set("clickpath.tables.dir", previous)
