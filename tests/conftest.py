"""Shared fixtures: one local Spark session, the test data folder and DuckDB views of it."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from cartwright.schemas import ENTITIES


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root: str) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cartwright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # The checkpoint folder is the cluster's shared folder; tests set their own.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck_over(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per raw extract under ``raw_dir``."""
    con = duckdb.connect()
    for e in ENTITIES:
        con.execute(f"CREATE VIEW raw_{e} AS SELECT * FROM read_parquet('{raw_dir}/raw_{e}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001: str) -> duckdb.DuckDBPyConnection:
    return duck_over(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd: str) -> duckdb.DuckDBPyConnection:
    return duck_over(odd)
