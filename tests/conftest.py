"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from bayt.session import get_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = get_session(
        "bayt-tests",
        master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def cleaned(spark, sf001):
    """The silver cleaning of the sf0.01 listings, shared by the tests."""
    from bayt.plans.cleaning_jobs import bronze_rows
    from bayt.plans.listings import clean_listings

    return clean_listings(bronze_rows(spark, sf001))


@pytest.fixture(scope="session")
def warehouse(cleaned):
    """The gold warehouse built from the shared silver rows."""
    from bayt.plans.warehouse import build_warehouse

    return build_warehouse(cleaned.silver)
