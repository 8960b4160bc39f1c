from __future__ import annotations

import os
from pathlib import Path

import pytest

from duetlens.session import create_local_session
from duetlens.sources.warehouse import Warehouse
from tests import odd_tables
from tests.support import NO_AUTO_BROADCAST, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_local_session(
        cores=8,
        settings={
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "default-database"),
            "spark.sql.shuffle.partitions": "4",
            # Results must not depend on the session time zone, so test in one with an unusual UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Test inputs are too small for the JVM's optimizing JIT compiler to be worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"),
        {table: [] for table in odd_tables.generate_tables(seed=0)},
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, NO_AUTO_BROADCAST):
        yield
