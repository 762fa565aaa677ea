"""Shared Spark session and table folders for the tests.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``
and ``sf0.1`` table folders (and ``odd``, a small copy with nulls and
repeated rows).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from rillet.session import apply_recommended_conf


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rillet-test-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("rillet-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    # Tests own their session, so they name the checkpoint folder themselves.
    if not SparkSession.getActiveSession():
        builder = builder.config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")
