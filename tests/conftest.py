"""Shared pytest fixtures.

``TEST_DATA_DIR`` is the directory of sample datasets. End-to-end job tests run against each
dataset in ``TEST_SETS``. An entry is either a sample dataset's directory name or one of the
generated datasets, ``awkward`` (edge cases) and ``empty``.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import pytest
from pyspark.sql import DataFrame, SparkSession

from sheetdock import Warehouse, build_session
from tests.awkward import ALL_SCHEMAS, write_edge_case_tables, write_tables
from tests.model import ReferenceModel

DATA_SETS = os.environ.get("TEST_SETS", "sf0.01,awkward").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("default-warehouse")),
        # Results must not depend on the session's time zone, so tests run in an unusual one.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        # Keep even tiny inputs in multiple partitions, as large inputs would be.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    }
    # Allow one retry per task to mimic a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session


@pytest.fixture(scope="session", params=DATA_SETS)
def data_dir(request, spark, tmp_path_factory) -> str:
    name, _, seed = request.param.partition(":")
    if name == "awkward":
        return write_edge_case_tables(
            tmp_path_factory.mktemp(name), *map(int, filter(None, [seed]))
        )
    if name == "empty":
        return write_tables(tmp_path_factory.mktemp(name))
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def world_of() -> Callable[[str], ReferenceModel]:
    return cache(ReferenceModel)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def table(spark) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a DataFrame factory that takes an input table name or DDL schema, and rows."""
    return lambda name, rows: spark.createDataFrame(rows, ALL_SCHEMAS.get(name, name))
