"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from redeemark.session import build_session, single_machine_settings
from redeemark.sources.logs import RAW_COLUMNS
from tests.odd_rows import generate_edge_case_tables
from tests.tables import read_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session(
        "redeemark tests", {**single_machine_settings(4, "4g"), **warehouse_conf}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """A dataset large enough for meaningful holdout accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """The small dataset plus edge-case rows and malformed model trees."""
    tables = {
        name: read_table(small_dir, name) + rows
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """A dataset with a stored model and empty logs."""
    tables = {
        **dict.fromkeys(RAW_COLUMNS, ()),
        "model_trees": read_table(small_dir, "model_trees"),
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    """The path to an output directory that does not exist yet."""
    return str(tmp_path / "out")
