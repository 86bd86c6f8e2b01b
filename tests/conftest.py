"""Shared Spark session and warehouse fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.ordinary import generate_realistic_tables
from tests.warehouses import write_warehouse
from tillcards.session import CHECKPOINT_DIR_KEY, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR_KEY: str(tmp_dir / "shared"),
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    """The folder that holds the sample warehouses sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small retail chain's warehouse with edge-case rows appended to every table."""
    realistic = generate_realistic_tables()
    edge_cases = generate_edge_case_tables()
    tables = {name: rows + edge_cases[name] for name, rows in realistic.items()}
    return write_warehouse(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def warehouse(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes a warehouse from rows by table name. Other tables are empty."""
    return lambda **tables: write_warehouse(
        tmp_path_factory.mktemp("warehouse"), **tables
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
