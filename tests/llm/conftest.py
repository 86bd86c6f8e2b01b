"""Shared corpus fixtures for the text operator tests."""

from __future__ import annotations

from collections.abc import Callable
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import generate_text, write_corpus
from tillcards.llm.corpus import read_table


@pytest.fixture(scope="session")
def corpus(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes a corpus from rows by table name. Other tables are empty."""
    return lambda **tables: write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def table(spark: SparkSession, corpus: Callable[..., str]) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame for one table, `documents` by default."""
    return lambda rows, name="documents": read_table(
        spark, corpus(**{name: rows}), name
    )


@pytest.fixture(scope="session")
def long_text() -> str:
    """Return a text long enough to span multiple chunks."""
    return generate_text(Random(0), 250_000)
