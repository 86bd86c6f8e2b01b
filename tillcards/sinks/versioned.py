"""Versioned tables. Each write adds a version, so a failure leaves the previous one intact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcards.sinks.filesystem import list_child_numbers, create_marker, exists

VERSION_PREFIX = "version="
COMMIT_MARKER = "_complete"


def write_version(df: DataFrame, table_dir: str) -> int:
    """Write `df` as the table's next version and return the version number."""
    spark = df.sparkSession
    version = max(list_child_numbers(spark, table_dir, VERSION_PREFIX), default=0) + 1
    df.write.parquet(version_path(table_dir, version))
    create_marker(spark, f"{version_path(table_dir, version)}/{COMMIT_MARKER}")
    return version


def get_latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """Return the latest committed version number, or None if there is none."""
    versions = reversed(list_child_numbers(spark, table_dir, VERSION_PREFIX))
    committed = (
        n
        for n in versions
        if exists(spark, f"{version_path(table_dir, n)}/{COMMIT_MARKER}")
    )
    return next(committed, None)


def version_path(table_dir: str, version: int) -> str:
    """Return the directory containing a version's Parquet files."""
    return f"{table_dir}/{VERSION_PREFIX}{version}"
