"""Lays out training rows so that a fit is repeatable."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 10_000


def repartition_deterministically(
    rows: DataFrame, key: str, row_count: int
) -> DataFrame:
    """The rows in partitions, and in an order, that depend only on their unique `key`.

    k-means draws its starting centres partition by partition. With a fixed layout and seed, its
    result does not change with the input files or the size of the cluster.
    """
    return rows.repartition(row_count // ROWS_PER_TASK + 1, key).sortWithinPartitions(
        key
    )
