"""Tests for indexing duplicate rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count_if, explode, lit, spark_partition_id

from tests.compare import rows
from tillcards.llm.corpus import add_duplicate_index


@pytest.mark.parametrize("keys", [[], [1, 2, 3], [1] * 40 + [2, 3, 3]])
def test_duplicate_index_is_contiguous_per_key(spark, keys):
    input_df = spark.range(1).select(
        explode(lit(keys).cast("array<long>")).alias("key")
    )
    expected = [
        (key, index) for key in sorted(set(keys)) for index in range(keys.count(key))
    ]
    assert rows(add_duplicate_index(input_df.repartition(4), "key")) == expected


def test_skewed_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(6000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    indexed_df = add_duplicate_index(skewed_df, "key").withColumn(
        "task", spark_partition_id()
    )
    partition_counts = (
        indexed_df.groupBy("task").agg(count_if(col("repeat") > 0)).collect()
    )
    assert sum(count for _, count in partition_counts) == 1999
    assert max(count for _, count in partition_counts) < 1000
