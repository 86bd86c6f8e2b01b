"""Shared helpers for text operators: table loading, the held-out split and size-aware joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    desc,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillcards.operators.joins import BROADCAST_BYTES, ROW_BYTES
from tillcards.session import drop_temp_tables, materialize_temp_table

HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to the fold that is excluded from training.

    Rows with a null id are never held out.
    """
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(HELD_OUT_FOLD)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the UTF-8 byte length of `text`, or 0 if it is null."""
    return octet_length(text_or_empty()).cast("long")


def row_key() -> Column:
    """Build a key that handles duplicate or null ids. Rows with the same id and text share it."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def with_temp_column_names(
    df: DataFrame, **extra_cols: Column
) -> tuple[DataFrame, list[str]]:
    """Add columns, renaming the existing ones to avoid collisions. Also return the temp names."""
    temp_names = [f"own_{i}" for i in range(len(df.columns))]
    return (
        df.select("*", *extra_cols.values()).toDF(*temp_names, *extra_cols),
        temp_names,
    )


def broadcast_if_small(df: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if the estimated size of `df` is at most `BROADCAST_BYTES`.

    Each row is estimated at `ROW_BYTES` plus its `variable_bytes`. Estimating triggers a Spark
    job, so `df` should be materialized or cheap to compute.
    """
    (size,) = df.agg(F.sum(coalesce(lit(variable_bytes), lit(0)) + ROW_BYTES)).first()
    return broadcast(df) if (size or 0) <= BROADCAST_BYTES else df


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a `semi` or `anti` join of `row_key` to the `key` column of `keys`."""
    keyed_docs, temp_names = with_temp_column_names(docs, key=row_key())
    distinct_keys = broadcast_if_small(keys.select("key").distinct())
    return (
        keyed_docs.join(distinct_keys, "key", how)
        .select(temp_names)
        .toDF(*docs.columns)
    )


def add_duplicate_index(df: DataFrame, key: str) -> DataFrame:
    """Add `repeat`, a zero-based row index within each non-null `key`, in arbitrary order.

    Hashing cannot distinguish identical rows, so rows with duplicate keys are materialized with
    their source partition id and numbered per partition. This avoids shuffling all rows of a key
    to one task and keeps the index stable across retries. Other rows are not materialized.
    """
    with_default_index = df.withColumn("repeat", lit(0).cast("long"))
    duplicate_keys = materialize_temp_table(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.isEmpty():
        drop_temp_tables(duplicate_keys)
        return with_default_index
    duplicate_keys = broadcast_if_small(duplicate_keys)
    order_cols = {
        "task": spark_partition_id(),
        "arrival": monotonically_increasing_id(),
    }
    duplicates = materialize_temp_table(
        df.join(duplicate_keys, key, "semi").withColumns(order_cols)
    )
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy("task"))
    offsets = (
        duplicates.groupBy(key, "task")
        .count()
        .select(key, "task", running_count.alias("so_far"))
    )
    reverse_rank = row_number().over(
        Window.partitionBy(key, "task").orderBy(desc("arrival"))
    )
    indexed_duplicates = (
        duplicates.withColumn("from_last", reverse_rank)
        .join(offsets, [key, "task"])
        .select(*df.columns, expr("so_far - from_last AS repeat"))
    )
    return indexed_duplicates.unionByName(
        with_default_index.join(duplicate_keys, key, "anti")
    )


def top_k_by_count(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `count`, using a histogram to avoid a sort."""
    bucket = floor(log2("count") * 8)
    total_rows = 0
    for bucket_id, num_rows in sorted(
        counts.groupBy(bucket).agg(count("*")).collect(), reverse=True
    ):
        total_rows += num_rows
        if total_rows > limit:
            return counts.filter(bucket > bucket_id)
    return counts
