"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
)

from tillcards.session import FORCE_SKEW_JOIN_KEY, get_shuffle_partitions

# Maximum matches per key for a plain join. Keys with a higher fan-out are salted.
MAX_SMALL_FANOUT = 16

# Broadcast size limit, and the estimated size of a row with a few numeric columns.
BROADCAST_BYTES = 32 << 20
ROW_BYTES = 64

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]
BroadcastHint = Callable[[DataFrame], DataFrame]


def make_broadcast_hint(
    table_df: DataFrame, row_bytes: int = ROW_BYTES
) -> BroadcastHint:
    """Return `F.broadcast` if a materialized table fits the broadcast limit, otherwise a no-op.

    Size is estimated by counting `table_df`. Only apply the hint to join inputs with no more rows
    than that table and at most `row_bytes` per row.
    """
    return (
        broadcast
        if table_df.count() * row_bytes <= BROADCAST_BYTES
        else lambda rows: rows
    )


def plain_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join without salting. Use when the join keys are unique on one side."""
    return rows.join(others, [*keys], how)


def spread_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a many-to-many inner or left join, salting keys with a high fan-out.

    Spark detects skew by input size, but here a small input can produce a huge output. Rows with a
    hot key are therefore salted across several tasks, and their matches in `others` are replicated
    for each salt value. Detecting hot keys requires a scan of the keys in `others`.
    """
    hot_keys_df = others.groupBy(*keys).count().filter(col("count") > MAX_SMALL_FANOUT)
    if hot_keys_df.isEmpty():
        return plain_join(rows, others, keys, how)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    salt_counts_df = hot_keys_df.select(
        *keys, least("count", lit(num_partitions)).alias("ways")
    )
    num_salts = coalesce("ways", lit(1))
    # Number duplicate rows so they also spread across salts, deterministically on task retries.
    duplicate_index = row_number().over(
        Window.partitionBy(*rows.columns).orderBy(lit(0))
    )
    salt = pmod(F.hash(*rows.columns).cast("bigint") + duplicate_index, num_salts)
    salted_df = (
        join_summary(rows, salt_counts_df, keys, "left")
        .withColumn("way", salt)
        .drop("ways")
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_df = (
        join_summary(others, salt_counts_df, keys, "left")
        .withColumn("way", all_salts)
        .drop("ways")
    )
    return (
        salted_df.repartition(num_partitions, *keys, "way")
        .join(replicated_df, [*keys, "way"], how)
        .drop("way")
    )


def join_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a summary aggregated on the join keys, allowing skew join optimization.

    Spark splits a hot key across tasks only if both sides are shuffled for the join, and it skips
    the shuffle for a summary already partitioned by key. Wrapping the keys in a no-op expression
    hides that partitioning from the planner. A small summary is still broadcast. Also enables
    forced skew join optimization on the session, unless it is already explicitly configured.
    """
    conf = rows.sparkSession.conf
    conf.set(FORCE_SKEW_JOIN_KEY, conf.get(FORCE_SKEW_JOIN_KEY, "true"))
    return rows.join(
        summary_df.withColumns({key: least(key, key) for key in keys}), [*keys], how
    )
