"""Running sums, ranks and lead values for groups that may be too large for one task.

A standard window sorts an entire group in one task. These functions split each group into ordered
blocks, apply a window per block, and exchange only one summary row per block.
`with_running_sums` and `with_next_row` require non-null keys and a `block` column that is
non-decreasing in the group's sort order, such as the one added by `assign_range_blocks`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lead,
    lit,
    log2,
    min_by,
    pmod,
    signum,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillcards.functions import ColumnOrName
from tillcards.functions.numbers import sums
from tillcards.session import materialize

BLOCKS_PER_DOUBLING = 32
NUM_HASH_BUCKETS = 4096


def estimate_max_group_size(df: DataFrame, keys: Sequence[str]) -> float:
    """Estimate the row count of the largest group without counting every group.

    Hashes keys into a fixed number of buckets and returns the largest bucket size minus the mean.
    """
    buckets_df = df.groupBy(pmod(xxhash64(*keys), lit(NUM_HASH_BUCKETS))).count()
    (excess,) = buckets_df.agg(
        F.max("count") - F.sum("count") / NUM_HASH_BUCKETS
    ).first()
    return excess or 0


def assign_range_blocks(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition rows into similarly sized blocks and add the partition ID as `block`.

    Boundaries are sampled to fit the data distribution, so the result is materialized to keep them
    consistent for all consumers.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    source_cols: Mapping[str, str],
) -> DataFrame:
    """Add running sums within each group, including the current row.

    `source_cols` maps each output column to its input column, which must not contain nulls.
    """
    start = Window.unboundedPreceding
    block_window = (
        Window.partitionBy(*keys, "block").orderBy(*order_by).rowsBetween(start, 0)
    )
    offset_window = Window.partitionBy(*keys).orderBy("block").rowsBetween(start, -1)
    offsets = [
        F.sum(source).over(offset_window).alias(name)
        for name, source in source_cols.items()
    ]
    block_sums_df = df.groupBy(*keys, "block").agg(*sums(source_cols.values()))
    partial_sums_df = df.withColumns(
        {name: F.sum(source).over(block_window) for name, source in source_cols.items()}
    )
    joined_df = _join_block_carryover(
        partial_sums_df, block_sums_df.withColumn("carried", struct(*offsets)), keys
    )
    totals = {
        name: col(name) + coalesce(f"carried.{name}", lit(0)) for name in source_cols
    }
    return joined_df.withColumns(totals).drop("carried")


def with_global_running_sum(
    df: DataFrame, order_by: Sequence[ColumnOrName], source_col: str
) -> DataFrame:
    """Add a global row number (`place`), and the `running_sum` and `total` of `source_col`.

    Collects one row per block to the driver, bounded by the number of shuffle partitions.
    """
    blocks_df = assign_range_blocks(df, order_by)
    summary_df = blocks_df.groupBy("block").agg(
        count("*").alias("size"), F.sum(source_col).alias("value")
    )
    stats_by_block = {
        block: (size, value) for block, size, value in summary_df.collect()
    }
    ordered_stats = [
        stats_by_block.get(block, (0, 0))
        for block in range(max(stats_by_block, default=0) + 1)
    ]
    row_offsets, sum_offsets = (
        list(accumulate(column, initial=0)) for column in zip(*ordered_stats)
    )
    block = col("block")
    block_window = (
        Window.partitionBy(block)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocks_df.withColumns(
        {
            "place": lit(row_offsets)[block] + count("*").over(block_window),
            "running_sum": lit(sum_offsets)[block]
            + F.sum(source_col).over(block_window),
            "total": lit(sum_offsets[-1]),
        }
    ).drop("block")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based global row number as `place`."""
    numbered_df = with_global_running_sum(df.withColumn("one", lit(1)), order_by, "one")
    return numbered_df.drop("one", "running_sum", "total")


def with_next_row(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Add `next`: a struct of `columns` from the group's next row, null on its last row."""
    row_struct = struct(*columns)
    block_window = Window.partitionBy(*keys, "block").orderBy(order_by)
    blocks_df = (
        df.groupBy(*keys, "block")
        .agg(min_by(row_struct, order_by).alias("first"))
        .withColumn(
            "carried", lead("first").over(Window.partitionBy(*keys).orderBy("block"))
        )
    )
    joined_df = _join_block_carryover(
        df.withColumn("next", lead(row_struct).over(block_window)), blocks_df, keys
    )
    return joined_df.withColumn("next", coalesce("next", "carried")).drop("carried")


def with_rank(df: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Add `rank`: 1 plus the number of rows in the group with a higher score.

    Ties are aggregated before sorting. Blocks are log-scale score buckets, so they require no
    sampling and their number per group is bounded.
    """
    score = col(score_col)
    log_bucket = signum(score) * floor(log2(F.abs(score) + 1) * BLOCKS_PER_DOUBLING)
    # Wrap the keys in a struct, which is never null, to make the joins null-safe.
    keyed_df = df.withColumn("group", struct(*keys))
    tie_counts_df = keyed_df.groupBy("group", score_col).agg(count("*").alias("tied"))
    blocks_df = tie_counts_df.withColumn("block", -log_bucket.cast("int"))
    running_counts_df = with_running_sums(
        blocks_df, ["group"], [score.desc()], {"so_far": "tied"}
    )
    ranks_df = running_counts_df.select(
        "group", score_col, expr("so_far - tied + 1").alias("rank")
    )
    return keyed_df.join(ranks_df, ["group", score_col]).select(*df.columns, "rank")


def _join_block_carryover(
    df: DataFrame, blocks_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each block's `carried` column to its rows, reusing the window's partitioning."""
    carryover_df = blocks_df.select(*keys, "block", "carried")
    return df.join(carryover_df, [*keys, "block"]).select(*df.columns, "carried")
