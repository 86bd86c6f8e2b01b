"""Select the first, last or top N rows per key without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, min_by, struct

from tillcards.functions import ColumnOrName


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the lowest `order_by` values for each key. Nulls sort lowest."""
    return _select_one_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Nulls sort lowest."""
    return _select_one_per_key(df, keys, order_by, max_by)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with a 1-based row number in `place`.

    Spark applies the limit in every task before the shuffle (`WindowGroupLimit`), so a large
    group shuffles only `n` rows per task. Do not add other window functions to this window: they
    would require the whole group and disable the optimization.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = expr(f"struct(* EXCEPT ({', '.join(keys)}))")
    selected_df = df.groupBy(*keys).agg(
        agg_func(value_struct, struct(*order_by)).alias("picked")
    )
    return selected_df.select(*keys, "picked.*")
