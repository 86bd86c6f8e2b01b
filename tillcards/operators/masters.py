"""Store and employee master data, keyed by integer code.

Both tables grow with the retail chain, so the joins use no broadcast hints. Spark chooses between
a broadcast and a shuffle based on the measured table size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by

from tillcards.functions.codes import (
    normalize_code,
    integer_code,
    phone_text,
    resolve_alias,
)
from tillcards.operators.joins import Join, spread_join


def store_entries(store_master_df: DataFrame) -> DataFrame:
    """Return entries with a valid store code as `store, branch, asms, store_entry`.

    `store_entry` is the source order, which distinguishes entries for the same store.
    """
    entries_df = store_master_df.select(
        integer_code("storecode").alias("store"),
        "branch",
        "asms",
        col("src_order").alias("store_entry"),
    )
    return entries_df.filter("store IS NOT NULL")


def get_latest_store_entries(entries_df: DataFrame) -> DataFrame:
    """Return the latest `store_entries` row for each store."""
    latest_names = [
        max_by(name, "store_entry").alias(name) for name in ("branch", "asms")
    ]
    return entries_df.groupBy("store").agg(
        *latest_names, F.max("store_entry").alias("store_entry")
    )


def employee_roster(
    employee_master_df: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Return the first entry and the entry count for each integer employee code.

    Aliases are resolved first, so an employee entered under both codes has one row.
    """
    resolved_df = employee_master_df.withColumn(
        "empcode", integer_code(resolve_alias("empcode", aliases))
    )
    return (
        resolved_df.filter("empcode IS NOT NULL")
        .groupBy("empcode")
        .agg(
            F.min("src_order").alias("src_order"),
            min_by("empname", "src_order").alias("empname"),
            phone_text(min_by("wtspnumber", "src_order")).alias("wtspnumber"),
            count("*").alias("entries"),
        )
    )


def with_employee_details(df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Left join `empname` and `wtspnumber` from the roster on the normalized `empcode` string.

    The login '007' matches employee 7. Non-numeric codes keep their text as the join key,
    since null keys would all be shuffled to one partition.
    """
    details_df = roster_df.selectExpr(
        "string(empcode) AS roster_code", "empname", "wtspnumber"
    )
    join_condition = normalize_code("empcode") == col("roster_code")
    return df.join(details_df, join_condition, "left").drop("roster_code")


def with_store_details(
    df: DataFrame, stores_df: DataFrame, keep_unknown: bool, join: Join = spread_join
) -> DataFrame:
    """Join store details on `store`, producing one row per matching master entry."""
    detail_cols = [name for name in stores_df.columns if name != "store"]
    joined_df = join(df, stores_df, ["store"], "left" if keep_unknown else "inner")
    return joined_df.selectExpr(*df.columns, *detail_cols)
