"""Upsert jobs for the store-day totals and sales target tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, year

from tillcards.functions.dates import timestamp_ntz_literal
from tillcards.functions.numbers import sums
from tillcards.operators.sales import STORE_DAY_KEYS, STORE_MEASURES
from tillcards.operators.targets import TARGET_DAY_KEYS, get_max_targets
from tillcards.plans.inputs import Inputs
from tillcards.session import resolve_output_dir
from tillcards.sinks.keyed_table import KeyedTable, add
from tillcards.sinks.tables import collect_distinct_dates, replace_table
from tillcards.sources.warehouse import Source

ADDITIVE_COLUMNS = (*STORE_MEASURES, "row_count", "batches")

# Batch ID = load month * MERGES_PER_MONTH + the number of previous merges of that month.
MERGES_PER_MONTH = 1_000_000


def store_day_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the store-day totals table. `before` holds totals prior to a row's last load month."""
    totals_ddl = ", ".join(f"{name} bigint" for name in ADDITIVE_COLUMNS)
    schema = (
        f"billdate date, store bigint, {totals_ddl}, last_loaded_at timestamp_ntz,"
        f" before struct<{totals_ddl}>"
    )
    return KeyedTable(
        spark, f"{output}/store_days", schema, STORE_DAY_KEYS, date_key="billdate"
    )


def aggregate_batch(sales: DataFrame) -> DataFrame:
    """Aggregate cleaned sales by store-day and `load_month`, an integer such as 202403."""
    return sales.groupBy(
        _month_number("loaded_at").alias("load_month"), *STORE_DAY_KEYS
    ).agg(
        *sums(STORE_MEASURES),
        count("*").alias("row_count"),
        lit(1).cast("bigint").alias("batches"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def merge_batch(table: KeyedTable, totals: DataFrame, load_month: int) -> bool:
    """Merge one month of `aggregate_batch` output. Return False if a later month is already merged.

    The latest month stays open: merging it again replaces its previous contribution, so new loads
    are included and replaying a batch is idempotent.
    """
    last_batch = table.last_batch()
    if load_month < last_batch // MERGES_PER_MONTH:
        return False
    batch = totals.filter(col("load_month") == load_month)
    row_state = struct(*ADDITIVE_COLUMNS, "last_loaded_at")
    already_merged = _month_number("last_loaded_at") == load_month
    baseline = when(already_merged, col("before")).otherwise(struct(*ADDITIVE_COLUMNS))
    existing = table.read(collect_distinct_dates(batch, "billdate")).select(
        *STORE_DAY_KEYS, row_state.alias("was"), baseline.alias("before")
    )
    merged = batch.join(existing, STORE_DAY_KEYS, "left").withColumns(
        {name: add(col(f"before.{name}"), col(name)) for name in ADDITIVE_COLUMNS}
    )
    changed = merged.filter(~row_state.eqNullSafe(col("was")))
    return table.upsert(max(last_batch + 1, load_month * MERGES_PER_MONTH), changed)


def store_day_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally update the store-day totals, one load month at a time.

    Only loads from the last merged month onward are read, so an interrupted job resumes where it
    stopped, and late-arriving rows are added to their store-day without rereading earlier sales.
    Safe to rerun while the warehouse is still being loaded.
    """
    output = resolve_output_dir(spark, output)
    table = store_day_table(spark, output)
    sales = Inputs(spark, source).sales()
    if (open_month := table.last_batch() // MERGES_PER_MONTH) > 0:
        sales = sales.filter(
            col("loaded_at")
            >= timestamp_ntz_literal(datetime(*divmod(open_month, 100), 1))
        )
    totals = replace_table(
        aggregate_batch(sales), output, "store_day_batches", "load_month"
    )
    months = sorted(
        month for (month,) in totals.select("load_month").distinct().collect()
    )
    # Replay the last batch to simulate a loader retry.
    for month in [*months, *months[-1:]]:
        merge_batch(table, totals, month)
    return table.read().drop("before")


def target_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the sales target table, keyed by date and store."""
    schema = "target_date date, store bigint, target bigint, replaced_target bigint, action string"
    return KeyedTable(spark, f"{output}/targets", schema, TARGET_DAY_KEYS)


def overwrite_company_targets(table: KeyedTable, company_targets: DataFrame) -> None:
    """Overwrite the table with the deduplicated company feed."""
    targets = _deduplicate_targets(company_targets).withColumns(
        {"replaced_target": lit(None).cast("bigint"), "action": lit("kept")}
    )
    table.replace(table.last_batch() + 1, targets)


def merge_franchise_targets(table: KeyedTable, franchise_targets: DataFrame) -> None:
    """Upsert the franchise feed, recording overwritten company targets in `replaced_target`."""
    company_target = when(col("action") == "kept", col("target")).otherwise(
        col("replaced_target")
    )
    existing = table.read().select(
        *TARGET_DAY_KEYS, company_target.alias("replaced_target")
    )
    action = when(col("replaced_target").isNull(), "inserted").otherwise("updated")
    updates = (
        _deduplicate_targets(franchise_targets)
        .join(existing, TARGET_DAY_KEYS, "left")
        .withColumn("action", action)
    )
    table.upsert(table.last_batch() + 1, updates)


def target_table_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge both feeds into one sales target per store-day; the franchise feed takes precedence.

    Duplicate store-days within a feed resolve to the maximum target.
    """
    inputs = Inputs(spark, source)
    table = target_table(spark, resolve_output_dir(spark, output))
    overwrite_company_targets(table, inputs.company_targets())
    merge_franchise_targets(table, inputs.franchise_targets())
    return table.read()


def _month_number(timestamp_col: str) -> Column:
    return year(timestamp_col) * 100 + F.month(timestamp_col)


def _deduplicate_targets(feed: DataFrame) -> DataFrame:
    return get_max_targets(feed).withColumnRenamed("billdate", "target_date")
