"""Quarantine sales rows that fail data quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, greatest, when

from tillcards.functions.codes import employee_code
from tillcards.functions.numbers import finite
from tillcards.session import resolve_output_dir
from tillcards.sinks.tables import replace_table
from tillcards.sources.warehouse import Source, Warehouse

AMOUNT_COMPONENTS = ("gensale", "offersale", "otcsale", "newcustsale")


def failed_checks() -> Column:
    """Return the comma-separated names of a sales row's failed checks; empty for a clean row."""
    amount, quantity, bills = map(finite, ("amount", "quantity", "billnumber"))
    max_component = greatest(*[F.abs(finite(name)) for name in AMOUNT_COMPONENTS])
    checks = {
        "no_date": col("billdate").isNull(),
        "future_date": col("billdate") > col("loaded_at").cast("date"),
        "no_store": col("alternatestorecode").isNull(),
        "no_employee": employee_code("username").isNull(),
        "missing_measure": amount.isNull() | quantity.isNull() | bills.isNull(),
        "part_over_total": max_component > F.abs(amount),
    }
    return concat_ws(",", *[when(failed, name) for name, failed in checks.items()])


def sales_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split sales into clean and quarantined rows, and return the quarantined ones.

    All rows and columns are written in a single pass to `<output>/checked_sales`, partitioned into
    `outcome=clean` and `outcome=quarantined`. `reasons` lists every check that a row failed.
    """
    sales = Warehouse(spark, source).table("sales_details")
    outcome = when(col("reasons") == "", "clean").otherwise("quarantined")
    checked = sales.withColumn("reasons", failed_checks()).withColumn(
        "outcome", outcome
    )
    stored = replace_table(
        checked, resolve_output_dir(spark, output), "checked_sales", "outcome"
    )
    return stored.filter("outcome = 'quarantined'").select(
        "billdate",
        col("alternatestorecode").alias("store"),
        "username",
        finite("amount").alias("amount"),
        "loaded_at",
        "reasons",
    )
