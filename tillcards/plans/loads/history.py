"""SCD Type 2 history tables for the employee and store masters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcards.functions.codes import integer_code, phone_text
from tillcards.operators.versions import build_scd2_history
from tillcards.session import resolve_output_dir
from tillcards.sinks.tables import replace_table
from tillcards.sources.warehouse import Source, Warehouse


def employee_master_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build SCD Type 2 history per employee code and write it to `<output>/employee_history`.

    Consecutive entries with the same name and phone form one version. The report uses a code's
    first version and the recipient directory uses its latest, so codes with multiple versions
    show where the two differ.
    """
    master = Warehouse(spark, source).table("employeedata")
    phone = phone_text("wtspnumber").alias("phone")
    entries = master.select("empcode", "src_order", "empname", phone)
    history = build_scd2_history(
        entries.filter("empcode != ''"), "empcode", ["empname", "phone"]
    )
    return replace_table(history, resolve_output_dir(spark, output), "employee_history")


def store_master_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build SCD Type 2 history per store and write it to `<output>/store_history`.

    Consecutive entries with the same name, manager and phone form one version. A store gets one
    scorecard row per entry and one card per distinct name, so this helps trace those duplicates.
    """
    master = Warehouse(spark, source).table("store_master")
    store = integer_code("storecode").alias("store")
    phone = phone_text("phonenumber").alias("phone")
    entries = master.select(store, "src_order", "branch", "asms", phone)
    history = build_scd2_history(
        entries.filter("store IS NOT NULL"), "store", ["branch", "asms", "phone"]
    )
    return replace_table(history, resolve_output_dir(spark, output), "store_history")
