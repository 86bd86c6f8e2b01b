"""Purge former employees' personal data from the warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from tillcards.functions.codes import normalize_code, employee_code, resolve_alias
from tillcards.operators.joins import join_summary
from tillcards.operators.parsing import with_integer_codes
from tillcards.session import resolve_output_dir, materialize_temp_table
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sinks.tables import write_table
from tillcards.sources.warehouse import Source, Warehouse

PURGED_DIR = "purged"


def leaver_data_purge(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Copy the sales and employee master tables to `<output>/purged` without leavers' names.

    Leavers' master records are dropped and their logins are truncated to the employee code, so no
    reported metric changes. The source is not modified. Returns the affected row counts per leaver.

    Args:
        cutoff: Employees whose last sale is before this date are treated as leavers. Defaults to
            the first date read by the report configured in `settings`.
    """
    warehouse = Warehouse(spark, source)
    purged_dir = f"{resolve_output_dir(spark, output)}/{PURGED_DIR}"
    warehouse.require_other_folder(purged_dir)
    sales = warehouse.table("sales_details")
    employees = warehouse.table("employeedata")
    login_code = employee_code("username")
    logins = sales.groupBy("username").agg(
        F.max("billdate").alias("day"), expr("count(*) AS n")
    )
    leavers = materialize_temp_table(
        with_integer_codes(logins.withColumn("empcode", login_code), "empcode")
        .groupBy("empcode")
        .agg(
            F.max("day").alias("last_date"),
            F.sum("n").alias("sales_rows"),
            expr("sum(if(contains(username, '_'), n, 0)) AS logins_cut"),
        )
        .filter(col("last_date") < (cutoff or settings.periods.lmtd.start))
    )

    redacted_login = when(isnotnull("leaver"), login_code).otherwise(col("username"))
    purged_sales = _with_leaver_code(sales, login_code, leavers).withColumn(
        "username", redacted_login
    )
    write_table(purged_sales.drop("leaver"), purged_dir, "sales_details.parquet")
    employees = _with_leaver_code(
        employees, resolve_alias("empcode", settings.code_aliases), leavers
    )
    write_table(
        employees.filter("leaver IS NULL").drop("leaver"),
        purged_dir,
        "employeedata.parquet",
    )

    removed_counts = employees.groupBy(col("leaver").alias("empcode")).count()
    return leavers.join(removed_counts, "empcode", "left").selectExpr(
        "empcode",
        "last_date",
        "coalesce(count, 0) AS entries_removed",
        "sales_rows",
        "logins_cut",
    )


def _with_leaver_code(df: DataFrame, code: Column, leavers: DataFrame) -> DataFrame:
    """Add a `leaver` column: the integer employee code if it matches a leaver, otherwise null."""
    leaver_codes = leavers.selectExpr("string(empcode) AS code", "empcode AS leaver")
    keyed = df.withColumn("code", normalize_code(code))
    return join_summary(keyed, leaver_codes, ["code"], "left").drop("code")
