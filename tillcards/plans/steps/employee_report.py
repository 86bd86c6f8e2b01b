"""Steps that transform cleaned rows into the employee scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcards.functions.codes import resolve_alias
from tillcards.functions.numbers import sums
from tillcards.operators.masters import with_employee_details, with_store_details
from tillcards.operators.picking import first_per_key
from tillcards.operators.sales import (
    EMPLOYEE_MEASURES,
    aggregate_employee_days,
    in_employee_report,
)
from tillcards.periods import Span
from tillcards.plans.inputs import Inputs
from tillcards.plans.report.scorecards import compute_employee_totals
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sources.warehouse import Source, Warehouse


def filter_store_range(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Span = Span(),
) -> DataFrame:
    """Filter till sessions to the employee report's scope: named logins at stores below the cutoff."""
    sales = Inputs(spark, source, dates).sales(EMPLOYEE_MEASURES)
    return sales.filter(in_employee_report(settings.store_cutoff))


def agg_employee_day(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate report-date sales by employee and store."""
    return aggregate_employee_days(
        filter_store_range(spark, source, settings, settings.periods.day)
    )


def agg_employee_mtd(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate month-to-date sales by employee, across stores."""
    sales = filter_store_range(spark, source, settings, settings.periods.mtd)
    return sales.groupBy("empcode").agg(*sums(EMPLOYEE_MEASURES))


def agg_employee_lmtd(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate last-month-to-date sales by employee, across stores."""
    sales = filter_store_range(spark, source, settings, settings.periods.lmtd)
    return sales.groupBy("empcode").agg(*sums(EMPLOYEE_MEASURES))


def join_employee_periods(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return employee totals for the three periods in wide format, before any master table joins."""
    return compute_employee_totals(Inputs.for_report(spark, source, settings), settings)


def remap_values(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace aliases in the employee master with the canonical codes used by the tills."""
    employees = Warehouse(spark, source).table("employeedata")
    return employees.withColumn(
        "empcode", resolve_alias("empcode", settings.code_aliases)
    )


def dedup_first(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the employee master by raw employee code, keeping the first record."""
    return first_per_key(
        Warehouse(spark, source).table("employeedata"), ["empcode"], ["src_order"]
    )


def join_employee_master(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join names and phone numbers to employee period totals, keeping unmatched employees."""
    roster = Inputs(spark, source).roster(settings)
    return with_employee_details(join_employee_periods(spark, source, settings), roster)


def join_employee_store(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join store names to employee period totals, dropping unmatched stores."""
    totals = join_employee_periods(spark, source, settings)
    return with_store_details(
        totals, Inputs(spark, source).stores(), keep_unknown=False
    )
