"""Daily fact tables underlying the scorecards, covering the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add

from tillcards.functions.dates import period_bounds, year_month
from tillcards.functions.display import long_date_text
from tillcards.operators import targets
from tillcards.operators.period_totals import with_running_period_totals
from tillcards.operators.products import dated_products
from tillcards.operators.sales import (
    EMPLOYEE_MEASURES,
    STORE_DAY_KEYS,
    aggregate_employee_days,
    in_employee_report,
    filter_valid_store_days,
)
from tillcards.plans.inputs import Inputs
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sources.warehouse import Source


def store_day_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate all till sessions by day and store. Days without sales are not gap-filled."""
    return Inputs(spark, source).store_days()


def employee_day_sales(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate all till sessions by day, store and employee code.

    The `reported` column flags rows included in the employee report.
    """
    employee_days = aggregate_employee_days(
        Inputs(spark, source).sales(EMPLOYEE_MEASURES)
    )
    is_reported = in_employee_report(settings.store_cutoff).alias("reported")
    return employee_days.select(
        *STORE_DAY_KEYS, "empcode", is_reported, *EMPLOYEE_MEASURES
    )


def product_day_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate offer and OTC units by day, store and exact product name, ignoring product code."""
    product_sales = filter_valid_store_days(
        dated_products(Inputs(spark, source).raw("offer_otc_sale"))
    )
    return product_sales.groupBy(*STORE_DAY_KEYS, "productname").agg(
        F.sum("quantity").alias("quantity"), count("*").alias("row_count")
    )


def tracked_product_days(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot units into one column per tracked product, for store-days with any such product."""
    return Inputs(spark, source).product_days(settings.tracked_products)


def unified_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Combine company sales targets, company category targets and franchise targets.

    Duplicates are retained so that the result matches what the store scorecard counts.
    """
    return targets.unified_targets(Inputs(spark, source).target_feeds())


def store_day_facts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each target row to the sales and tracked-product units of its store-day.

    Store-days missing either sales or a target are excluded; see `target_coverage_gaps`.
    """
    inputs = Inputs(spark, source)
    actuals = inputs.store_days_with_products(settings)
    target_rows = targets.unified_targets(inputs.target_feeds())
    return targets.join_actuals(
        target_rows.fillna(0, targets.CATEGORY_TARGETS), actuals
    )


def employee_roster(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the report's roster: the first employee master record for each integer code."""
    return Inputs(spark, source).roster(settings)


def report_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return period bounds, formatted dates and per-period sales row counts for each sales date."""
    daily_counts = (
        Inputs(spark, source)
        .raw("sales_details")
        .filter("billdate IS NOT NULL")
        .groupBy("billdate")
        .agg(count("*").alias("rows"))
    )
    return with_running_period_totals(daily_counts, [], ["rows"]).select(
        col("billdate").alias("report_date"),
        date_add("billdate", 1).alias("run_date"),
        *[bound.alias(name) for name, bound in period_bounds("billdate").items()],
        year_month("billdate").alias("year_month"),
        long_date_text("billdate").alias("date_text"),
        col("rows").alias("rows_day"),
        "rows_mtd",
        "rows_lmtd",
    )
