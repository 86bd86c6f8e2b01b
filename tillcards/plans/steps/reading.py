"""Steps that read the report's inputs from the warehouse, then parse and cast them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, dayofmonth

from tillcards.functions import codes, dates
from tillcards.operators import targets
from tillcards.operators.products import quantity_column
from tillcards.operators.sales import STORE_DAY_KEYS, STORE_MEASURES
from tillcards.periods import Span
from tillcards.plans.inputs import Inputs
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sources import warehouse
from tillcards.sources.warehouse import Source, Warehouse


def scan_table(
    spark: SparkSession, source: Source, table: str = "store_master"
) -> DataFrame:
    """Read a full warehouse table with its declared schema."""
    return Warehouse(spark, source).table(table)


def scan_since(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read raw sales rows dated on or after the start of last month."""
    return Warehouse(spark, source).dated(
        "sales_details", Span(settings.periods.last_month.start)
    )


def scan_range(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read raw franchise targets for last month and this month."""
    periods = settings.periods
    return Warehouse(spark, source).dated(
        "fofo_targets", periods.last_month, periods.this_month
    )


def scan_month_prefix(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read raw product rows whose date string starts with the report month."""
    return Warehouse(spark, source).month_prefixed(
        "offer_otc_sale", settings.report_date
    )


def union_months(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read raw product rows for last month and this month in a single scan."""
    months = settings.periods.last_month.start, settings.report_date
    return Warehouse(spark, source).month_prefixed("offer_otc_sale", *months)


def select_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Select the store master columns used by the scorecards."""
    return Inputs(spark, source).stores()


def rename_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return all franchise rows with columns renamed to match the company feeds."""
    return targets.conform_franchise_rows(Inputs(spark, source).raw("fofo_targets"))


def normalize_names(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily tracked-product units, using normalized card labels as column names."""
    product_codes = settings.tracked_products
    column_labels = {
        quantity_column(code): settings.product_label(code) for code in product_codes
    }
    product_days = Inputs(spark, source).product_days(product_codes)
    return warehouse.normalize_names(product_days.withColumnsRenamed(column_labels))


def parse_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct date string in the company targets with its parsed date and row count."""
    date_counts = (
        Inputs(spark, source).raw("target_till_dec").groupBy("target_date").count()
    )
    return date_counts.withColumn("parsed", dates.parse_date("target_date"))


def cast_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct product code string with its integer value and row count."""
    code_counts = (
        Inputs(spark, source).raw("offer_otc_sale").groupBy("productcode").count()
    )
    return code_counts.withColumn("code", codes.integer_code("productcode"))


def employee_code(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct login with its extracted employee code and row count."""
    login_counts = (
        Inputs(spark, source).raw("sales_details").groupBy("username").count()
    )
    return login_counts.withColumn("empcode", codes.employee_code("username"))


def truncate_to_long(spark: SparkSession, source: Source) -> DataFrame:
    """Return till sessions with measures truncated to the integers used in aggregation."""
    return Inputs(spark, source).sales().select(*STORE_DAY_KEYS, *STORE_MEASURES)


def period_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the report date and period bounds for a run on each distinct load date."""
    run_date = col("loaded_at").cast("date").alias("run_date")
    run_dates = Inputs(spark, source).raw("sales_details").select(run_date).distinct()
    report_dates = run_dates.withColumn("report_date", date_sub("run_date", 1))
    return report_dates.withColumns(dates.period_bounds("report_date"))


def date_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each sales date's month and day, used to align month-over-month comparisons."""
    sales_dates = Inputs(spark, source).sales([]).select("billdate").distinct()
    return sales_dates.withColumns(
        {"month": F.month("billdate"), "day": dayofmonth("billdate")}
    )


def month_prefix(spark: SparkSession, source: Source) -> DataFrame:
    """Count till sessions for each month with sales, formatted as 'yyyy-MM'."""
    month = dates.year_month("billdate").alias("year_month")
    return Inputs(spark, source).sales([]).groupBy(month).count()
