"""Stage the subset of the warehouse needed for a single run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, substring

from tillcards.functions.dates import parse_date, year_month
from tillcards.periods import ReportPeriods, Span
from tillcards.session import resolve_output_dir
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sinks.tables import replace_table
from tillcards.sources.schemas import DATE_COLUMNS
from tillcards.sources.warehouse import Source, Warehouse

EXTRACT_DIR = "extract"


def warehouse_extract(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Copy rows since the start of last month to `<output>/extract` and return monthly row counts.

    Values are copied unchanged, so the directory can be the source of any job. Reports that read
    it share the same snapshot and put no further load on the warehouse.
    """
    warehouse = Warehouse(spark, source)
    extract_path = f"{resolve_output_dir(spark, output)}/{EXTRACT_DIR}"
    warehouse.require_other_folder(extract_path)
    row_counts = []
    for table, df in _read_extract_tables(warehouse, settings.periods).items():
        staged = replace_table(df, extract_path, f"{table}.parquet")
        group_keys = lit(table).alias("table_name"), _month_label(table).alias(
            "year_month"
        )
        row_counts.append(
            staged.groupBy(*group_keys).agg(count("*").alias("row_count"))
        )
    return reduce(DataFrame.union, row_counts)


def _read_extract_tables(
    warehouse: Warehouse, periods: ReportPeriods
) -> dict[str, DataFrame]:
    last_month = periods.last_month
    this_month = periods.this_month
    since_last_month = Span(last_month.start)
    return {
        "sales_details": warehouse.dated("sales_details", since_last_month),
        "offer_otc_sale": warehouse.month_prefixed(
            "offer_otc_sale", last_month.start, this_month.start
        ),
        "target_till_dec": warehouse.dated("target_till_dec", since_last_month),
        "offer_otc_target": warehouse.dated("offer_otc_target", since_last_month),
        "fofo_targets": warehouse.dated("fofo_targets", last_month, this_month),
        "store_master": warehouse.table("store_master"),
        "employeedata": warehouse.table("employeedata"),
    }


def _month_label(table: str) -> Column:
    if table == "sales_details":
        return year_month("billdate")
    if table == "offer_otc_sale":
        return substring("billdate", 1, len("yyyy-MM"))
    return (
        year_month(parse_date("target_date")) if table in DATE_COLUMNS else lit("all")
    )
