"""Clean POS sessions and aggregate them to daily totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillcards.functions.codes import employee_code
from tillcards.functions.numbers import sums, truncated_or_zero
from tillcards.operators.parsing import with_integer_codes

STORE_DAY_KEYS = ["billdate", "store"]

EMPLOYEE_MEASURES = (
    "amount",
    "billnumber",
    "quantity",
    "offerqty",
    "offersale",
    "gensale",
    "otcqty",
    "otcsale",
)
STORE_MEASURES = (*EMPLOYEE_MEASURES, "newcustsale", "newcustbill")


def filter_valid_store_days(df: DataFrame) -> DataFrame:
    """Rename either sales feed's store code to `store` and drop rows with a null date or store."""
    renamed = df.withColumnRenamed("alternatestorecode", "store")
    return renamed.filter("billdate IS NOT NULL AND store IS NOT NULL")


def clean_sales(
    sales_details: DataFrame, measures: Sequence[str] = STORE_MEASURES
) -> DataFrame:
    """Keep POS sessions that have a date and a `store`, and truncate their measures to integers.

    Measures are truncated per row, before aggregation, so 100.9 and 51.9 sum to 151.
    Rows are not deduplicated.
    """
    truncated_measures = {name: truncated_or_zero(name) for name in measures}
    return filter_valid_store_days(sales_details).withColumns(truncated_measures)


def with_employee_code(sales: DataFrame) -> DataFrame:
    """Add `empcode`, parsed from the username, or null if the username has no employee code."""
    return sales.withColumn("empcode", employee_code("username"))


def store_days(sales: DataFrame, measures: Sequence[str] = STORE_MEASURES) -> DataFrame:
    """Sum cleaned sales by date and store."""
    return sales.groupBy(*STORE_DAY_KEYS).agg(*sums(measures))


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the non-key columns of a store-day table."""
    return [name for name in df.columns if name not in STORE_DAY_KEYS]


def aggregate_employee_days(
    sales: DataFrame, measures: Sequence[str] = EMPLOYEE_MEASURES
) -> DataFrame:
    """Sum cleaned sales by date, store and employee code."""
    return (
        sales.filter("empcode IS NOT NULL")
        .groupBy(*STORE_DAY_KEYS, "empcode")
        .agg(*sums(measures))
    )


def in_employee_report(store_cutoff: int) -> Column:
    """Return a predicate matching the cleaned sales included in the employee report."""
    return (col("store") < store_cutoff) & col("empcode").isNotNull()


def filter_employee_sales(sales: DataFrame) -> DataFrame:
    """Cast `empcode` to an integer, dropping sales from shared logins such as 'admin'."""
    return with_integer_codes(sales, "empcode")
