"""Clean and aggregate the product feed: offer and OTC quantities by day and store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillcards.functions import ColumnOrName
from tillcards.functions.numbers import finite_or_zero
from tillcards.operators.parsing import with_integer_codes, with_valid_dates
from tillcards.operators.sales import STORE_DAY_KEYS, filter_valid_store_days


def quantity_column(code: int) -> str:
    """Return the quantity column name for a tracked product."""
    return f"qty_{code}"


def dated_products(product_sales_df: DataFrame) -> DataFrame:
    """Keep product rows with a valid date and replace invalid quantities with 0."""
    valid_df = with_valid_dates(product_sales_df, "billdate")
    return valid_df.withColumn("quantity", finite_or_zero("quantity"))


def clean_product_rows(product_sales_df: DataFrame) -> DataFrame:
    """Keep product rows with a valid date and an integer product code."""
    return dated_products(with_integer_codes(product_sales_df, "productcode"))


def clean_products(
    product_sales_df: DataFrame, codes: Sequence[int] | None = None
) -> DataFrame:
    """Keep rows with a valid date, store and product code, optionally restricted to `codes`."""
    if codes is None:
        return filter_valid_store_days(clean_product_rows(product_sales_df))
    # A substring match finds a code regardless of padding. This cheap predicate is pushed down to
    # the source, so non-matching rows are never parsed.
    candidates_df = product_sales_df.filter(
        " OR ".join(f"productcode LIKE '%{code}%'" for code in codes)
    )
    return filter_valid_store_days(clean_product_rows(candidates_df)).filter(
        col("productcode").isin(*codes)
    )


def pivot_quantities(
    products_df: DataFrame,
    codes: Sequence[int],
    by: Sequence[ColumnOrName] = tuple(STORE_DAY_KEYS),
) -> DataFrame:
    """Sum quantities into one column per product code, with 0 for products with no sales.

    Columns are named by code, so renaming a product does not affect results. Conditional sums need
    one shuffle, whereas `pivot` needs two.
    """
    totals = [
        expr(f"sum(if(productcode = {code}, quantity, 0)) AS {quantity_column(code)}")
        for code in codes
    ]
    return products_df.groupBy(*by).agg(*totals)


def with_quantities(store_days_df: DataFrame, product_days_df: DataFrame) -> DataFrame:
    """Left join `pivot_quantities` output to store-days, filling missing quantities with 0."""
    quantity_cols = [
        name for name in product_days_df.columns if name not in STORE_DAY_KEYS
    ]
    return store_days_df.join(product_days_df, STORE_DAY_KEYS, "left").fillna(
        0.0, quantity_cols
    )
