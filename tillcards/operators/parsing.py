"""Validate and cast date and code strings, dropping invalid rows.

Spark inlines a computed column's expression into every filter and join on it. Validating first
and then applying a plain cast ensures the expensive regex runs only once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from tillcards.functions.codes import integer_code
from tillcards.functions.dates import parse_date


def with_valid_dates(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is a valid date string and cast it to date."""
    valid_df = df.filter(isnotnull(parse_date(column)))
    return valid_df.withColumn(column, expr(f"try_cast({column} AS date)"))


def with_integer_codes(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is a valid integer string and cast it to bigint."""
    valid_df = df.filter(isnotnull(integer_code(column)))
    return valid_df.withColumn(column, expr(f"try_cast({column} AS bigint)"))
