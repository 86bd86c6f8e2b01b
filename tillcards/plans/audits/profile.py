"""Data quality profiling for the seven input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, trim

from tillcards.functions.codes import integer_code, null_if_empty
from tillcards.functions.dates import parse_date
from tillcards.functions.numbers import finite
from tillcards.sources.schemas import DATE_COLUMNS, SCHEMAS
from tillcards.sources.warehouse import Source, Warehouse

CODE_COLUMNS = ("productcode", "storecode", "empcode")


def input_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and invalid values in every input column.

    Each table is scanned once, and only its partial counts are shuffled.
    """
    warehouse = Warehouse(spark, source)
    return reduce(
        DataFrame.union,
        (_profile_table(name, warehouse.table(name)) for name in SCHEMAS),
    )


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    count_exprs = [
        struct(lit(column), count(column), count(_parse_value(table, column, df)))
        for column in SCHEMAS[table]
    ]
    totals = df.agg(count("*").alias("row_count"), array(*count_exprs).alias("columns"))
    column_stats = totals.select(
        "row_count", inline("columns").alias("name", "present", "usable")
    )
    return column_stats.selectExpr(
        f"'{table}' AS table_name",
        "name AS column_name",
        "row_count",
        "row_count - present AS null_count",
        "present - usable AS unusable_count",
    )


def _parse_value(table: str, column: str, df: DataFrame) -> Column:
    """Parse a column using the report's rules, returning null for invalid values."""
    dtype = dict(df.dtypes).get(column)
    if dtype == "double":
        return finite(column)
    if dtype != "string":
        return col(column)
    if column == DATE_COLUMNS.get(table):
        return parse_date(column)
    return (
        integer_code(column) if column in CODE_COLUMNS else null_if_empty(trim(column))
    )
