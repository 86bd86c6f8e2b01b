"""Truncation, division and rounding expressions that tolerate null and non-finite values."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, lit, rint, when

from tillcards.functions import ColumnOrName, as_column

BIGINT_LIMIT = 2.0**63


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace non-finite values with null."""
    value = as_column(value)
    return when(is_finite(value), value)


def finite_or_zero(value: ColumnOrName) -> Column:
    """Replace null and non-finite values with 0, without truncating other values."""
    return finite(value).otherwise(0.0)


def truncate_to_bigint(value: ColumnOrName) -> Column:
    """Truncate toward zero to a bigint, returning null if the value is out of range."""
    value = as_column(value)
    return when(F.abs(value) < BIGINT_LIMIT, value.cast("bigint"))


def truncated_or_zero(value: ColumnOrName) -> Column:
    """Truncate toward zero, mapping null and non-finite values to 0. Used for all sales measures.

    A finite value outside the bigint range raises an error, as an overflowing sum does.
    """
    value = as_column(value)
    return when(is_finite(value), value.cast("bigint")).otherwise(0)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Perform true division, returning 0 for 0/0 and null for any other division by zero."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    return when(denominator != 0, numerator / denominator).when(
        numerator == denominator, 0.0
    )


def safe_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `total`, handling zeros like `safe_ratio`."""
    return safe_ratio(as_column(part) * 100.0, total)


def percent_of_positive(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null unless `total` is positive."""
    total = as_column(total)
    return when(total > 0, as_column(part) * 100.0 / total)


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round the scaled floating-point value half to even, so 203/200 rounds to 1.01.

    `bround` uses the decimal representation and would return 1.02. Adding 0.0 normalizes
    negative zero.
    """
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale + 0.0


def bigint_array_literal(values: Iterable[int]) -> Column:
    """Create a bigint array literal. Passing it as JSON avoids one JVM call per element."""
    return from_json(lit(str(list(values))), "array<bigint>")


def sums(column_names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in column_names]


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows in a group that match `condition`, returning 0 if none match."""
    return F.sum(when(condition, as_column(value)).otherwise(0))
