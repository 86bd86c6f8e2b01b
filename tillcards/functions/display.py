"""Formatting of numbers, dates and names for cards. All functions propagate nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    format_number,
    lit,
    regexp_replace,
    replace,
)

from tillcards.functions import ColumnOrName, as_column
from tillcards.functions.numbers import truncate_to_bigint

# The ampersand must come first to avoid double-escaping the other entities.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def integer_text(value: ColumnOrName) -> Column:
    """Format an integer without separators."""
    return as_column(value).cast("string")


def truncated_text(value: ColumnOrName) -> Column:
    """Truncate a number and format it without separators, e.g. 169.86 becomes '169'."""
    return integer_text(truncate_to_bigint(value))


def money_text(value: ColumnOrName) -> Column:
    """Format an integer with thousands separators and no currency symbol, e.g. '-1,234,567'."""
    return format_number(value, 0)


def decimal_text(value: ColumnOrName) -> Column:
    """Format a number in fixed-point notation with two decimals, or one if the second is 0."""
    return regexp_replace(as_column(value).cast("decimal(38, 2)"), "0$", "")


def percent_text(value: ColumnOrName) -> Column:
    """Format a percentage, e.g. '75.5 %'."""
    return concat(decimal_text(value), lit(" %"))


def long_date_text(day: ColumnOrName) -> Column:
    """A date like '05-March-2024'."""
    return date_format(day, "dd-MMMM-yyyy")


def iso_date_text(day: ColumnOrName) -> Column:
    """Format a date as ISO 8601, e.g. '2024-03-05'."""
    return date_format(day, "yyyy-MM-dd")


def escape_html(text: ColumnOrName) -> Column:
    """Escape text for use in an HTML element or attribute."""
    for character, entity in HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text
