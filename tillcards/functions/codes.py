"""Parsing and normalization of store, product and employee codes, usernames and phone numbers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    substring_index,
    typeof,
    when,
)

from tillcards.functions import ColumnOrName, as_column
from tillcards.functions.numbers import is_finite, truncate_to_bigint

INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
PHONE_DIGITS = 10


def integer_code(text: ColumnOrName) -> Column:
    """Parse a code as a bigint: '007' and ' 7 ' return 7, while 'E7', '7.0' and '' return null."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def normalize_code(text: ColumnOrName) -> Column:
    """Strip padding from integer codes, leaving other codes unchanged."""
    return coalesce(integer_code(text).cast("string"), text)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def employee_code(username: ColumnOrName) -> Column:
    """Return the username up to its first underscore, if any, or null if that prefix is empty."""
    return null_if_empty(substring_index(username, "_", 1))


def lookup_alias(code: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Return the canonical code for an alias, or null if there is no exact match."""
    code = as_column(code)
    matches = [when(code == alias, canonical) for alias, canonical in aliases.items()]
    return coalesce(*matches, lit(None).cast("string"))


def resolve_alias(code: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Replace an alias with its canonical code, leaving other codes unchanged."""
    return coalesce(lookup_alias(code, aliases), code)


def phone_text(phone: ColumnOrName) -> Column:
    """Convert a phone number to a string, returning null for null or non-finite values.

    Numeric values are formatted as plain digits. Strings are only truncated at the first dot, since
    exports may append '.0', so leading zeros, plus signs and dashes are preserved.
    """
    phone = as_column(phone)
    number = phone.try_cast("double")
    overflow_fallback = when(is_finite(number), format_string("%.0f", number))
    digits = coalesce(truncate_to_bigint(number).cast("string"), overflow_fallback)
    before_dot = substring_index(phone.cast("string"), ".", 1)
    return when(typeof(phone) == "string", before_dot).otherwise(digits)


def is_valid_phone(phone: ColumnOrName) -> Column:
    """Check whether a phone number string consists of exactly ten digits."""
    return as_column(phone).rlike(rf"\A[0-9]{{{PHONE_DIGITS}}}\z")
