"""Date and `timestamp_ntz` expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    call_function,
    date_format,
    dayofmonth,
    floor,
    lit,
    trunc,
    when,
)

from tillcards.functions import ColumnOrName, as_column

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a year-month-day string with optional zero padding, returning null if invalid.

    The regex check is needed because a cast alone would also accept '2024' and '2024-03-05 x'.
    """
    text = as_column(text)
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def date_string_variants(day: date) -> list[str]:
    """Return every string that `parse_date` parses to the given date."""
    months, days = ({f"{part}", f"{part:02}"} for part in (day.month, day.day))
    return sorted(
        f"{day.year:04}-{month}-{day_str}" for month in months for day_str in days
    )


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def year_month(day: ColumnOrName) -> Column:
    """Format a date as year and month, e.g. '2024-03'."""
    return date_format(day, "yyyy-MM")


def count_distinct_days_in_month(day: ColumnOrName) -> Column:
    """Count the distinct dates in a group. All dates must fall within the same month.

    A bitmask with one bit per day avoids the second shuffle of a distinct count.
    """
    day_bit = call_function("shiftleft", lit(1), dayofmonth(day) - 1)
    return bit_count(bit_or(day_bit)).cast("bigint")


def period_bounds(report_date: ColumnOrName) -> dict[str, Column]:
    """Return the reporting period boundaries for a report date column, keyed by name."""
    same_day_last_month = add_months(report_date, -1)
    return {
        "mtd_start": month_start(report_date),
        "lmtd_start": month_start(same_day_last_month),
        "lmtd_end": same_day_last_month,
        "next_month_start": add_months(month_start(report_date), 1),
    }


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal. A plain `lit` would apply the system time zone offset."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds elapsed between two `timestamp_ntz` values."""
    return (as_column(end) - as_column(start)).cast("bigint")


def time_bucket(timestamp: ColumnOrName, bucket_seconds: float) -> Column:
    """Return the index of the fixed-width time bucket containing a `timestamp_ntz` value."""
    return floor(
        seconds_between(timestamp_ntz_literal(datetime.min), timestamp) / bucket_seconds
    )
