"""Compute day, month-to-date and last-month-to-date total columns in a single pass."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, lit

from tillcards.functions.dates import month_start
from tillcards.periods import PERIOD_SUFFIXES, ReportPeriods

TO_DATE_PERIODS = ("mtd", "lmtd")
PERIOD_FLAG_COLUMNS = tuple(f"in_{period}" for period in PERIOD_SUFFIXES)

# Column names to sum, or a mapping from output name to the SQL expression to sum.
Measures = Sequence[str] | Mapping[str, str]


def period_columns(
    names: Sequence[str], periods: Iterable[str] = tuple(PERIOD_SUFFIXES)
) -> list[str]:
    """Return the period-suffixed column names for the given measures, ordered by period."""
    return [name + PERIOD_SUFFIXES[period] for period in periods for name in names]


def with_period_flags(df: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Keep rows with `billdate` in a report period, adding `in_day`, `in_mtd` and `in_lmtd`."""
    flags = {
        f"in_{name}": date_range.holds("billdate")
        for name, date_range in periods.by_name.items()
    }
    return df.withColumns(flags).filter("in_mtd OR in_lmtd")


def period_sums(
    measures: Measures, periods: Iterable[str] = tuple(PERIOD_SUFFIXES)
) -> list[Column]:
    """Build conditional sums from the period flags. A period with no rows sums to 0."""
    return [
        F.expr(f"sum(if(in_{period}, {expr}, 0)) AS {name}{PERIOD_SUFFIXES[period]}")
        for period in periods
        for name, expr in _measure_items(measures)
    ]


def with_running_period_totals(
    daily_df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Add each key's `_mtd` and `_lmtd` totals as of each row's `billdate`.

    Each row is exploded into its own month and the next, keeping the same day of month. A single
    window per key and month then yields both totals without a range join. `daily_df` must already
    be aggregated by day, since two months of data per key are processed in one task.
    """
    exploded_df = daily_df.withColumn("later", explode(lit([0, 1]))).withColumn(
        "report_month", add_months(month_start("billdate"), col("later"))
    )
    window_sql = f"PARTITION BY {', '.join([*keys, 'report_month'])} ORDER BY dayofmonth(billdate)"
    totals = {
        name
        + PERIOD_SUFFIXES[period]: F.expr(
            f"sum(if(later = {month_offset}, {expr}, 0)) OVER ({window_sql})"
        )
        for month_offset, period in enumerate(TO_DATE_PERIODS)
        for name, expr in _measure_items(measures)
    }
    return (
        exploded_df.withColumns(totals)
        .filter("later = 0")
        .drop("later", "report_month")
    )


def _measure_items(measures: Measures) -> Iterable[tuple[str, str]]:
    return (
        measures.items() if isinstance(measures, Mapping) else zip(measures, measures)
    )
