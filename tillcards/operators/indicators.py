"""Scorecard indicators, computed as ratios or differences of period sums, not daily averages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rint

from tillcards.functions.numbers import round_half_even, safe_percent, safe_ratio
from tillcards.periods import PERIOD_SUFFIXES


def _integer_ratio(numerator: str, denominator: str) -> Column:
    return rint(safe_ratio(numerator, denominator)).cast("bigint")


def _rounded_ratio(numerator: str, denominator: str) -> Column:
    return round_half_even(safe_ratio(numerator, denominator), 2)


def _rounded_percent(part: str, total: str) -> Column:
    return round_half_even(safe_ratio(part, total) * 100.0, 2)


def _difference(left: str, right: str) -> Column:
    return col(left) - col(right)


# Maps each indicator to its scorecard formula and two input measures.
INDICATORS: dict[str, tuple[Callable[[str, str], Column], str, str]] = {
    "aov": (_integer_ratio, "amount", "billnumber"),
    "achievement": (_rounded_percent, "amount", "daytargetmultiplier"),
    "newcustcontri": (_rounded_percent, "newcustsale", "amount"),
    "offercontri": (_rounded_percent, "offersale", "amount"),
    "otccontri": (_rounded_percent, "otcsale", "amount"),
    "salesdelta": (_difference, "daytargetmultiplier", "amount"),
    "asp": (_rounded_ratio, "amount", "quantity"),
    "basketsize": (_rounded_ratio, "quantity", "billnumber"),
    "genericcontri": (_rounded_percent, "gensale", "amount"),
}
EMPLOYEE_INDICATORS = ("aov", "asp", "basketsize")

_UNROUNDED_FUNCTIONS = {
    _integer_ratio: safe_ratio,
    _rounded_ratio: safe_ratio,
    _rounded_percent: safe_percent,
    _difference: _difference,
}


@cache
def indicator(name: str, period: str) -> Column:
    """Compute an indicator with scorecard rounding from the sums of a period such as 'mtd'."""
    formula, left, right = INDICATORS[name]
    return formula(left + PERIOD_SUFFIXES[period], right + PERIOD_SUFFIXES[period])


def with_indicators(
    totals_df: DataFrame, names: Sequence[str], truncate_day_aov: bool = False
) -> DataFrame:
    """Add the named indicators for all three periods to a table of period sums.

    Store cards truncate the daily average order value (AOV) toward zero (`truncate_day_aov`);
    all other AOVs are rounded.
    """
    columns = {
        name + suffix: indicator(name, period)
        for name in names
        for period, suffix in PERIOD_SUFFIXES.items()
    }
    if truncate_day_aov and "aov" in names:
        columns["aov"] = safe_ratio("amount", "billnumber").cast("bigint")
    return totals_df.withColumns(columns)


def unrounded_indicators(*names: str) -> list[Column]:
    """Return the named indicators for a single period at full precision, for analysis."""
    definitions = {name: INDICATORS[name] for name in names}
    return [
        _UNROUNDED_FUNCTIONS[formula](left, right).alias(name)
        for name, (formula, left, right) in definitions.items()
    ]
