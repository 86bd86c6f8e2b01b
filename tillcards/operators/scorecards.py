"""Store and employee scorecards: one wide row per card, with columns for each of three periods.

Both include `store_entry`, which identifies the row's store master entry. Cards use it to choose
a row when a store has duplicate master entries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr, lit

from tillcards.functions.numbers import sums
from tillcards.operators.indicators import (
    EMPLOYEE_INDICATORS,
    INDICATORS,
    with_indicators,
)
from tillcards.operators.joins import Join, join_summary, spread_join
from tillcards.operators.masters import with_employee_details, with_store_details
from tillcards.operators.period_totals import (
    PERIOD_FLAG_COLUMNS,
    TO_DATE_PERIODS,
    with_period_flags,
    period_columns,
    period_sums,
    with_running_period_totals,
)
from tillcards.operators.sales import (
    EMPLOYEE_MEASURES,
    STORE_DAY_KEYS,
    aggregate_employee_days,
    in_employee_report,
    get_measure_columns,
)
from tillcards.operators.targets import (
    CATEGORY_TARGETS,
    TargetFeeds,
    aggregate_targets,
    unified_targets,
    join_actuals,
)
from tillcards.periods import ReportPeriods

SUMMED_TARGETS = ("daytargetmultiplier", "offertarget", "otctarget")


def aggregate_store_periods(
    store_days: DataFrame, target_totals: DataFrame, periods: ReportPeriods
) -> DataFrame:
    """Compute period totals for each store with sales and a target on the report date.

    Only days with both sales and a target are included, and sales count once per target row.

    Args:
        store_days: One row per `billdate` and `store`; every other column is a measure.
        target_totals: Output of `aggregate_targets`, covering all three periods.
    """
    measures = get_measure_columns(store_days)
    # Pre-aggregate days with the same period flags and weight, so the large shuffle carries each
    # measure once instead of once per period.
    pre_aggregated = (
        with_period_flags(target_totals.join(store_days, STORE_DAY_KEYS), periods)
        .groupBy("store", *PERIOD_FLAG_COLUMNS, "times_counted")
        .agg(*sums([*SUMMED_TARGETS, *measures]))
    )
    store_totals = pre_aggregated.groupBy("store").agg(
        bool_or("in_day").alias("traded"),
        *period_sums(measures, ["day"]),
        *period_sums(_weighted_measure_exprs(measures), TO_DATE_PERIODS),
    )
    return store_totals.filter("traded").drop("traded")


def build_store_periods(store_totals: DataFrame, day_targets: DataFrame) -> DataFrame:
    """Join report-date targets to `aggregate_store_periods` output and truncate to integers."""
    measures = [
        name for name in store_totals.columns if f"{name}_mtd" in store_totals.columns
    ]
    return _truncate_measures(
        join_summary(day_targets, store_totals, ["store"]), measures
    )


def build_store_period_history(store_days: DataFrame, feeds: TargetFeeds) -> DataFrame:
    """Compute the `build_store_periods` result for every date with sales and a target."""
    measures = get_measure_columns(store_days)
    daily_totals = aggregate_targets(feeds).join(store_days, STORE_DAY_KEYS)
    running_totals = with_running_period_totals(
        daily_totals, ["store"], _weighted_measure_exprs(measures)
    )
    joined = join_actuals(
        unified_targets(feeds), running_totals.drop(*SUMMED_TARGETS, "generictarget")
    )
    return _truncate_measures(
        joined.withColumnRenamed("billdate", "target_date"), measures
    )


def selling_stores(totals: DataFrame) -> DataFrame:
    """Filter to stores eligible for a card: those with positive sales on the report date."""
    return totals.filter("amount > 0")


def store_scorecard(
    totals: DataFrame, stores: DataFrame, join: Join = spread_join
) -> DataFrame:
    """Add all nine indicators and the store and manager names to `build_store_periods` output.

    Stores missing from the master are kept, without names.
    """
    scored = with_indicators(
        selling_stores(totals), list(INDICATORS), truncate_day_aov=True
    )
    return with_store_details(scored, stores, keep_unknown=True, join=join)


def employee_periods(
    sales: DataFrame, periods: ReportPeriods, store_cutoff: int
) -> DataFrame:
    """Compute each employee's report-date sales per store, along with their period totals.

    Period totals cover all stores below the cutoff. Sales are pre-aggregated by store and employee
    to limit skew: the window partition for a high-volume shared login has only one row per store.
    """
    per_store = (
        with_period_flags(sales.filter(in_employee_report(store_cutoff)), periods)
        .groupBy("store", "empcode")
        .agg(bool_or("in_day").alias("worked"), *period_sums(EMPLOYEE_MEASURES))
    )
    cross_store_sums = [
        expr(f"sum({name}) OVER (PARTITION BY empcode) AS {name}")
        for name in period_columns(EMPLOYEE_MEASURES, TO_DATE_PERIODS)
    ]
    report_date = lit(periods.report_date).alias("report_date")
    totals = per_store.select(
        report_date, "store", "empcode", "worked", *EMPLOYEE_MEASURES, *cross_store_sums
    )
    return totals.filter("worked").drop("worked")


def build_employee_period_history(sales: DataFrame, store_cutoff: int) -> DataFrame:
    """Compute the `employee_periods` result for every date with sales."""
    employee_days = aggregate_employee_days(
        sales.filter(in_employee_report(store_cutoff))
    )
    totals = with_running_period_totals(employee_days, ["empcode"], EMPLOYEE_MEASURES)
    return totals.withColumnRenamed("billdate", "report_date")


def employee_scorecard(
    totals: DataFrame, roster: DataFrame, stores: DataFrame, join: Join = spread_join
) -> DataFrame:
    """Add three indicators and the employee, store and manager names to `employee_periods` output.

    Unknown employees are kept, without a name. Rows for unknown stores are dropped.
    """
    scored = with_indicators(totals, EMPLOYEE_INDICATORS).selectExpr(
        "report_date",
        "store",
        "empcode",
        *period_columns(EMPLOYEE_MEASURES),
        *period_columns(["aov"]),
        *period_columns(["asp", "basketsize"]),
    )
    enriched = with_employee_details(scored, roster)
    return with_store_details(enriched, stores, keep_unknown=False, join=join)


def _weighted_measure_exprs(measures: Sequence[str]) -> dict[str, str]:
    """Return SQL expressions for period sums: targets as is, sales weighted by target row count."""
    target_exprs = {name: name for name in SUMMED_TARGETS}
    return target_exprs | {name: f"{name} * times_counted" for name in measures}


def _truncate_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    numeric_columns = [
        "hdtarget",
        "generictarget",
        *period_columns([*SUMMED_TARGETS, *measures]),
    ]
    cast_exprs = [f"CAST({name} AS bigint) AS {name}" for name in numeric_columns]
    return df.fillna(0, CATEGORY_TARGETS).selectExpr(
        "target_date AS report_date", "store", *cast_exprs
    )
