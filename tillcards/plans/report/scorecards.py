"""Build the store and employee scorecards from the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from tillcards.operators import scorecards
from tillcards.operators.sales import EMPLOYEE_MEASURES
from tillcards.operators.targets import aggregate_targets, unified_targets
from tillcards.periods import Span, first_of_month
from tillcards.plans.inputs import Inputs
from tillcards.session import resolve_output_dir
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sinks.tables import replace_report_dates
from tillcards.sources.warehouse import Source


def compute_store_sums(inputs: Inputs, settings: Settings) -> DataFrame:
    """Sum targets, sales and tracked-product units for the three periods, one row per store."""
    actuals = inputs.store_days_with_products(settings)
    target_feeds = inputs.target_feeds()
    return scorecards.aggregate_store_periods(
        actuals, aggregate_targets(target_feeds), settings.periods
    )


def compute_store_totals(
    inputs: Inputs, settings: Settings, sums: DataFrame | None = None
) -> DataFrame:
    """Join each report-date target row to `sums`, calling `compute_store_sums` if omitted."""
    targets = unified_targets(inputs.during(settings.periods.day).target_feeds())
    return scorecards.build_store_periods(
        sums or compute_store_sums(inputs, settings), targets
    )


def compute_employee_totals(inputs: Inputs, settings: Settings) -> DataFrame:
    """Compute sales totals for the three periods, one row per employee and store."""
    sales = inputs.sales(EMPLOYEE_MEASURES)
    return scorecards.employee_periods(sales, settings.periods, settings.store_cutoff)


def store_rows(inputs: Inputs, settings: Settings, sums: DataFrame) -> DataFrame:
    """Build the store scorecard, including `store_entry`, from `compute_store_sums` output."""
    return scorecards.store_scorecard(
        compute_store_totals(inputs, settings, sums), inputs.stores()
    )


def employee_rows(inputs: Inputs, settings: Settings, totals: DataFrame) -> DataFrame:
    """Build the employee scorecard, including `store_entry`, from `compute_employee_totals` output."""
    return scorecards.employee_scorecard(
        totals, inputs.roster(settings), inputs.stores()
    )


def store_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each store's targets, sales and nine KPIs for the day, this month and last month.

    Only stores with a target and positive sales on the report date are included. Each has one row
    per combination of report-date target row and store master record.
    """
    inputs = Inputs.for_report(spark, source, settings)
    return store_rows(inputs, settings, compute_store_sums(inputs, settings)).drop(
        "store_entry"
    )


def employee_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each employee's sales and three KPIs for the day, this month and last month.

    Each employee has one row per store where they had sales on the report date. Daily figures are
    specific to that store; period totals cover all stores below the cutoff.
    """
    inputs = Inputs.for_report(spark, source, settings)
    return employee_rows(
        inputs, settings, compute_employee_totals(inputs, settings)
    ).drop("store_entry")


def employee_preview(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    count: int = 5,
) -> DataFrame:
    """Return the first `count` employee scorecard rows by store, code and branch, as a spot check."""
    sort_cols = ["store", "empcode", "branch"]
    amount_cols = ["amount", "amount_mtd", "amount_lmtd"]
    inputs = Inputs.for_report(spark, source, settings)
    # Each employee at a known store yields at least one row, so limit before joining the names.
    matched_totals = compute_employee_totals(inputs, settings).join(
        inputs.stores(), "store", "left_semi"
    )
    limited_totals = matched_totals.orderBy("store", "empcode").limit(count)
    scorecard = scorecards.employee_scorecard(
        limited_totals, inputs.roster(settings), inputs.stores()
    )
    preview = scorecard.orderBy(*sort_cols).limit(count)
    sorted_rows = sort_array(collect_list(struct(*sort_cols, "empname", *amount_cols)))
    numbered = preview.select(posexplode(sorted_rows)).selectExpr(
        "pos + 1 AS row_no", "col.*"
    )
    return numbered.select(
        "row_no", "store", "empcode", "empname", "branch", *amount_cols
    )


def store_scorecard_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    dates: Span = Span(),
) -> DataFrame:
    """Backfill the store scorecard in a single job and write it by report date.

    Use this to restate history after target corrections. A rerun overwrites all `dates` (the full
    history by default), including dates that no longer have any rows.
    """
    inputs = Inputs(spark, source, _extend_to_previous_month(dates))
    actuals = inputs.store_days_with_products(settings)
    totals = scorecards.build_store_period_history(actuals, inputs.target_feeds())
    history = scorecards.store_scorecard(totals, inputs.stores())
    return _write_history(history, output, "store_scorecard", dates)


def employee_scorecard_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    dates: Span = Span(),
) -> DataFrame:
    """Backfill the employee scorecard in a single job and write it by report date.

    Sales are processed in a single pass rather than once per date. A rerun overwrites all `dates`
    (the full history by default), including dates that no longer have any rows.
    """
    inputs = Inputs(spark, source, _extend_to_previous_month(dates))
    sales = inputs.sales(EMPLOYEE_MEASURES)
    totals = scorecards.build_employee_period_history(sales, settings.store_cutoff)
    history = scorecards.employee_scorecard(
        totals, inputs.roster(settings), inputs.stores()
    )
    return _write_history(history, output, "employee_scorecard", dates)


def _extend_to_previous_month(dates: Span) -> Span:
    """Extend `dates` to the start of the previous month to cover the reports' lookback."""
    return Span(dates.start and first_of_month(dates.start, -1), dates.end)


def _write_history(
    history: DataFrame, output: str | None, table: str, dates: Span
) -> DataFrame:
    output_dir = resolve_output_dir(history.sparkSession, output)
    return replace_report_dates(history, output_dir, table, dates).drop("store_entry")
