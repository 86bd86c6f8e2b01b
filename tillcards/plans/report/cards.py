"""Build the cards for a report date, as HTML documents and as tables of display text.

A scorecard has a row for every combination of a store's duplicate targets and master records, but
only one becomes a card. These jobs filter out the others before the join to avoid that fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcards.operators import scorecards
from tillcards.operators.card_layouts import (
    EMPLOYEE,
    EMPLOYEE_LAYOUT,
    STORE,
    build_store_layout,
)
from tillcards.operators.cards import (
    SUMMARY_COLUMNS,
    build_card_cells,
    with_card_keys,
    render_cards,
)
from tillcards.operators.joins import plain_join
from tillcards.operators.masters import with_store_details
from tillcards.operators.sales import STORE_DAY_KEYS, in_employee_report
from tillcards.operators.targets import select_card_targets
from tillcards.plans.inputs import Inputs
from tillcards.plans.report.scorecards import (
    compute_employee_totals,
    compute_store_sums,
)
from tillcards.session import resolve_output_dir
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sinks.cards import publish, save_cards, read_stored_cards
from tillcards.sources.warehouse import Source

# Stored with each card for use by the daily run, but dropped from the card jobs' results.
METADATA_COLUMNS = ("report_date", *SUMMARY_COLUMNS)


def store_cards(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write one HTML card per store, keyed by branch name, overwriting earlier runs' cards."""
    cards = render_cards(
        _store_candidates(spark, source, settings), build_store_layout(settings)
    )
    return save_cards(cards, resolve_output_dir(spark, output), STORE).drop(
        *METADATA_COLUMNS
    )


def employee_cards(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write one HTML card per employee, keyed by code, overwriting earlier runs' cards."""
    cards = render_cards(_employee_candidates(spark, source, settings), EMPLOYEE_LAYOUT)
    return save_cards(cards, resolve_output_dir(spark, output), EMPLOYEE).drop(
        *METADATA_COLUMNS
    )


def store_card_cells(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the display text of each store card, one row per line, for non-HTML renderers."""
    return build_card_cells(
        _store_candidates(spark, source, settings), build_store_layout(settings)
    )


def employee_card_cells(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the display text of each employee card, one row per line, for non-HTML renderers."""
    return build_card_cells(
        _employee_candidates(spark, source, settings), EMPLOYEE_LAYOUT
    )


def build_and_publish_cards(
    spark: SparkSession, source: Source, settings: Settings, output: str
) -> DataFrame:
    """Write and publish the store and employee cards, and return the published cards."""
    store_cards(spark, source, settings, output)
    employee_cards(spark, source, settings, output)
    return publish(read_stored_cards(spark, output), output)


def get_expected_cards(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return distinct `kind, store, card_key` for every store and employee with a scorecard row.

    The result depends only on the report date, so no other dates are read and nothing is rendered.
    """
    day_inputs = inputs.during(settings.periods.day)
    store_master = inputs.stores()
    active_stores = scorecards.selling_stores(day_inputs.store_days(["amount"]))
    stores_with_targets = active_stores.join(
        day_inputs.day_targets(), STORE_DAY_KEYS, "left_semi"
    )
    stores = with_store_details(
        stores_with_targets, store_master, keep_unknown=True, join=plain_join
    )
    employee_sales = day_inputs.sales([]).filter(
        in_employee_report(settings.store_cutoff)
    )
    employees = (
        employee_sales.select("store", "empcode")
        .distinct()
        .join(store_master, "store", "left_semi")
    )
    columns = ["kind", "store", "card_key"]
    store_keys = with_card_keys(stores, build_store_layout(settings)).select(columns)
    return store_keys.union(
        with_card_keys(employees, EMPLOYEE_LAYOUT).select(columns)
    ).distinct()


def store_candidates(inputs: Inputs, settings: Settings, sums: DataFrame) -> DataFrame:
    """Build the card-eligible store scorecard rows from `compute_store_sums` output."""
    targets = select_card_targets(inputs.during(settings.periods.day).target_feeds())
    totals = scorecards.build_store_periods(sums, targets)
    return scorecards.store_scorecard(totals, inputs.stores(), plain_join)


def employee_candidates(
    inputs: Inputs, settings: Settings, totals: DataFrame
) -> DataFrame:
    """Build the card-eligible employee scorecard rows from `compute_employee_totals` output."""
    roster = inputs.roster(settings)
    stores = inputs.current_stores()
    return scorecards.employee_scorecard(totals, roster, stores, plain_join)


def _store_candidates(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    inputs = Inputs.for_report(spark, source, settings)
    return store_candidates(inputs, settings, compute_store_sums(inputs, settings))


def _employee_candidates(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    inputs = Inputs.for_report(spark, source, settings)
    return employee_candidates(
        inputs, settings, compute_employee_totals(inputs, settings)
    )
