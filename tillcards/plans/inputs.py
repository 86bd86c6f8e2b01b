"""Cleaned input tables for jobs."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame, SparkSession

from tillcards.operators import masters, targets
from tillcards.operators.products import (
    clean_products,
    pivot_quantities,
    with_quantities,
)
from tillcards.operators.sales import (
    STORE_DAY_KEYS,
    STORE_MEASURES,
    clean_sales,
    store_days,
    with_employee_code,
)
from tillcards.periods import Span
from tillcards.settings import Settings
from tillcards.sources.warehouse import Source, Warehouse


class Inputs:
    """Cleaned warehouse views. Tables with a date column are filtered to `date_ranges`, if given."""

    def __init__(self, spark: SparkSession, source: Source, *date_ranges: Span) -> None:
        self._warehouse = Warehouse(spark, source)
        self._spans = date_ranges

    @classmethod
    def for_report(
        cls, spark: SparkSession, source: Source, settings: Settings
    ) -> Inputs:
        """Create inputs filtered to the scorecard periods: month to date and last month to date."""
        return cls(spark, source, settings.periods.lmtd, settings.periods.mtd)

    def during(self, *date_ranges: Span) -> Inputs:
        """Return a copy that reads `date_ranges` instead of the current ranges."""
        inputs = copy(self)
        inputs._spans = date_ranges
        return inputs

    def raw(self, table: str) -> DataFrame:
        """Read a table's raw rows, filtered to the configured date ranges, if any."""
        if self._spans:
            return self._warehouse.dated(table, *self._spans)
        return self._warehouse.table(table)

    def sales(self, measures: Sequence[str] = STORE_MEASURES) -> DataFrame:
        """Return cleaned POS sessions: `billdate, store, empcode, loaded_at` and the given measures.

        `empcode` and `loaded_at` are omitted if the source has no usernames or load timestamps.
        """
        sales = clean_sales(self.raw("sales_details"), measures)
        if "username" in sales.columns:
            sales = with_employee_code(sales)
        optional_columns = [
            name for name in ("empcode", "loaded_at") if name in sales.columns
        ]
        return sales.selectExpr(*STORE_DAY_KEYS, *optional_columns, *measures)

    def store_days(self, measures: Sequence[str] = STORE_MEASURES) -> DataFrame:
        """Sum the given measures by date and store."""
        return store_days(self.sales(measures), measures)

    def products(self, codes: Sequence[int] | None = None) -> DataFrame:
        """Return product rows with a date, store and product code, optionally filtered to `codes`."""
        return clean_products(self.raw("offer_otc_sale"), codes)

    def product_days(self, codes: Sequence[int]) -> DataFrame:
        """Return quantities by date and store, pivoted to one column per given product."""
        return pivot_quantities(self.products(codes), codes)

    def store_days_with_products(self, settings: Settings) -> DataFrame:
        """Return all measures and tracked product quantities by date and store."""
        tracked_quantities = self.product_days(settings.tracked_products)
        return with_quantities(self.store_days(), tracked_quantities)

    def company_targets(self) -> DataFrame:
        """Return the sales targets for company stores."""
        return targets.company_targets(self.raw("target_till_dec"))

    def category_targets(self) -> DataFrame:
        """Return the category targets for company stores."""
        return targets.category_targets(self.raw("offer_otc_target"))

    def franchise_targets(self) -> DataFrame:
        """Return the targets for franchise stores."""
        return targets.franchise_targets(self.raw("fofo_targets"))

    def target_feeds(self) -> targets.TargetFeeds:
        """Return all three target feeds."""
        return targets.TargetFeeds(
            self.company_targets(), self.category_targets(), self.franchise_targets()
        )

    def day_targets(self) -> DataFrame:
        """Return the maximum sales `target` per `billdate` and `store`."""
        return targets.get_max_targets(self.company_targets(), self.franchise_targets())

    def counted_days(self, measures: Sequence[str], by_feed: bool = False) -> DataFrame:
        """Return targets and sales per store-day, weighted as in the store scorecard."""
        target_totals = targets.aggregate_targets(self.target_feeds(), by_feed)
        return targets.join_weighted_actuals(target_totals, self.store_days(measures))

    def stores(self) -> DataFrame:
        """Return all store master entries with a parseable store code."""
        return masters.store_entries(self._warehouse.table("store_master"))

    def current_stores(self) -> DataFrame:
        """Return the latest master entry for each store."""
        return masters.get_latest_store_entries(self.stores())

    def managers(self) -> DataFrame:
        """Return each store's current area manager, as `store, asms`."""
        return self.current_stores().select("store", "asms")

    def roster(self, settings: Settings) -> DataFrame:
        """Return the employee roster, with one row per integer employee code."""
        return masters.employee_roster(
            self._warehouse.table("employeedata"), settings.code_aliases
        )
