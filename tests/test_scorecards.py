"""Scorecard tests with hand-computed results, to catch bugs shared with the SQL definitions."""

from __future__ import annotations

from datetime import date

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan, rows
from tests.warehouses import make_product, make_sale
from tillcards.definitions import sql_definition
from tillcards.operators.period_totals import period_columns
from tillcards.operators.targets import join_weighted_actuals, aggregate_targets
from tillcards.periods import Span
from tillcards.plans.inputs import Inputs
from tillcards.plans.report.scorecards import (
    employee_scorecard,
    employee_scorecard_backfill,
    store_scorecard,
    store_scorecard_backfill,
)
from tillcards.settings import Settings
from tillcards.sources.schemas import SCHEMAS
from tillcards.sources.warehouse import Warehouse

WORKED_EXAMPLE = {
    "sales_details": [
        make_sale("2024-03-15", 1, "107_a", 100.9, quantity=3, gensale=50),
        make_sale("2024-03-15", 1, "108_b", 51.9, quantity=5),
        make_sale("2024-03-01", 1, "107_a", 99, quantity=2, billnumber=2),
        # This day has no target, so it counts only towards the employee scorecard.
        make_sale("2024-03-02", 1, "107_a", 1000),
        make_sale("2024-02-15", 1, "107_a", 80, quantity=4),
        # These three sales fall outside every reporting period.
        make_sale("2024-02-16", 1, "107_a", 500),
        make_sale("2024-03-16", 1, "107_a", 500),
        make_sale("2025-03-15", 1, "107_a", 500),
        # A refund-only day produces an employee scorecard row but no store scorecard row.
        make_sale("2024-03-15", 2, "107_a", -10.9),
        # A franchise missing from the store master, with zero quantity to test division by zero.
        make_sale("2024-03-15", 100, "109_c", 40, quantity=0),
    ],
    "target_till_dec": [
        ("2024-03-15", 1, 200),
        ("2024-3-1", 1, 100),
        ("2024-03-03", 1, 900),
        ("2024-02-15", 1, 100),
        ("2024-02-16", 1, 100),
        ("2024-03-16", 1, 100),
        ("2025-03-15", 1, 100),
        ("2024-03-15", 2, 50),
    ],
    "fofo_targets": [("2024-03-15", 100, 30)],
    "store_master": [(1, "1", "North", "Manager A"), (2, "2", "South", "Manager A")],
    "employeedata": [(1, "E107", "Robin", 2025550107)],
}


@pytest.fixture(scope="module")
def example(warehouse):
    return warehouse(**WORKED_EXAMPLE)


def get_period_values(row, *measures):
    """Return each given measure of a scorecard row as (day, month to date, last month to date)."""
    return [
        tuple(row[column] for column in period_columns([measure]))
        for measure in measures
    ]


def test_store_scorecard_matches_worked_example(spark, example):
    scorecard_df = store_scorecard(spark, example)
    north, franchise = sorted(scorecard_df.collect(), key=lambda row: row.store)
    expected = {
        "amount": [(151, 250, 80), (40, 40, 0)],
        "daytargetmultiplier": [(200, 300, 100), (30, 30, 0)],
        "aov": [(75, 62, 80), (40, 40, 0)],
        "achievement": [(75.5, 83.33, 80), (133.33, 133.33, 0)],
        "salesdelta": [(49, 50, 20), (-10, -10, 0)],
        "asp": [(18.88, 25, 20), (None, None, 0)],
        "basketsize": [(4, 2.5, 4), (0, 0, 0)],
        "genericcontri": [(33.11, 20, 0), (0, 0, 0)],
        "qty_19233": [(0, 0, 0), (0, 0, 0)],
    }
    actual = {
        name: get_period_values(north, name) + get_period_values(franchise, name)
        for name in expected
    }
    assert actual == expected
    assert [(row.store, row.branch) for row in (north, franchise)] == [
        (1, "North"),
        (100, None),
    ]
    assert len(scorecard_df.columns) == 87


def test_employee_scorecard_matches_worked_example(spark, example):
    scorecard_df = employee_scorecard(spark, example)
    actual = {
        (row.store, row.empcode, row.empname): get_period_values(
            row, "amount", "aov", "asp", "basketsize"
        )
        for row in scorecard_df.collect()
    }
    assert actual == {
        (1, "107", "Robin"): [
            (100, 1189, 80),
            (100, 238, 80),
            (33.33, 169.86, 20),
            (3, 1.4, 4),
        ],
        (1, "108", None): [(51, 51, 0), (51, 51, 0), (10.2, 10.2, 0), (5, 5, 0)],
        (2, "107", "Robin"): [
            (-10, 1189, 80),
            (-10, 238, 80),
            (-10, 169.86, 20),
            (1, 1.4, 4),
        ],
    }
    assert len(scorecard_df.columns) == 40


def test_day_in_both_target_feeds_counts_twice_and_truncation_follows_aggregation(
    spark, warehouse
):
    source = warehouse(
        sales_details=[
            make_sale("2024-03-15", amount=100),
            make_sale("2024-03-14", amount=7),
        ],
        offer_otc_sale=[
            make_product("2024-03-15", quantity=0.5),
            make_product("2024-3-14", quantity=1.5),
        ],
        target_till_dec=[("2024-03-15", 1, 20)],
        fofo_targets=[("2024-03-15", 1, 30.9, 10.5), ("2024-03-14", 1, 30.9, 10.5)],
    )
    measures = "daytargetmultiplier", "offertarget", "amount", "qty_19233"
    assert sorted(
        get_period_values(row, *measures)
        for row in store_scorecard(spark, source).collect()
    ) == [
        [(20, 80, 0), (0, 21, 0), (100, 207, 0), (0, 2, 0)],
        [(30, 80, 0), (10, 21, 0), (100, 207, 0), (0, 2, 0)],
    ]


def test_sales_products_and_targets_are_each_shuffled_once_before_join(spark, example):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = Inputs(session, example)
    actuals_df = inputs.store_days_with_products(Settings())
    for by_feed in (False, True):
        joined_df = join_weighted_actuals(
            aggregate_targets(inputs.target_feeds(), by_feed), actuals_df
        )
        assert get_physical_plan(joined_df).count("Exchange") == 3


def test_store_cutoff_and_code_aliases_are_configurable(spark, warehouse):
    source = warehouse(
        sales_details=[
            make_sale(store=150, login="009_a"),
            make_sale(store=150, login="admin"),
        ],
        store_master=[(1, " 150 ", "West")],
        employeedata=[(2, "9", "Entered later"), (1, "TEMP", "Entered first")],
    )
    settings = Settings(store_cutoff=200, code_aliases={"TEMP": "9"})
    scorecard_df = employee_scorecard(spark, source, settings)
    assert rows(scorecard_df, "empcode", "empname") == [
        ("009", "Entered first"),
        ("admin", None),
    ]


@pytest.mark.parametrize(
    ("backfill", "scorecard"),
    [
        (store_scorecard_backfill, store_scorecard),
        (employee_scorecard_backfill, employee_scorecard),
    ],
)
def test_partial_backfill_matches_daily_scorecard(spark, example, backfill, scorecard):
    day = date(2024, 3, 16)
    daily_df = scorecard(spark, example, Settings(report_date=day))
    backfill_df = backfill(spark, example, dates=Span(day, day))
    assert backfill_df.dtypes == daily_df.dtypes and rows(
        backfill_df, "amount_lmtd"
    ) == [(580,)]
    assert_same_rows(backfill_df.collect(), daily_df.collect())


@pytest.mark.parametrize("day", [date(2024, 3, 31), date(2024, 1, 1)])
@pytest.mark.parametrize("scorecard", [store_scorecard, employee_scorecard])
def test_scorecard_matches_sql_at_month_and_year_boundaries_with_shuffled_input(
    spark, awkward, scorecard, day
):
    shuffled_tables = {
        name: Warehouse(spark, awkward).table(name).repartition(3) for name in SCHEMAS
    }
    backfill_sql = sql_definition(f"{scorecard.__name__}_backfill")
    scorecard_df = scorecard(spark, shuffled_tables, Settings(report_date=day))
    assert_matches_sql(
        scorecard_df, awkward, f"FROM ({backfill_sql}) WHERE report_date = DATE '{day}'"
    )


@pytest.mark.parametrize(
    ("backfill", "table"),
    [
        (store_scorecard_backfill, "store_scorecard"),
        (employee_scorecard_backfill, "employee_scorecard"),
    ],
)
def test_backfill_overwrites_only_dates_in_range(
    spark, warehouse, output, backfill, table
):
    first, second, third = (date(2024, 3, day) for day in (1, 2, 3))

    def make_source(amounts: dict[date, int]) -> str:
        return warehouse(
            sales_details=[
                make_sale(str(day), amount=amount) for day, amount in amounts.items()
            ],
            target_till_dec=[(str(day), 1, 50) for day in (first, second, third)],
            store_master=[(1, "1", "North")],
        )

    backfill(spark, make_source({first: 10, second: 20, third: 30}), output=output)
    # The first day's sales are corrected, and the second day's are deleted.
    restated_df = backfill(
        spark, make_source({first: 5}), output=output, dates=Span(first, second)
    )
    assert rows(restated_df, "report_date", "amount") == [(first, 5)]
    stored_df = spark.read.parquet(f"{output}/{table}")
    assert rows(stored_df, "report_date", "amount") == [(first, 5), (third, 30)]
    assert backfill(spark, make_source({}), output=output).isEmpty()
