"""Tests of each job's business rules against hand-computed results, independent of its SQL."""

from __future__ import annotations

from datetime import date, timedelta
from math import inf, nan

import pytest

from tests.compare import assert_same_rows, rows
from tests.warehouses import make_product, make_sale
from tillcards.catalog import jobs

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
FIFTH, DAY = date(2024, 3, 5), date(2024, 3, 15)

# Store 1 has two target rows on the 15th, store 200 has no manager, and store 3 has no target.
TABLES_WITH_TARGETS = {
    "sales_details": [
        make_sale(amount=30, gensale=6, offersale=4, quantity=3),
        make_sale("2024-03-14", 200, amount=10, offersale=1),
        make_sale("2024-03-15", 200, amount=0, billnumber=0),
        make_sale(store=3),
    ],
    "target_till_dec": [("2024-03-15", 1, 50), ("2024-3-15", 1, 70.9)],
    "fofo_targets": [("2024-03-14", 200, 0, 1.75), ("2024-03-15", 200, 0, 0.5)],
    "store_master": [(1, "1", "North", "Earlier"), (2, "001", "North", "Kim")],
}


@pytest.fixture
def run(spark, warehouse):
    """Return a helper that runs a job and collects sorted rows of the given (or all) columns."""

    def run_job(job_name: str, columns: str = "", **tables) -> list[tuple]:
        return rows(jobs()[job_name](spark, warehouse(**tables)), *columns.split())

    return run_job


def make_date_range(start: date, count: int, step: int = 1) -> list[str]:
    return [str(start + timedelta(days=step * i)) for i in range(count)]


def test_duplicate_targets_fan_out_and_only_franchise_categories_keep_decimals(run):
    assert run(
        "unified_targets",
        target_till_dec=[("2024-3-5", 1, 10.9)] * 2
        + [("2024-03-05", 2, nan), ("2024-2-30", 1, 5)],
        offer_otc_target=[
            ("2024-03-05", 1.9, 1.9, 2.9, None, 4),
            ("2024-03-5", 1, 0, 0, inf, 0),
            ("2024-03-05", 3, 1, 1, 1, 1),
        ],
        fofo_targets=[("2024-03-05", 1, 7.75, 0.25, nan), ("2024-03-05", None, 1)],
    ) == [
        *[(FIFTH, 1, "coco", 10, 0, 0.0, 0.0, 0)] * 2,
        *[(FIFTH, 1, "coco", 10, 1, 2.0, 0.0, 4)] * 2,
        (FIFTH, 1, "fofo", 7, None, 0.25, None, 0),
        (FIFTH, 2, "coco", 0, None, None, None, 0),
    ]


def test_facts_inner_join_sales_to_targets_and_fan_out_on_duplicates(run):
    columns = "store daytargetmultiplier offertarget amount qty_19233"
    extra_tables = {
        "offer_otc_target": [("2024-03-15", 4, 1)],
        "offer_otc_sale": [make_product(quantity=0.5)],
    }
    assert run("store_day_facts", columns, **TABLES_WITH_TARGETS, **extra_tables) == [
        (1, 50, 0.0, 30, 0.5),
        (1, 70, 0.0, 30, 0.5),
        (200, 0, 0.5, 0, 0.0),
        (200, 0, 1.75, 10, 0.0),
    ]


def test_category_targets_are_truncated_after_summing(run):
    columns = "store category target amount shortfall achievement"
    assert run("category_target_achievement", columns, **TABLES_WITH_TARGETS) == [
        (1, "generic", 0, 12, -12, None),
        (1, "offer", 0, 8, -8, None),
        (1, "otc", 0, 0, 0, None),
        (200, "generic", 0, 0, 0, None),
        (200, "offer", 2, 1, 1, 50.0),
        (200, "otc", 0, 0, 0, None),
    ]


def test_rollup_distinguishes_null_manager_from_subtotal(run):
    assert run("chain_month_rollup", **TABLES_WITH_TARGETS) == [
        ("feed", MARCH, "coco", None, 1, 120, 60, 50.0),
        ("feed", MARCH, "fofo", None, 1, 0, 10, None),
        ("manager", MARCH, "coco", "Kim", 1, 120, 60, 50.0),
        ("manager", MARCH, "fofo", None, 1, 0, 10, None),
        ("month", MARCH, None, None, 2, 120, 70, pytest.approx(175 / 3)),
        ("total", None, None, None, 2, 120, 70, pytest.approx(175 / 3)),
    ]


def test_manager_ratios_use_sums_and_handle_division_by_zero(run):
    assert run("manager_scorecard", **TABLES_WITH_TARGETS) == [
        (None, "day", 1, 0, 0, 0, 1, 0, 0.0, 0.0, None, 0.0),
        (None, "mtd", 1, 0, 10, 1, 2, -10, None, 10.0, 2.0, 0.0),
        ("Kim", "day", 1, 120, 60, 2, 6, 60, 50.0, 30.0, 3.0, 20.0),
        ("Kim", "mtd", 1, 120, 60, 2, 6, 60, 50.0, 30.0, 3.0, 20.0),
    ]


def test_employee_day_sales_group_by_exact_login_prefix(run):
    logins = ["107_a", "107_b_2", "107", "0107", "admin", "Admin", "_x", "", None]
    sales = [
        *(make_sale(store=99, login=login, amount=1.9) for login in logins),
        make_sale(store=100),
    ]
    assert run(
        "employee_day_sales", "store empcode reported amount", sales_details=sales
    ) == [
        (99, "0107", True, 1),
        (99, "107", True, 3),
        (99, "Admin", True, 1),
        (99, "admin", True, 1),
        (100, "107", False, 100),
    ]


def test_preview_sorts_codes_lexicographically_with_null_branches_first(run):
    assert run(
        "employee_preview",
        "row_no empcode branch",
        sales_details=[make_sale(login=login) for login in ("2", "107", "1000")],
        store_master=[(1, "1", "North"), (2, "1")],
    ) == [
        (1, "1000", None),
        (2, "1000", "North"),
        (3, "107", None),
        (4, "107", "North"),
        (5, "2", None),
    ]


def test_roster_keeps_first_record_including_nulls(run):
    employees = [
        (5, "107", "Robin", 22),
        (2, "E107", None, nan),
        (3, " 007", "Kim", 11.9),
        (4, "e107"),
    ]
    assert run("employee_roster", employeedata=employees) == [
        (7, 3, "Kim", "11", 1),
        (107, 2, None, None, 2),
    ]


def test_quality_profile_counts_null_and_invalid_values_separately(run):
    profile = run(
        "input_quality_profile",
        employeedata=[(1, "E107", "  ", inf), (2, " 7", "\t", None), (3, None, "", 5)],
        target_till_dec=[("2024-3-5", None, 0), ("2024-02-30", 1, nan)],
    )
    assert len(profile) == 45
    assert [row[1:] for row in profile if row[2]] == [
        ("empcode", 3, 1, 1),
        ("empname", 3, 0, 2),
        ("src_order", 3, 0, 0),
        ("wtspnumber", 3, 1, 1),
        ("daytargetmultiplier", 2, 0, 1),
        ("store", 2, 1, 0),
        ("target_date", 2, 0, 1),
    ]


def test_offer_fit_controls_for_weekday_and_requires_28_days(run):
    def make_daily_sale(store: int, day_index: int, offer_share: int) -> dict:
        bill_count = 2 * offer_share + 50 * (day_index % 7)
        bill_date = make_date_range(JANUARY, 28)[day_index]
        return make_sale(
            bill_date, store, quantity=100, offerqty=offer_share, billnumber=bill_count
        )

    sales = [make_daily_sale(1, n, n) for n in range(28)] + [
        make_daily_sale(2, n, 5) for n in range(28)
    ]
    fits = run(
        "offer_response_fit",
        sales_details=sales + [make_daily_sale(3, n, n) for n in range(27)],
    )
    assert_same_rows(fits, [(1, 28, 2.0, 1.0), (2, 28, None, None)])


def test_product_day_sales_group_by_exact_name_ignoring_code(run):
    products = [
        make_product("2024-3-5", 1, "x", 1.5),
        make_product("2024-03-05", 1, None, -2),
        make_product("tbd"),
    ]
    products += [
        make_product("2024-03-05", quantity=nan, name=name)
        for name in (None, "tablets")
    ]
    assert run("product_day_sales", offer_otc_sale=products) == [
        (FIFTH, 1, None, 0.0, 1),
        (FIFTH, 1, "Tablets", -0.5, 2),
        (FIFTH, 1, "tablets", 0.0, 1),
    ]


def test_feed_reconciliation_ignores_differences_within_tolerance(run):
    units = {1: 1.0005, 2: 1.5, 3: 2, 5: 0}
    assert run(
        "product_feed_reconciliation",
        sales_details=[
            make_sale(store=store, offerqty=n, otcqty=nan) for store, n in units.items()
        ],
        offer_otc_sale=[make_product(store=store, code=None) for store in (1, 2, 4)],
    ) == [
        (DAY, 2, 1.5, 1.0, "differs"),
        (DAY, 3, 2.0, None, "no_product_rows"),
        (DAY, 4, None, 1.0, "no_sales_rows"),
    ]


def test_primary_product_name_breaks_ties_lexicographically(run):
    products = [
        make_product("2024-3-5", 1, "05", name="b"),
        make_product(store=2, code="5", name="b"),
    ]
    products += [make_product(code="5", name="C")] * 2 + [
        make_product(code="6"),
        make_product(code="6", name=None),
    ]
    assert run("product_name_history", offer_otc_sale=products) == [
        (5, "C", DAY, DAY, 2, 1, True),
        (5, "b", FIFTH, DAY, 2, 2, False),
    ]


def test_duplicates_match_on_raw_values_ignoring_load_time(run):
    duplicates = [
        make_sale(amount=10.5, gensale=nan, loaded=f"2024-03-{day}")
        for day in (15, 16, 17)
    ]
    sales = [*duplicates, make_sale(amount=10.9, gensale=nan), make_sale(store=2)]
    assert run("repeated_sales_impact", sales_details=sales) == [(DAY, 1, 4, 2, 40, 20)]


def test_calendar_clamps_to_previous_month_end_and_counts_null_store_rows(run):
    days = ["2024-01-29", "2024-01-30", "2024-02-29", "2024-02-29", "2024-03-31"]
    columns = "date_text lmtd_end rows_day rows_mtd rows_lmtd"
    assert run(
        "report_calendar", columns, sales_details=[make_sale(day, None) for day in days]
    ) == [
        ("29-February-2024", date(2024, 1, 29), 2, 2, 1),
        ("29-January-2024", date(2023, 12, 29), 1, 1, 0),
        ("30-January-2024", date(2023, 12, 30), 1, 2, 0),
        ("31-March-2024", date(2024, 2, 29), 1, 1, 2),
    ]


def test_shared_phones_ignores_employee_code_aliases(run):
    assert run(
        "shared_phones",
        store_master=[(1, "1", "North", None, 2025550101), (2, "2", "South")],
        employeedata=[
            (1, "E107", None, 2025550107),
            (2, "8", None, 2025550101),
            (3, "9", None, 5),
        ],
    ) == [
        ("2025550101", 1, 1, "8", "North", "shared"),
        ("2025550199", 1, 0, "South", "South", "fallback"),
        ("5", 0, 1, "9", "9", "malformed"),
    ]


def test_retention_skips_months_without_cohort_sales(run):
    sales = [
        make_sale("2024-01-31", login="7"),
        make_sale("2024-01-02", login="8", amount=50),
    ]
    sales += [
        make_sale(store=2, login="007_x", amount=9),
        make_sale("2024-04-01", login="8"),
    ]
    sales += [make_sale(login="admin")]
    assert run("staff_retention", sales_details=sales) == [
        (JANUARY, 0, 2, 2, 1.0, 75.0),
        (JANUARY, 2, 2, 1, 0.5, 9.0),
    ]


def test_growth_requires_sales_in_previous_month(run):
    amounts = {"2023-12-31": 40, "2024-01-01": 20, "2024-01-02": 30, "2024-03-01": 0}
    sales = [
        make_sale(day, amount=amount, gensale=5) for day, amount in amounts.items()
    ]
    columns = "month_start trading_days aov genericcontri previous_amount growth"
    assert run("store_month_close", columns, sales_details=sales) == [
        (date(2023, 12, 1), 1, 40.0, 12.5, None, None),
        (JANUARY, 2, 25.0, 20.0, 40, 25.0),
        (MARCH, 1, 0.0, None, None, None),
    ]


def test_rolling_windows_span_calendar_days_not_rows(run):
    amounts = {1: 1, 7: 2, 8: 4, 28: 8, 29: 18}
    sales = [
        make_sale(f"2024-03-{day:02}", amount=amount) for day, amount in amounts.items()
    ]
    assert [row[2:] for row in run("store_rolling_sales", sales_details=sales)] == [
        (1, 1, 1, 1, 1.0, None),
        (2, 3, 3, 2, 1.5, None),
        (4, 6, 7, 3, 7 / 3, 1),
        (8, 8, 15, 4, 3.75, None),
        (18, 26, 32, 4, 8.0, None),
    ]


def test_flags_outliers_beyond_five_mads_from_weekday_median(run):
    # The median is 101 and the median absolute deviation (MAD) is 3, so 86 is exactly 5 MADs away.
    mondays = [
        *zip(make_date_range(JANUARY, 8, 7), [117, 86, 98, 100, 100, 102, 104, 104])
    ]
    sales = [make_sale(day, 1, amount=amount) for day, amount in mondays]
    sales += [make_sale(day, 2, amount=amount) for day, amount in mondays[:7]]
    assert run("store_sales_outliers", sales_details=sales) == [
        (JANUARY, 1, 117, 101, 3, 16 / 3)
    ]


def test_coverage_gaps_count_days_with_only_sales_or_only_target(run):
    assert run(
        "target_coverage_gaps",
        sales_details=[
            make_sale(amount=0),
            make_sale("2024-03-14", amount=7.9),
            make_sale(store=2),
        ],
        target_till_dec=[
            ("2024-03-15", 1),
            ("2024-03-31", 1, 5),
            ("2024-04-01", 1, 99),
        ],
        fofo_targets=[("2024-3-31", 1, 8.5), ("2024-03-15", 2, 0)],
    ) == [(1, MARCH, 1, 1, 7, 1, 8)]


def test_shared_logins_count_toward_store_sales_but_are_not_ranked(run):
    amounts = {"admin": 50, "107_a": 10, "0107": 10, "9": 10, "10": 10, "8": 10}
    sales = [make_sale(login=login, amount=amount) for login, amount in amounts.items()]
    assert run(
        "top_employees_per_store",
        sales_details=[
            *sales,
            make_sale(store=2, login="8", amount=-5),
            make_sale(store=3, login=None),
        ],
        employeedata=[(2, "107", "Later"), (1, "E107", "Robin")],
    ) == [
        (1, MARCH, 1, 107, "Robin", 20, 2, 20.0),
        (1, MARCH, 2, 8, None, 10, 1, 10.0),
        (1, MARCH, 3, 9, None, 10, 1, 10.0),
        (2, MARCH, 1, 8, None, -5, 1, None),
    ]


def test_unit_share_denominator_includes_positive_totals_beyond_top_five(run):
    units = {"19233": 5, "9": 1, "8": 1, "7": 1, "10": 1, "06": 1, "5": -4}
    products = [
        make_product(code=code, quantity=quantity) for code, quantity in units.items()
    ]
    columns = "place productcode unit_share tracked"
    assert run("top_products_per_store", columns, offer_otc_sale=products) == [
        (1, 19233, 0.5, True),
        *[(rank, code, 0.1, False) for rank, code in enumerate((6, 7, 8, 9), 2)],
    ]


def test_tracked_products_match_on_parsed_code_and_date(run):
    products = [
        make_product("2024-03-5", 1, "019233", 1.5),
        make_product("2024-3-05", 1, "19233", -1, "New"),
    ]
    products += [
        make_product("2024-03-05", 1, "19346", inf),
        make_product(store=2, code="119233"),
    ]
    assert run("tracked_product_days", offer_otc_sale=products) == [
        (FIFTH, 1, 0.5, 0, 0, 0, 0)
    ]


def test_flags_product_gap_14_trading_days_after_last_sale(run):
    products = [
        make_product(day)
        for day in ("2024-03-01", "2024-3-1", "2024-02-01", "2024-03-16")
    ]
    products += [
        make_product("2024-03-02", code=code) for code in ("19343", "19344", "19345")
    ]
    assert run(
        "tracked_product_gaps",
        sales_details=[make_sale(day) for day in make_date_range(MARCH, 20)],
        offer_otc_sale=[*products, make_product(code="19346", quantity=-1)],
    ) == [(1, 19233, MARCH, 2, 14), (1, 19346, None, 0, 15)]


def test_product_reach_counts_only_stores_with_sales(run):
    units = [(1, 3), (2, 1), (2, -2), (3, 50)]
    assert run(
        "tracked_product_reach",
        sales_details=[make_sale(billnumber=3), make_sale(store=2)],
        offer_otc_sale=[
            make_product(store=store, quantity=quantity) for store, quantity in units
        ],
    ) == [
        (MARCH, 19233, 2, 1, 2.0, 0.5, 500.0),
        *[(MARCH, code, 2, 0, 0.0, 0.0, 0.0) for code in (19343, 19344, 19345, 19346)],
    ]


def test_undelivered_cards_report_first_matching_reason(run):
    branches = {1: "North", 2: "North", 3: "9", 4: "South"}
    assert run(
        "undelivered_cards",
        sales_details=[
            make_sale(login="8"),
            *(make_sale(store=store, login=None) for store in (2, 3, 4)),
        ],
        target_till_dec=[("2024-03-15", store, 1) for store in branches],
        store_master=[
            (n, str(n), name, None, n if n < 4 else nan) for n, name in branches.items()
        ],
        employeedata=[(1, "9", None, 99)],
    ) == [
        ("employee", 1, "8", "no_recipient", None),
        ("store", 1, "North", "overwritten", "2"),
        ("store", 3, "9", "wrong_recipient", "99"),
        ("store", 4, "South", "fallback_phone", "2025550199"),
    ]


def test_reports_unknown_store_and_unknown_employee_for_same_sale(run):
    sales = [
        make_sale(login="0107"),
        make_sale(login="E107", amount=1),
        make_sale("2024-03-05", 2, "8_a", 2.9),
    ]
    assert run(
        "unknown_codes",
        sales_details=[*sales, make_sale(store=2, login="", amount=4)],
        store_master=[(1, " 01"), (2, "2.0")],
        employeedata=[(1, "E107"), (2, "E8")],
    ) == [
        ("employee", "8", 1, 2, FIFTH, FIFTH),
        ("employee", "E107", 1, 1, DAY, DAY),
        ("store", "2", 2, 6, FIFTH, DAY),
    ]


def test_expected_employee_sales_use_only_peer_sessions(run):
    sessions = [("7", 10), ("007", 50), ("8", 20), ("9", -20), ("admin", 999)]
    sales = [make_sale(login=login, amount=amount) for login, amount in sessions]
    assert_same_rows(
        run(
            "employee_peer_index", sales_details=[*sales, make_sale(store=2, login="7")]
        ),
        [
            (7, MARCH, 1, 2, 60, 0.0, None),
            (8, MARCH, 1, 1, 20, 40 / 3, 150.0),
            (9, MARCH, 1, 1, -20, 80 / 3, -75.0),
        ],
    )


def test_like_for_like_growth_excludes_new_and_closed_stores(run):
    baseline_sales = [
        make_sale("2024-02-16", store, amount=amount)
        for store, amount in [(1, 50), (2, 30)]
    ]
    current_sales = [
        make_sale(store=store, amount=amount) for store, amount in [(1, 40), (3, 60)]
    ]
    assert run(
        "like_for_like_growth",
        sales_details=[*baseline_sales, *current_sales, make_sale("2024-03-14")],
    ) == [(DAY, 1, 1, 1, 100, 80, 40, 50, 25.0, -20.0)]
