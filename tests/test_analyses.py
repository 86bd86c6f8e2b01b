"""Test audits and analyses against hand-computed results and check that their totals reconcile."""

from __future__ import annotations

from datetime import date

import pytest

from tests.compare import rows
from tests.warehouses import make_product, make_sale
from tillcards.plans.audits.sales import late_sales_restatement
from tillcards.plans.audits.targets import (
    store_employee_reconciliation,
    target_conflicts,
)
from tillcards.plans.planning.proposals import day_target_phasing
from tillcards.plans.products.assortment import product_abc_classes
from tillcards.plans.staff.careers import employee_store_spells
from tillcards.plans.stores.months import month_end_run_rate, sales_change_bridge
from tillcards.plans.stores.trends import target_miss_streaks


def march(day: int) -> date:
    return date(2024, 3, day)


def test_rows_loaded_from_6am_next_day_are_late(spark, warehouse):
    refund = make_sale(amount=-5, loaded="2024-03-16 05:59:59")
    source = warehouse(
        sales_details=[refund, make_sale(amount=20, loaded="2024-03-16 06:00")]
    )
    assert rows(late_sales_restatement(spark, source)) == [
        (march(15), 1, -5, 15, 1, 1, True)
    ]


def test_target_conflicts_count_category_join_fanout_plus_franchise_rows(
    spark, warehouse
):
    source = warehouse(
        sales_details=[make_sale(amount=10)],
        target_till_dec=[("2024-03-15", 1, 30), ("2024-3-15", 1, None)],
        offer_otc_target=[("2024-03-15", 1.5), ("2024-03-15", 2)] * 3,
        fofo_targets=[("2024-03-15", 1, 40.9)],
    )
    assert rows(target_conflicts(spark, source)) == [
        (march(15), 1, 2, 3, 1, 7, 0, 40, 60)
    ]


def test_reconciliation_explains_full_difference(spark, awkward):
    for row in store_employee_reconciliation(spark, awkward).collect():
        explained_difference = row.overcounted - row.untargeted + row.unattributed
        assert row.store_side - row.employee_side == explained_difference


def test_miss_streak_ends_only_when_target_is_met(spark, warehouse):
    # The 3rd has no sales and the 4th no target; on the 6th the target is met exactly.
    amounts = {1: 9, 2: 8, 4: 50, 5: 7, 6: 10, 7: 1, 8: 1}
    source = warehouse(
        sales_details=[
            make_sale(str(march(day)), amount=amount) for day, amount in amounts.items()
        ],
        target_till_dec=[(str(march(day)), 1, 10) for day in (1, 2, 3, 5, 6, 7, 8)],
    )
    assert rows(target_miss_streaks(spark, source)) == [
        (1, march(1), march(5), 3, 6, False)
    ]


def test_run_rate_is_target_weighted_and_skips_closed_days(spark, warehouse):
    targets = {15: 100, 16: 0, 17: 100, 31: 200}
    source = warehouse(
        sales_details=[make_sale(amount=80), make_sale("2024-03-17", amount=999)],
        fofo_targets=[(str(march(day)), 1, target) for day, target in targets.items()],
    )
    assert rows(month_end_run_rate(spark, source)) == [
        (1, 400, 100, 80, 2, 160.0, 320.0)
    ]


def test_sales_bridge_decomposes_change_without_overflow(spark, warehouse):
    # From 10 bills of 2 units at price 5 to 12 bills of 3 units at price 4, scaled by a trillion.
    scale = 10**12
    before = make_sale(
        "2024-02-15", amount=100 * scale, quantity=20 * scale, billnumber=10 * scale
    )
    after = make_sale(
        "2024-03-15", amount=144 * scale, quantity=36 * scale, billnumber=12 * scale
    )
    (bridge,) = rows(
        sales_change_bridge(spark, warehouse(sales_details=[before, after]))
    )
    assert [value / scale for value in bridge[1:]] == pytest.approx(
        [144, 100, 20, 60, -36]
    )


def test_cover_shifts_and_weeks_off_are_not_store_transfers(spark, warehouse):
    shifts = [(4, 5), (5, 5), (10, 2), (18, 5), (25, 5), (31, 2)]
    source = warehouse(
        sales_details=[make_sale(str(march(day)), store) for day, store in shifts]
    )
    assert rows(employee_store_spells(spark, source)) == [
        (107, 1, 5, march(4), march(18), 2, None),
        (107, 2, 2, march(25), march(25), 1, 5),
    ]


def test_abc_class_ends_when_prior_cumulative_share_reaches_threshold(spark, warehouse):
    units = {"1": 50, "2": 30, "3": 15, "4": 2.5, "5": 2.5, "6": -1}
    source = warehouse(
        offer_otc_sale=[make_product(code=code, quantity=units[code]) for code in units]
    )
    classes = rows(
        product_abc_classes(spark, source), "productcode", "place", "abc_class"
    )
    assert classes == [(1, 1, "A"), (2, 2, "A"), (3, 3, "B"), (4, 4, "C"), (5, 5, "C")]


def test_target_phasing_uses_per_store_weekday_weights(spark, warehouse):
    # Store 1 sells more on Mondays and store 2 on Tuesdays. The 1st of April is a Monday.
    history = [(4, 1, 30), (5, 1, 10), (4, 2, 10), (5, 2, 30)]
    source = warehouse(
        sales_details=[
            make_sale(str(march(day)), store, amount=amount)
            for day, store, amount in history
        ],
        target_till_dec=[
            (f"2024-4-{day}", store, 100) for day in (1, 2) for store in (1, 2)
        ],
    )
    phased_targets = [row[-1] for row in rows(day_target_phasing(spark, source))]
    assert phased_targets == pytest.approx([150, 50, 50, 150])
