"""Tests of sketch accuracy against exact results and model quality against held-out data."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from tests.compare import assert_same_rows, query_sql_definition, rows
from tests.warehouses import make_product, make_sale
from tillcards.periods import Span
from tillcards.plans.planning.outlook import (
    month_target_miss_risk,
    store_sales_forecast,
)
from tillcards.plans.planning.proposals import store_product_suggestions
from tillcards.plans.products.assortment import approx_frequent_products
from tillcards.plans.staff.headcount import approx_active_staff, estimate_headcounts
from tillcards.plans.stores.comparison import (
    PERCENTILES,
    SEGMENT_FEATURES,
    approx_order_value_quantiles,
    store_segments,
)
from tillcards.settings import Settings
from tillcards.sources.schemas import SCHEMAS
from tillcards.sources.warehouse import Warehouse

REPORT_DATE = date(2024, 3, 15)


@pytest.fixture(scope="module")
def chain(samples):
    """Return the path of a sample warehouse large enough to evaluate estimates."""
    return f"{samples}/sf0.1"


@pytest.fixture(params=["chain", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


def load_warehouse_as_of(spark, source: str, table_name: str, as_of_date: date) -> dict:
    """Load all tables, filtering one up to `as_of_date` and repartitioning it to vary row order."""
    warehouse = Warehouse(spark, source)
    tables = {name: warehouse.table(name) for name in SCHEMAS}
    return tables | {
        table_name: warehouse.dated(table_name, Span(end=as_of_date)).repartition(3)
    }


def test_headcounts_are_within_five_percent(spark, source):
    query = """
        SELECT grain, start, count(*), count(DISTINCT empcode), count(DISTINCT store)
        FROM result, LATERAL (
            VALUES ('day', billdate), ('month', date_trunc('month', billdate)::DATE), ('all', NULL)
        ) AS periods(grain, start)
        WHERE empcode IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    exact = query_sql_definition(source, "clean_sales", query)
    estimates = rows(approx_active_staff(spark, source))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3:] for row in estimates] == [
        pytest.approx(row[3:], rel=0.05, abs=2) for row in exact
    ]


def test_headcounts_from_stored_sketches_ignore_duplicate_rows(spark, chain, output):
    sales_df = Warehouse(spark, chain).table("sales_details")
    approx_active_staff(
        spark, {"sales_details": sales_df.union(sales_df).repartition(5)}, output
    )
    from_sketches_df = estimate_headcounts(
        spark.read.parquet(f"{output}/daily_activity")
    )
    expected_df = approx_active_staff(spark, chain)
    assert rows(from_sketches_df.drop("row_count")) == rows(
        expected_df.drop("row_count")
    )


def test_percentile_rank_error_is_within_one_percent(spark, source):
    query = """
        SELECT date_trunc('month', billdate)::DATE AS month, store,
               list_sort(list(amount / billnumber))
        FROM result WHERE billnumber > 0 GROUP BY GROUPING SETS ((month, store), (month))
    """
    exact = {
        row[:2]: row[2] for row in query_sql_definition(source, "clean_sales", query)
    }
    estimates = approx_order_value_quantiles(spark, source).collect()
    assert_same_rows(
        [row[:3] for row in estimates], [(*key, len(exact[key])) for key in exact]
    )
    for row in estimates:
        values, count = exact[row[:2]], row.sessions
        assert list(row[3:]) == sorted(row[3:])
        for name, quantile in PERCENTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_frequent_products_are_included_and_rare_products_excluded(spark, source):
    query = """
        SELECT date_trunc('week', billdate)::DATE AS week, productcode,
               sum(count(*)) OVER (PARTITION BY week), count(*)
        FROM result WHERE productcode IS NOT NULL GROUP BY week, productcode
    """
    estimates = {
        row[:2]: row[2:] for row in approx_frequent_products(spark, source).collect()
    }
    for week, code, total, count in query_sql_definition(
        source, "dated_products", query
    ):
        if estimate := estimates.pop((week, code), None):
            assert estimate == (total, pytest.approx(count, abs=0.005 * total))
            assert count >= 0.005 * total
        else:
            assert count < 0.01 * total
    assert not estimates


def test_forecast_beats_mean_baseline_without_data_leakage(spark, chain):
    forecasts_df = store_sales_forecast(spark, chain)
    eval_pdf = forecasts_df.toPandas().dropna()
    errors = eval_pdf[["forecast", "baseline"]].sub(eval_pdf.actual, axis=0).abs().sum()
    assert len(eval_pdf) >= 500 and errors.forecast <= 0.9 * errors.baseline
    as_of_df = store_sales_forecast(
        spark, load_warehouse_as_of(spark, chain, "sales_details", REPORT_DATE)
    )
    assert_same_rows(
        as_of_df.drop("actual").collect(), forecasts_df.drop("actual").collect()
    )


def test_stores_with_history_get_valid_forecasts_through_month_end(spark, awkward):
    query = """
        SELECT store, day::DATE, baseline, amount
        FROM (
            SELECT store, avg(amount) AS baseline,
                   unnest(range(DATE '2024-03-16', DATE '2024-04-01', INTERVAL 1 DAY)) AS day
            FROM result WHERE billdate <= DATE '2024-03-15' GROUP BY store
        )
        LEFT JOIN (SELECT store, billdate AS day, amount FROM result) USING (store, day)
    """
    forecasts_df = store_sales_forecast(spark, awkward)
    expected = query_sql_definition(awkward, "store_day_sales", query)
    assert_same_rows(forecasts_df.drop("forecast").collect(), expected)
    assert all(
        0 <= forecast < math.inf for (forecast,) in rows(forecasts_df, "forecast")
    )
    assert store_sales_forecast(
        spark, awkward, Settings(report_date=date(2024, 3, 31))
    ).isEmpty()


def get_store_months(source: str) -> list[tuple]:
    """Return `(month, store, month_target, amount_to_date, missed)` per scorable store-month."""
    group_keys = "date_trunc('month', billdate)::DATE, store"
    targets_query = f"SELECT {group_keys}, sum(target) FROM result GROUP BY ALL HAVING sum(target) > 0"
    targets = {
        row[:2]: row[2]
        for row in query_sql_definition(source, "day_targets", targets_query)
    }
    sales_query = f"SELECT {group_keys}, sum(amount) FILTER (day(billdate) <= 15), sum(amount) FROM result"
    return [
        (*key, targets[tuple(key)], amount_to_date, amount < targets[tuple(key)])
        for *key, amount_to_date, amount in query_sql_definition(
            source, "clean_sales", f"{sales_query} GROUP BY ALL"
        )
        if amount_to_date is not None and tuple(key) in targets
    ]


def test_eligible_stores_get_risk_score_and_actual_outcome(spark, awkward):
    actual = month_target_miss_risk(spark, awkward).collect()
    expected = [
        row[1:] for row in get_store_months(awkward) if row[0] == date(2024, 3, 1)
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(0 <= row.risk <= 1 for row in actual)


def test_risk_beats_historical_miss_rate_without_data_leakage(spark, chain):
    risks_df = month_target_miss_risk(spark, chain)
    missed, risk = np.array(rows(risks_df, "missed", "risk")).T
    base_rate = np.mean(
        [row[-1] for row in get_store_months(chain) if row[0] < date(2024, 3, 1)]
    )
    assert np.mean((risk - missed) ** 2) <= 0.8 * np.mean((base_rate - missed) ** 2)
    as_of_df = month_target_miss_risk(
        spark, load_warehouse_as_of(spark, chain, "sales_details", REPORT_DATE)
    )
    assert rows(as_of_df, "store", "risk") == rows(risks_df, "store", "risk")


@pytest.mark.parametrize(
    ("past_sales", "risk"), [([], 1 / 2), ([10] * 3, 4 / 5), ([900] * 8, 1 / 10)]
)
def test_single_class_history_gives_smoothed_miss_rate(
    spark, warehouse, past_sales, risk
):
    risks = predict_miss_risks(spark, warehouse, past_sales)
    assert risks == pytest.approx({1: risk, 2: risk}, abs=0.01)


def test_risk_tracks_sales_pace_when_history_has_both_classes(spark, warehouse):
    risks = predict_miss_risks(spark, warehouse, [10, 900] * 10)
    assert risks[1] > 0.9 and risks[2] < 0.1


def predict_miss_risks(spark, warehouse, past_sales: list[int]) -> dict[int, float]:
    """Score a low- and a high-sales store, given February `past_sales` against a target of 500."""
    store_months = [
        ("2024-02-15", store, amount) for store, amount in enumerate(past_sales)
    ]
    store_months += [("2024-03-15", 1, 10), ("2024-03-15", 2, 900)]
    source = warehouse(
        sales_details=[
            make_sale(day, store, amount=amount) for day, store, amount in store_months
        ],
        target_till_dec=[(day, store, 500) for day, store, _ in store_months],
    )
    return dict(rows(month_target_miss_risk(spark, source), "store", "risk"))


def test_segments_are_compact_and_assign_stores_to_nearest_centroid(spark, source):
    share_exprs = [
        f"100 * sum({category}sale) / sum(amount)"
        for category in ("gen", "otc", "offer", "newcust")
    ]
    query = f"""
        SELECT store, sum(amount) / sum(billnumber), sum(quantity) / sum(billnumber),
               {", ".join(share_exprs)}
        FROM result GROUP BY store HAVING sum(amount) > 0 AND sum(billnumber) > 0
    """
    segments_df = store_segments(spark, source)
    assert_same_rows(
        segments_df.drop("segment").collect(),
        query_sql_definition(source, "clean_sales", query),
    )

    stores_pdf = segments_df.toPandas()
    features = stores_pdf[list(SEGMENT_FEATURES)]
    scaled_features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = scaled_features.groupby(stores_pdf.segment).mean()
    sq_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[range(len(stores_pdf)), stores_pdf.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert assigned_sq_distances.sum() <= 0.5 * (scaled_features.values**2).sum()


@pytest.mark.parametrize("amounts", [[], [10], [10, 10, 90]])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, warehouse, amounts):
    sales = [
        make_sale(store=store, amount=amount) for store, amount in enumerate(amounts)
    ]
    source = warehouse(sales_details=sales)
    expected = [(amount, int(amount > 10)) for amount in amounts]
    assert rows(store_segments(spark, source), "aov", "segment") == expected


def get_products_by_store(source: str, date_filter: str) -> dict[int, set[int]]:
    """Return the product codes each store sold on dates matching a SQL predicate."""
    query = f"SELECT store, list(productcode) FROM result WHERE quantity > 0 AND {date_filter} GROUP BY 1"
    store_products = query_sql_definition(source, "clean_products", query)
    return defaultdict(set, {store: set(codes) for store, codes in store_products})


def test_suggestions_beat_popularity_baseline_without_data_leakage(spark, chain):
    train = get_products_by_store(chain, "billdate < DATE '2024-03-01'")
    holdout = get_products_by_store(
        chain, "billdate BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"
    )
    catalogue = set().union(*train.values())
    popular = sorted(
        catalogue,
        key=lambda code: (-sum(code in products for products in train.values()), code),
    )
    suggestions = rows(store_product_suggestions(spark, chain))
    suggestions_by_store = defaultdict(list)
    for store, *suggestion in suggestions:
        suggestions_by_store[store].append(suggestion)

    baseline_hits = 0
    for store, sold in train.items():
        ranks, codes, scores, hits = map(list, zip(*suggestions_by_store.pop(store)))
        assert ranks == list(range(1, 11)) and scores == sorted(scores, reverse=True)
        assert len(set(codes) & (catalogue - sold)) == 10
        assert hits == [code in holdout[store] for code in codes]
        baseline_hits += len(
            holdout[store] & set([code for code in popular if code not in sold][:10])
        )
    assert (
        not suggestions_by_store
        and sum(row[-1] for row in suggestions) >= 1.25 * baseline_hits
    )

    as_of_tables = load_warehouse_as_of(
        spark, chain, "offer_otc_sale", date(2024, 2, 29)
    )
    expected_without_hits = [(*row[:-1], False) for row in suggestions]
    assert rows(store_product_suggestions(spark, as_of_tables)) == expected_without_hits


def test_suggests_all_candidates_when_fewer_than_limit(spark, warehouse):
    valid_sales = [
        (1, "5"),
        (1, "6"),
        (1, "7"),
        (2, " 06"),
        (3, "6"),
        (3, "7"),
        (3, "7"),
    ]
    ignored_sales = [
        (2, "7", -1),
        (2, "7", math.inf),
        (2, "7", None),
        (None, "8"),
        (1, "P9"),
        (4, None),
    ]
    feed = [make_product("2024-2-1", *values) for values in valid_sales + ignored_sales]
    non_training_sales = [("2024-03-02", 2), ("2024-02-30", 3), ("2025-03-01", 3)]
    feed += [make_product(day, store, "5") for day, store in non_training_sales]
    suggestions_df = store_product_suggestions(spark, warehouse(offer_otc_sale=feed))
    assert rows(suggestions_df.drop("score")) == [
        (2, 1, 7, False),
        (2, 2, 5, True),
        (3, 1, 5, False),
    ]


@pytest.mark.parametrize("stores", [18, 180])
def test_suggestions_come_from_similar_stores_in_small_and_large_chains(
    spark, warehouse, stores
):
    # Store 0 lacks product 19, so popularity alone would favour the odd stores' assortment.
    assortments = [range(10, 20), range(20, 30)]
    store_products = [
        (store, code) for store in range(stores) for code in assortments[store % 2]
    ]
    store_products.remove((0, 19))
    feed = [
        make_product("2024-2-1", store, str(code)) for store, code in store_products
    ]
    source = warehouse(offer_otc_sale=feed)
    suggestions_df = store_product_suggestions(
        spark, source, count=1, clusters=4, profile_slots=512
    )
    assert rows(suggestions_df.where("store = 0"), "productcode") == [(19,)]
