"""Generate five months of synthetic sales for a small chain, as a baseline for edge-case rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from random import Random

from tests.warehouses import Record, make_product, make_sale
from tillcards.periods import DAY, Span

COMPANY_STORES = [1, 2, 3, 7, 41]
FRANCHISES = [100, 101, 107, 120, 133, 150, 188]
PRODUCTS = [19233, 19343, 19344, 19345, 19346, *range(500, 530)]
SALES_COLUMNS = ["offersale", "gensale", "otcsale", "newcustsale", "brandedotcsale"]
COUNT_COLUMNS = ["offerqty", "genqty", "otcqty", "newcustbill"]


def generate_realistic_tables(seed: int = 1) -> dict[str, list[Record | tuple]]:
    """Generate all seven tables, with staff turnover, cross-store shifts and a few late loads."""
    rng, tables = Random(seed), defaultdict(list)
    stores = COMPANY_STORES + FRANCHISES
    for index, store in enumerate(stores):
        store_fields = (
            str(store),
            f"Branch {store}",
            f"Manager {index % 3}",
            2025551000 + store,
        )
        tables["store_master"].append((index, *store_fields))
        for employee_code in range(store * 10, store * 10 + 6):
            tables["employeedata"].append(
                (
                    employee_code,
                    str(employee_code),
                    f"Clerk {employee_code}",
                    2025560000 + employee_code,
                )
            )

    for day in Span(date(2023, 11, 1), date(2024, 4, 30)).days():
        for store in stores:
            target = rng.randrange(800, 1600)
            if store in FRANCHISES:
                tables["fofo_targets"].append(
                    (str(day), store, target, target / 4, target / 8)
                )
            else:
                tables["target_till_dec"].append((str(day), store, target))
                tables["offer_otc_target"].append(
                    (str(day), store, 9, 200.5, 150, target / 4)
                )
            if day.month != 4 and rng.random() < 0.9:
                _add_daily_sales(rng, tables, day, store)
    return tables


def _add_daily_sales(
    rng: Random, tables: dict[str, list], day: date, store: int
) -> None:
    for _ in range(rng.randint(1, 3)):
        home_store = store if rng.random() < 0.99 else rng.choice(COMPANY_STORES)
        employee_code = home_store * 10 + (day.month + 1) % 12 // 2 + rng.randrange(4)
        load_delay = DAY * rng.choice([0] * 20 + [1, 9])
        loaded_at = f"{day + load_delay} {rng.randint(10, 22)}:{rng.randint(10, 59)}"
        amount = rng.randrange(800, 4000) / 4 * rng.choice([1] * 60 + [30])
        measures = {
            "billnumber": rng.randint(1, 9),
            "quantity": rng.randint(9, 30),
            **{name: amount // rng.randint(3, 9) for name in SALES_COLUMNS},
            **{name: rng.randint(0, 3) for name in COUNT_COLUMNS},
        }
        sale = make_sale(
            str(day), store, f"{employee_code}_clerk", amount, loaded_at, **measures
        )
        tables["sales_details"].append(sale)
        product_code = rng.choice(PRODUCTS[store % 3 :: 1 + store % 2])
        units = rng.randint(1, 8) / 2
        product_sale = make_product(
            str(day), store, str(product_code), units, f"Item {product_code}", loaded_at
        )
        tables["offer_otc_sale"].append(product_sale)
