"""Edge-case rows that violate every assumption the warehouse does not enforce.

All data is synthetic, including the malformed strings. Values are sampled from short lists to
force key collisions and duplicates, and most rows fall on dates that the default report reads.
"""

from __future__ import annotations

from math import inf, nan
from random import Random

from tests.warehouses import Record, make_product, make_sale
from tillcards.sources.schemas import SCHEMAS

SAMPLE_DATES = [
    *["2024-03-15"] * 5,
    *"2024-03-14 2024-03-14 2024-03-01 2024-03-16 2024-03-31 2024-04-02 2024-02-01".split(),
    *"2024-02-15 2024-02-16 2024-02-29 2024-01-31 2024-01-01 2023-12-31".split(),
    *"2023-03-15 2025-02-15 2025-03-15".split(),
    None,
]
DATE_STRINGS = [
    *SAMPLE_DATES,
    *"2024-3-15 2024-3-1 2024-03-1 2024-2-01 2024-4-2".split(),
    *"2024-02-30 2024-03 20240315 15/03/2024 0000-01-01 +2024-03-15 2024-003-15".split(),
    *["", " 2024-03-15", "2024-03-15 ", "2024-03-15\n", "2024-03-15T00"],
]
STORES = [1, 1, 1, 2, 7, 41, 99, 100, 107, 0, -4, 5_000_000_000, None]
CODES = [
    *[
        "7",
        "007",
        " 7 ",
        "+7",
        "\t41\n",
        "-4",
        "-0",
        "107",
        "0107",
        "E107",
        "e107",
        "E108",
        "99",
    ],
    *[
        "1",
        "100",
        "5000000000",
        "7.0",
        "7\xa0",
        "٧",
        "9" * 25,
        "admin",
        "Admin",
        "",
        None,
    ],
]
PRODUCT_CODES = [
    *[
        "19233",
        "019233",
        " 19343",
        "+19344",
        "19345",
        "19346",
        "119233",
        "192330",
        "-19233",
    ],
    *["19233.0", "P19233", "5", "6", "", None],
]
NAMES = [
    *[
        "North",
        "north",
        "North ",
        "A & <B>",
        'say "hi", then\nleave',
        "50%",
        "a/b",
        "../up",
    ],
    *["107", "7", "41", "admin", "é" * 300, "\U0001f600", "￠", " ", "", None],
]
NUMBERS = [
    0.0,
    -0.0,
    0.25,
    1.0,
    2.5,
    3.0,
    51.75,
    203.0,
    -10.75,
    1e12,
    nan,
    inf,
    -inf,
    None,
]
PHONES = [
    2025550101.0,
    2025550102.9,
    2025550199.0,
    555.0,
    -2025550103.0,
    1e19,
    nan,
    inf,
    None,
]
LOAD_TIMESTAMPS = [
    *["2024-03-15 21:00", "2024-03-15 21:00:00.000001", "2024-03-16 05:59:59.999999"],
    *[
        "2024-03-16 06:00",
        "2024-03-18 06:00",
        "2024-03-10 02:30",
        "2024-02-29 23:59:59",
    ],
    *["2024-03-31 23:59:59.5", "2024-04-01 00:00"],
]
FIRST_ENTRY_ID = 10**12


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Record | tuple]]:
    """Generate rows for all seven tables. A third of the sales rows duplicate one session."""
    choice = Random(seed).choice

    def random_session() -> Record:
        code = choice(CODES)
        login = code if code is None else code + choice(["", "_a", "_b_2"])
        double_cols = [
            name
            for name, dtype in SCHEMAS["sales_details"].items()
            if dtype == "double"
        ]
        measures = {name: choice(NUMBERS) for name in double_cols}
        return make_sale(
            choice(SAMPLE_DATES),
            choice(STORES),
            login,
            loaded=choice(LOAD_TIMESTAMPS),
            **measures,
        )

    def sample_rows(count: int, *column_values: list) -> list[tuple]:
        return [tuple(map(choice, column_values)) for _ in range(count)]

    def add_entry_ids(rows: list[tuple]) -> list[tuple]:
        return [(entry_id, *row) for entry_id, row in enumerate(rows, FIRST_ENTRY_ID)][
            ::-1
        ]

    sessions = [random_session() for _ in range(600)]
    reloaded = [
        row | {"loaded_at": choice(sessions)["loaded_at"]} for row in sessions[:60]
    ]
    fractional_stores = [1.0, 1.9, 2.0, 7.5, 41.0, -0.5, -4.2, 5e9, nan, inf, None]
    products = sample_rows(
        600, DATE_STRINGS, STORES, PRODUCT_CODES, NUMBERS, NAMES, LOAD_TIMESTAMPS
    )
    return {
        "sales_details": [
            *sessions,
            *reloaded,
            *[make_sale(store=7, login="007_b")] * 330,
        ],
        "offer_otc_sale": [make_product(*values) for values in products],
        "target_till_dec": sample_rows(250, DATE_STRINGS, STORES, NUMBERS),
        "offer_otc_target": sample_rows(
            250, DATE_STRINGS, fractional_stores, *[NUMBERS] * 4
        ),
        "fofo_targets": sample_rows(200, DATE_STRINGS, STORES, *[NUMBERS] * 3),
        "store_master": add_entry_ids(sample_rows(40, CODES, NAMES, NAMES, PHONES)),
        "employeedata": add_entry_ids(
            sample_rows(70, CODES, NAMES[:2] + [None], PHONES)
        ),
    }
