"""Unit tests for the number, code, date, display and message column functions."""

from __future__ import annotations

import html
import json
from datetime import date, datetime
from math import inf, nan

import numpy as np
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import lit

from tillcards.functions import codes, dates, display, messages, numbers


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function and maps each input case to its result."""

    def evaluate_cases(column_func, dtypes, cases):
        input_rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(dtypes.split())
        )
        df = spark.createDataFrame(input_rows, schema)
        results = df.select(column_func(*df.columns)).collect()
        return {case: result for case, (result,) in zip(cases, results)}

    return evaluate_cases


def test_measures_truncate_toward_zero_and_null_or_non_finite_become_zero(apply):
    cases = {100.9: 100, -10.9: -10, 0.4: 0, nan: 0, inf: 0, -inf: 0, None: 0}
    assert apply(numbers.truncated_or_zero, "double", cases) == cases


def test_truncation_raises_on_bigint_overflow(apply):
    boundary_case = {2.0**63 - 1024: 2**63 - 1024}
    assert apply(numbers.truncated_or_zero, "double", boundary_case) == boundary_case
    with pytest.raises(ArithmeticException, match="CAST_OVERFLOW"):
        apply(numbers.truncated_or_zero, "double", [2.0**63 + 2048])


def test_phone_text_strips_only_decimal_suffix_from_strings(apply):
    cases = {
        phone: phone for phone in ("0202555010", "+912025550101", "202-555-0101", None)
    }
    cases |= {"2025550101.0": "2025550101"}
    assert apply(codes.phone_text, "string", cases) == cases


def test_division_by_zero_returns_null_unless_numerator_is_zero(apply):
    cases = {
        (3, 2): 1.5,
        (0, 0): 0.0,
        (5, 0): None,
        (0, 5): 0.0,
        (None, 0): None,
        (0, None): None,
    }
    assert apply(numbers.safe_ratio, "bigint bigint", cases) == cases


def test_rounding_matches_numpy_on_ties_and_near_ties(apply):
    ratios = [numerator / 200 for numerator in range(-999, 1000)]
    actual = apply(lambda value: numbers.round_half_even(value, 2), "double", ratios)
    assert list(actual.values()) == np.round(ratios, 2).tolist()
    assert actual[203 / 200] == 1.01
    assert str(actual[-1 / 200]) == "0.0"


def test_integer_code_parses_only_plain_ascii_integers(apply):
    valid = {
        "007": 7,
        " 7\t": 7,
        "+7": 7,
        "-7": -7,
        "0" * 30 + "7": 7,
        str(2**62): 2**62,
    }
    invalid = ["E7", "7.0", "7e0", "7 7", "٧", "7\xa0", "\x017", str(2**63), "", None]
    cases = valid | dict.fromkeys(invalid)
    assert apply(codes.integer_code, "string", cases) == cases


def test_employee_code_is_login_prefix_before_first_underscore(apply):
    cases = {
        "107_a_b": "107",
        "0107": "0107",
        "admin": "admin",
        "_x": None,
        "": None,
        None: None,
    }
    assert apply(codes.employee_code, "string", cases) == cases


def test_aliases_match_exactly_and_are_not_transitive(apply):
    cases = {"E1": "1", "1": "2", "e1": "e1", " E1": " E1", None: None}
    aliases = {"E1": "1", "1": "2"}
    assert (
        apply(lambda code: codes.resolve_alias(code, aliases), "string", cases) == cases
    )


def test_phone_text_formats_doubles_without_fraction_or_exponent(apply):
    cases = {
        2025550101.9: "2025550101",
        1e19: "1" + "0" * 19,
        nan: None,
        inf: None,
        None: None,
    }
    assert apply(codes.phone_text, "double", cases) == cases


def test_parse_date_rejects_invalid_dates_and_surrounding_whitespace(apply):
    valid = dict.fromkeys(
        dates.date_string_variants(date(2024, 3, 5)), date(2024, 3, 5)
    )
    invalid = [
        "2024-02-30",
        "05/03/2024",
        "0000-01-01",
        "2024-03",
        "2024-03-05\n",
        " 2024-3-5",
        "",
    ]
    cases = valid | dict.fromkeys(invalid)
    assert list(valid) == ["2024-03-05", "2024-03-5", "2024-3-05", "2024-3-5"]
    assert apply(dates.parse_date, "string", cases) == cases


def test_seconds_between_truncates_fractional_seconds(spark):
    start = datetime(2024, 3, 10, 1)
    end = datetime(2024, 3, 10, 4, 0, 0, 999_999)
    seconds = dates.seconds_between(
        dates.timestamp_ntz_literal(start), dates.timestamp_ntz_literal(end)
    )
    assert spark.range(1).select(seconds).first()[0] == 3 * 3600


@pytest.mark.parametrize(
    ("text", "kind", "cases"),
    [
        (
            display.money_text,
            "bigint",
            {-1234567: "-1,234,567", 999: "999", 0: "0", None: None},
        ),
        (display.money_text, "bigint", {2**63 - 1: f"{2**63 - 1:,}"}),
        (
            display.decimal_text,
            "double",
            {18.88: "18.88", 2.5: "2.5", 40.0: "40.0", -0.0: "0.0"},
        ),
        (display.decimal_text, "double", {1e10: "10000000000.0", -0.05: "-0.05"}),
        (display.percent_text, "double", {75.5: "75.5 %", None: None}),
        (display.truncated_text, "double", {169.86: "169", -0.5: "0", None: None}),
        (display.long_date_text, "date", {date(2024, 3, 5): "05-March-2024"}),
    ],
)
def test_display_formatting(apply, text, kind, cases):
    assert apply(text, kind, cases) == cases


def test_html_escaping_matches_standard_library(apply):
    cases = {
        text: html.escape(text) for text in ["A & <B>", "&amp;", '"it\'s"', "é\n$1\\"]
    }
    assert apply(display.escape_html, "string", cases) == cases


def test_message_payload_contains_card_url_and_no_credentials(spark):
    location = messages.card_location(lit('A "B"/é'), "https://cards.example.com")
    payload = messages.message_json(lit("2025550101"), campaign="daily", **location)
    assert json.loads(spark.range(1).select(payload).first()[0]) == {
        "campaignName": "daily",
        "destination": "2025550101",
        "userName": "2025550101",
        "media": {
            "url": 'https://cards.example.com/A "B"/é.html',
            "filename": 'A "B"/é.html',
        },
    }
