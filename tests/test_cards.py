"""Test card rendering, key conflict resolution and publishing."""

from __future__ import annotations

import html
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tests.compare import assert_same_rows, query_sql_definition, rows
from tests.warehouses import make_sale
from tillcards.operators.card_layouts import EMPLOYEE, STORE
from tillcards.plans.report.cards import employee_cards, store_cards
from tillcards.plans.report.drills import publish_cards
from tillcards.plans.steps.presentation import list_cards, publish_snapshot
from tillcards.settings import Settings
from tillcards.sinks.cards import (
    fetch_card,
    publish,
    published_cards,
    read_stored_cards,
)

ON_REPORT_DATE = "FROM result WHERE report_date = DATE '2024-03-15'"


def texts(pattern: str, document: str) -> list[str]:
    """Extract and unescape the text following each match of a markup pattern."""
    return [
        html.unescape(text) for text in re.findall(f"{pattern}([^<>]*)</", document)
    ]


def parse_card_rows(document: str) -> list[tuple[str, ...]]:
    """Return the metric name and three cell values for each table row of a card."""
    matches = re.findall('<tr id="(.+?)">(.+?)</tr>', document)
    return [(metric, *texts("<td>", cells)) for metric, cells in matches]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("cards"))


@pytest.fixture(scope="module")
def cards(spark, awkward, folder):
    """Write the edge-case warehouse's cards to `folder` and return them by kind."""
    jobs = {STORE: store_cards, EMPLOYEE: employee_cards}
    return {
        kind: job(spark, awkward, output=folder).collect() for kind, job in jobs.items()
    }


@pytest.mark.parametrize(
    ("kind", "columns"),
    [
        (STORE, "kind, card_key, store, '15-March-2024', branch, asms"),
        (EMPLOYEE, "kind, card_key, store, '2024-03-15', empname, branch, asms"),
    ],
)
def test_selected_row_per_key_matches_sql_definition(cards, awkward, kind, columns):
    expected = query_sql_definition(
        awkward, f"{kind}_card_history", f"SELECT {columns} {ON_REPORT_DATE}"
    )
    assert_same_rows([card[:-1] for card in cards[kind]], expected)


@pytest.mark.parametrize("kind", [STORE, EMPLOYEE])
def test_rendered_cells_match_sql_definition(cards, awkward, kind):
    rendered_rows = [
        (card.card_key, *row)
        for card in cards[kind]
        for row in parse_card_rows(card.html)
    ]
    assert_same_rows(rendered_rows, query_sql_definition(awkward, f"{kind}_card_cells"))


def test_store_card_has_escaped_header_and_six_sections(cards):
    sections = ["Sales", "Generic", "New customer", "Offer", "OTC", "Tracked products"]
    for card in cards[STORE]:
        header = [card.date_text, card.branch or "", card.asms or "", str(card.store)]
        assert texts("<dd>", card.html) == header
        assert texts('colspan="4">', card.html) == sections
        assert card.html.startswith("<!DOCTYPE html>") and card.html.endswith(
            "</html>\n"
        )


def test_employee_card_has_escaped_header_and_four_sections(cards):
    for card in cards[EMPLOYEE]:
        header = [card.date_text, card.empname, card.card_key, card.asms, card.branch]
        assert texts("<dd>", card.html) == [text or "" for text in header]
        assert texts('colspan="4">', card.html) == ["Sales", "Generic", "Offer", "OTC"]


def test_publish_ignores_unrelated_files_and_prefers_employee_on_key_conflict(
    spark, cards, folder
):
    Path(folder, "store_cards", "notes.txt").write_text("not a card")
    published_df = publish(read_stored_cards(spark, folder), folder)
    store_html, employee_html = (
        {card.card_key: card.html for card in cards[kind]} for kind in cards
    )
    assert dict(rows(published_df, "card_key", "html")) == store_html | employee_html
    conflicting_key = min(store_html.keys() & employee_html.keys())
    assert fetch_card(spark, folder, conflicting_key) == employee_html[conflicting_key]
    assert (
        fetch_card(spark, folder, conflicting_key, STORE) == store_html[conflicting_key]
    )
    assert fetch_card(spark, folder, "nobody") is None


@pytest.mark.parametrize("job", [publish_cards, publish_snapshot, list_cards])
def test_listing_contains_only_cards_for_report_date(spark, cards, awkward, job):
    latest_cards = {
        card.card_key: card for card in cards[STORE] + cards[EMPLOYEE]
    }.values()
    expected = [
        (card.card_key, card.kind, card.store, len(card.html.encode()))
        for card in latest_cards
    ]
    assert_same_rows(
        rows(job(spark, awkward), "card_key", "kind", "store", "size_bytes"), expected
    )


def test_store_cards_avoid_join_fanout_on_duplicate_keys(spark, warehouse):
    # Join fan-out would give this single store a scorecard of 27 billion rows.
    duplicate_ids = range(3000)
    source = warehouse(
        sales_details=[make_sale(amount=2)],
        target_till_dec=[("2024-03-15", 1, n) for n in duplicate_ids],
        offer_otc_target=[("2024-03-15", 1, 0, n // 2, -n) for n in duplicate_ids],
        store_master=[(n, "1", "North", f"Manager {n}") for n in duplicate_ids],
    )
    settings = Settings(tracked_products=(5,), product_labels={5: "Salt & <pepper>"})
    (card,) = store_cards(spark, source, settings).collect()
    cells_by_metric = {
        metric: day_and_month
        for metric, *day_and_month, _ in parse_card_rows(card.html)
    }
    assert card.asms == "Manager 2999" and cells_by_metric["amount"] == [
        "2",
        "18,000,000",
    ]
    targets = [
        cells_by_metric[name][0]
        for name in ("daytargetmultiplier", "offertarget", "otctarget")
    ]
    assert targets == ["2,999", "1499", "-2998"]
    assert texts('scope="row">', card.html)[-1] == "Salt & <pepper>"


def test_failed_publish_preserves_existing_cards(spark, cards, folder, output):
    before = publish(read_stored_cards(spark, folder), output).collect()
    failing_col = raise_error("disk full").cast("string")
    with pytest.raises(Exception, match="disk full"):
        publish(
            read_stored_cards(spark, folder).withColumn("html", failing_col), output
        )
    assert_same_rows(published_cards(spark, output).collect(), before)
