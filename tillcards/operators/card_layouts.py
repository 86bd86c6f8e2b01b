"""Card layout definitions: the fields, display order and formatting for each card type."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from tillcards.functions.codes import normalize_code, null_if_empty
from tillcards.functions.display import (
    decimal_text,
    integer_text,
    iso_date_text,
    long_date_text,
    money_text,
    percent_text,
    truncated_text,
)
from tillcards.operators.products import quantity_column
from tillcards.settings import Settings

STORE = "store"
EMPLOYEE = "employee"


class Metric(NamedTuple):
    """A card metric: its scorecard column name (without period suffix), label and formatter."""

    name: str
    label: str
    text: Callable[[str], Column]


@dataclass(frozen=True)
class CardLayout:
    """Layout definition for a card type.

    Attributes:
        kind: 'store' or 'employee'.
        title: The card's heading.
        key: Builds the key expression used to publish and send a scorecard row's card.
        precedence: Ordering columns for deduplication. The highest row per key is kept.
        date_text: Formats the report date.
        details: Name columns stored alongside the HTML in the card table.
        header: Maps each header label to the column it displays.
        sections: Maps each section title to its metrics.
    """

    kind: str
    title: str
    key: Callable[[], Column]
    precedence: Sequence[str]
    date_text: Callable[[str], Column]
    details: Sequence[str]
    header: Mapping[str, str]
    sections: Mapping[str, Sequence[Metric]]

    @property
    def metrics(self) -> list[Metric]:
        """All metrics in display order."""
        return [metric for section in self.sections.values() for metric in section]


def store_card_key() -> Column:
    """Return the branch name, falling back to the store code if it is null or empty."""
    return coalesce(null_if_empty("branch"), integer_text("store"))


def employee_card_key() -> Column:
    """Return the employee code without padding, leaving non-numeric codes unchanged."""
    return normalize_code("empcode")


def build_store_layout(settings: Settings) -> CardLayout:
    """Build the store card layout, including one metric per tracked product."""
    return CardLayout(
        kind=STORE,
        title="Store scorecard",
        key=store_card_key,
        precedence=(
            "store",
            "store_entry",
            "daytargetmultiplier",
            "offertarget",
            "otctarget",
        ),
        date_text=long_date_text,
        details=("branch", "asms"),
        header={
            "Date": "date_text",
            "Store": "branch",
            "Manager": "asms",
            "Code": "store",
        },
        sections={
            "Sales": [
                Metric("amount", "Value", money_text),
                Metric("billnumber", "Bills", integer_text),
                Metric("aov", "Value per bill", integer_text),
                Metric("daytargetmultiplier", "Target", money_text),
                Metric("achievement", "Target reached", percent_text),
                Metric("salesdelta", "Short of target", money_text),
                Metric("asp", "Value per unit", decimal_text),
                Metric("basketsize", "Units per bill", decimal_text),
            ],
            "Generic": [
                Metric("gensale", "Generic value", money_text),
                Metric("genericcontri", "Generic share", percent_text),
            ],
            "New customer": [
                Metric("newcustsale", "New customer value", money_text),
                Metric("newcustbill", "New customer bills", integer_text),
                Metric("newcustcontri", "New customer share", percent_text),
            ],
            "Offer": [
                Metric("offerqty", "Offer units", integer_text),
                Metric("offertarget", "Offer target", integer_text),
                Metric("offersale", "Offer value", money_text),
                Metric("offercontri", "Offer share", percent_text),
            ],
            "OTC": [
                Metric("otcqty", "OTC units", integer_text),
                Metric("otctarget", "OTC target", integer_text),
                Metric("otcsale", "OTC value", money_text),
                Metric("otccontri", "OTC share", percent_text),
            ],
            "Tracked products": [
                Metric(
                    quantity_column(code), settings.product_label(code), integer_text
                )
                for code in settings.tracked_products
            ],
        },
    )


EMPLOYEE_LAYOUT = CardLayout(
    kind=EMPLOYEE,
    title="Employee scorecard",
    key=employee_card_key,
    precedence=("store", "empcode", "store_entry"),
    date_text=iso_date_text,
    details=("empname", "branch", "asms"),
    header={
        "Date": "date_text",
        "Employee": "empname",
        "Code": "card_key",
        "Manager": "asms",
        "Store": "branch",
    },
    sections={
        "Sales": [
            Metric("amount", "Value", money_text),
            Metric("billnumber", "Bills", integer_text),
            Metric("aov", "Value per bill", integer_text),
            Metric("asp", "Value per unit", truncated_text),
            Metric("basketsize", "Units per bill", truncated_text),
        ],
        "Generic": [Metric("gensale", "Generic value", money_text)],
        "Offer": [
            Metric("offerqty", "Offer units", integer_text),
            Metric("offersale", "Offer value", money_text),
        ],
        "OTC": [
            Metric("otcqty", "OTC units", integer_text),
            Metric("otcsale", "OTC value", money_text),
        ],
    },
)
