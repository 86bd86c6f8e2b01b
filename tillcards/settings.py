"""Business configuration for a run."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from pathlib import Path

from tillcards.periods import ReportPeriods


@dataclass(frozen=True)
class Settings:
    """Job configuration, excluding the tables that a job reads and writes.

    Attributes:
        report_date: Trading day to report on. Jobs never read the system clock, and the default is
            only an example, so set it for every production run, as the CLI does.
        tracked_products: Codes of the products that get a row on every store card.
        product_labels: Display labels for tracked products. Unlabelled products show their code.
        store_cutoff: Only staff of stores with a code below this get an employee report.
        code_aliases: Mapping from employee codes in the master data to those used by the tills.
        fallback_phone: Phone number used for recipients who have none.
        campaign: The message template that the messaging gateway should use.
        card_base_url: Base URL from which published cards are served.
    """

    report_date: date = date(2024, 3, 15)
    tracked_products: tuple[int, ...] = (19233, 19343, 19344, 19345, 19346)
    product_labels: Mapping[int, str] = field(default_factory=dict)
    store_cutoff: int = 100
    code_aliases: Mapping[str, str] = field(default_factory=lambda: {"E107": "107"})
    fallback_phone: str = "2025550199"
    campaign: str = "daily_scorecard"
    card_base_url: str = "https://cards.example.com/"

    def __post_init__(self) -> None:
        codes = self.tracked_products
        valid_codes = {code for code in codes if isinstance(code, int) and code >= 0}
        if not codes or len(valid_codes) < len(codes):
            raise ValueError(
                f"tracked_products needs distinct codes of 0 or more, got {codes}"
            )

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Read settings from a TOML file whose keys are the attribute names."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if "tracked_products" in values:
            values["tracked_products"] = tuple(values["tracked_products"])
        labels = values.pop("product_labels", {})
        return cls(
            product_labels={int(code): label for code, label in labels.items()},
            **values,
        )

    @property
    def periods(self) -> ReportPeriods:
        """The day, month-to-date and last-month-to-date periods for the report date."""
        return ReportPeriods(self.report_date)

    def product_label(self, code: int) -> str:
        """Return the display label for a tracked product."""
        return self.product_labels.get(code, f"Product {code}")

    def on(self, report_date: date) -> Settings:
        """Return a copy of these settings with the given report date."""
        return replace(self, report_date=report_date)


DEFAULT_SETTINGS = Settings()
