"""The three reporting periods (day, month to date, last month to date) and their date ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column

from tillcards.functions import ColumnOrName, as_column

DAY = timedelta(days=1)

# Scorecard column suffix for each period.
PERIOD_SUFFIXES = {"day": "", "mtd": "_mtd", "lmtd": "_lmtd"}


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month that is `month_offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Span:
    """An inclusive date range. A bound of None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def month_of(cls, day: date, month_offset: int = 0) -> Span:
        """Return the full calendar month that is `month_offset` months after `day`."""
        return cls(
            first_of_month(day, month_offset),
            first_of_month(day, month_offset + 1) - DAY,
        )

    def __contains__(self, day: date) -> bool:
        return (self.start or day) <= day <= (self.end or day)

    def holds(self, day: ColumnOrName) -> Column:
        """Return a predicate for dates in the range, using plain comparisons to allow pushdown."""
        day = as_column(day)
        if self.start is None:
            return day.isNotNull() if self.end is None else day <= self.end
        if self.end is None:
            return day >= self.start
        return (
            day == self.start
            if self.start == self.end
            else day.between(self.start, self.end)
        )

    def days(self) -> list[date]:
        """Return every date in the range. Both bounds must be set."""
        return [
            self.start + DAY * offset
            for offset in range((self.end - self.start).days + 1)
        ]


@dataclass(frozen=True)
class ReportPeriods:
    """Date ranges relative to a report date."""

    report_date: date

    @property
    def day(self) -> Span:
        """The report date as a single-day range."""
        return Span(self.report_date, self.report_date)

    @property
    def mtd(self) -> Span:
        """The month to date."""
        return Span(self.this_month.start, self.report_date)

    @property
    def lmtd(self) -> Span:
        """Last month up to the same day of the month, capped at month end."""
        month = self.last_month
        return Span(
            month.start, min(month.start + DAY * (self.report_date.day - 1), month.end)
        )

    @property
    def last_month(self) -> Span:
        """The calendar month before the report month."""
        return Span.month_of(self.report_date, -1)

    @property
    def this_month(self) -> Span:
        """The calendar month containing the report date."""
        return Span.month_of(self.report_date)

    @property
    def next_month(self) -> Span:
        """The calendar month after the report month."""
        return Span.month_of(self.report_date, 1)

    @property
    def by_name(self) -> dict[str, Span]:
        """The three reporting periods, keyed by the names in `PERIOD_SUFFIXES`."""
        return {"day": self.day, "mtd": self.mtd, "lmtd": self.lmtd}
