"""Writes an immutable snapshot of store totals as of each morning's cutoff."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    dayofmonth,
    explode,
    expr,
    greatest,
    lit,
)

from tillcards.functions.dates import month_start
from tillcards.functions.numbers import sums
from tillcards.operators.period_totals import TO_DATE_PERIODS, period_columns
from tillcards.operators.sales import STORE_DAY_KEYS, clean_sales
from tillcards.periods import DAY, PERIOD_SUFFIXES, Span, first_of_month
from tillcards.session import resolve_output_dir
from tillcards.sinks.keyed_table import KeyedTable, add
from tillcards.sources.warehouse import Source
from tillcards.streaming.base import StreamJob

DEFAULT_CUTOFF_TIME = time(6)


class MorningReports(StreamJob):
    """Computes store totals per report date from rows loaded before `cutoff_time` the next day.

    The ledger aggregates sales by store, day and `seen_on`, the first report date to include them.
    A date closes when a row loaded at or after its cutoff arrives, so input must be ordered by
    `loaded_at`. Its report is then computed from two months of the ledger and upserted with the
    date's ordinal as the batch ID, which the table commits only once.
    """

    name = "morning_reports"
    measures = ("amount", "billnumber")
    inputs = {
        "sales_details": ("billdate", "alternatestorecode", "loaded_at", *measures)
    }
    ordered = True

    def __init__(
        self, spark: SparkSession, output: str, cutoff_time: time = DEFAULT_CUTOFF_TIME
    ) -> None:
        super().__init__(spark, output)
        ledger_schema = "billdate date, store bigint, seen_on date, amount bigint, billnumber bigint"
        keys = [*STORE_DAY_KEYS, "seen_on"]
        self.ledger = KeyedTable(
            spark, f"{self.folder}/ledger", ledger_schema, keys, "billdate"
        )
        totals_ddl = ", ".join(
            f"{name} bigint" for name in period_columns(self.measures)
        )
        report_schema = f"report_date date, store bigint, {totals_ddl}"
        keys = ["report_date", "store"]
        self.reports = KeyedTable(
            spark, f"{self.folder}/reports", report_schema, keys, "report_date"
        )
        self.delay = datetime.combine(date.min, cutoff_time) - datetime.min

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        first_open_date = (col("loaded_at") - lit(self.delay)).cast("date")
        sales = clean_sales(streams["sales_details"], self.measures)
        return sales.withColumn("first_open", first_open_date)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        seen_on = greatest("billdate", "first_open").alias("seen_on")
        entries = batch.groupBy(*STORE_DAY_KEYS, seen_on).agg(*sums(self.measures))
        self.ledger.merge(batch_id, entries, dict.fromkeys(self.measures, add))
        (first_open_date,) = batch.agg(F.max("first_open")).first()
        if first_open_date:
            self.close(first_open_date - DAY)

    def close(self, end_date: date = date.max) -> None:
        """Finalize reports for open dates through `end_date` (by default, all remaining dates)."""
        last_closed_ordinal = self.reports.last_batch()
        if end_date.toordinal() <= last_closed_ordinal:
            return
        dates = Span(
            (
                date.fromordinal(last_closed_ordinal + 1)
                if last_closed_ordinal > 0
                else None
            ),
            end_date,
        )
        lookback_start = first_of_month(dates.start, -1) if dates.start else date.min
        entries = self.ledger.read_since(str(lookback_start)).filter(
            col("seen_on") <= end_date
        )
        self.reports.upsert(end_date.toordinal(), self._reports(entries, dates))

    def result(self) -> DataFrame:
        return self.reports.read()

    def _reports(self, entries: DataFrame, dates: Span) -> DataFrame:
        """Compute each store's period totals for the report dates in `dates`.

        Each ledger entry is exploded into its own month (MTD) and the next (LMTD), and counts
        toward the running totals from its first eligible report date.
        """
        report_month = add_months(month_start("billdate"), col("later"))
        aligned_date = date_add(report_month, dayofmonth("billdate") - 1)
        exploded_entries = entries.withColumn(
            "later", explode(lit([0, 1]))
        ).withColumns(
            {"month": report_month, "report_date": greatest("seen_on", aligned_date)}
        )
        window_sql = "PARTITION BY store, month ORDER BY report_date"
        running_totals = {
            name
            + PERIOD_SUFFIXES[period]: expr(
                f"sum(if(later = {month_offset}, {name}, 0)) OVER ({window_sql})"
            )
            for month_offset, period in enumerate(TO_DATE_PERIODS)
            for name in self.measures
        }
        on_time_rows = exploded_entries.withColumns(running_totals).filter(
            "report_date = billdate AND amount > 0"
        )
        return on_time_rows.filter(dates.holds("report_date"))


def stream_morning_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
    cutoff_time: time = DEFAULT_CUTOFF_TIME,
) -> DataFrame:
    """Snapshot store totals as of each morning's cutoff. Late rows never change a closed date.

    A historical replay is bounded, so all remaining dates are closed when it ends. An inbox is
    unbounded, so its latest dates stay open for the next run.
    """
    job = MorningReports(spark, resolve_output_dir(spark, output), cutoff_time)
    job.run(source, inbox)
    if not inbox:
        job.close()
    return job.result()
