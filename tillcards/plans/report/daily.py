"""Daily pipeline: read seven warehouse tables, publish cards and queue messages in the outbox."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from tillcards.operators.card_layouts import (
    EMPLOYEE_LAYOUT,
    CardLayout,
    build_store_layout,
)
from tillcards.operators.cards import SUMMARY_COLUMNS, render_cards
from tillcards.operators.recipients import build_messages
from tillcards.periods import DAY
from tillcards.plans.inputs import Inputs
from tillcards.plans.report.cards import employee_candidates, store_candidates
from tillcards.plans.report.delivery import recipient_directory
from tillcards.plans.report.scorecards import (
    employee_rows,
    compute_employee_totals,
    store_rows,
    compute_store_sums,
)
from tillcards.session import (
    drop_temp_tables,
    resolve_output_dir,
    materialize_temp_table,
    run_concurrently,
)
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sinks.cards import (
    publish,
    published_cards,
    save_cards,
    read_stored_cards,
)
from tillcards.sinks.outbox import queue_messages, read_outbox
from tillcards.sinks.site import release_site, site_files
from tillcards.sinks.tables import replace_report_date, write_table
from tillcards.sources.warehouse import Source, Warehouse

logger = logging.getLogger(__name__)

RECIPIENTS = "recipients"

SumsTransform = Callable[[Inputs, Settings, DataFrame], DataFrame]


class Stage(StrEnum):
    """The stages of a daily run, in execution order."""

    STORES = "stores"
    EMPLOYEES = "employees"
    PUBLISH = "publish"
    SITE = "site"
    OUTBOX = "outbox"


class StaleCardsError(RuntimeError):
    """Raised when a resumed run finds cards from a different report date."""


def run_daily_report(
    spark: SparkSession,
    run_date: date,
    source: Source,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    start_at: Stage = Stage.STORES,
    stop_after: Stage = Stage.OUTBOX,
    site: bool = False,
) -> DataFrame | None:
    """Build the report for the day before `run_date`, publish the cards and queue their messages.

    Every stage overwrites its previous output, so a failed run is safe to retry. Published cards
    are updated only after both reports are complete, and messages are queued last so that they
    never link to an unpublished card.

    Args:
        start_at: The stage to resume from, reusing the output of earlier stages.
        stop_after: The last stage to run, e.g. to review the cards before notifying recipients.
        site: Whether to also release the cards as static files in `<output>/site` for web hosting.

    Returns:
        One row per card or recipient, whose `status` is 'queued', 'no_card' or 'no_recipient'.
        None if the run stopped before the outbox stage.
    """
    site = site or Stage.SITE in (start_at, stop_after)
    stage_order = [stage for stage in Stage if site or stage != Stage.SITE]
    stages = stage_order[
        stage_order.index(start_at) : stage_order.index(stop_after) + 1
    ]
    if not stages:
        raise ValueError(f"Stage '{start_at}' comes after stage '{stop_after}'")
    settings = settings.on(run_date - DAY)

    with _log_step("input check", settings.report_date):
        run = _DailyRun(
            spark, source, output, settings, resumed=start_at != Stage.STORES
        )
        if site and start_at == Stage.OUTBOX:
            run.check_site()
    for stage in stages:
        with _log_step(stage, settings.report_date):
            run.do(stage)
    return run.summary() if stop_after == Stage.OUTBOX else None


def daily_report_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Run the full daily job for `settings.report_date`; see `run_daily_report`."""
    run_date = settings.report_date + DAY
    return run_daily_report(
        spark, run_date, source, resolve_output_dir(spark, output), settings
    )


def queued_figures(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Run the daily job and return each queued message with its card's summary metrics.

    Use this to preview what each recipient will receive, e.g. when onboarding a new warehouse.
    """
    output = resolve_output_dir(spark, output)
    daily_report_run(spark, source, settings, output)
    messages = read_outbox(spark, output).filter(
        col("report_date") == settings.report_date
    )
    return messages.join(
        published_cards(spark, output), ["report_date", "card_key"]
    ).select("report_date", "card_key", "phone", "kind", "store", *SUMMARY_COLUMNS)


class _DailyRun:
    """Executes the pipeline stages, which share results only through the output directory."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        settings: Settings,
        resumed: bool,
    ) -> None:
        self._spark = spark
        self._tables = Warehouse(spark, source).checked()
        self._inputs = Inputs.for_report(spark, self._tables, settings)
        self._output = output
        self._settings = settings
        self._resumed = resumed

    def do(self, stage: Stage) -> None:
        spark = self._spark
        inputs = self._inputs
        output = self._output
        settings = self._settings
        match stage:
            case Stage.STORES:
                totals = compute_store_sums(inputs, settings)
                self._write_report(
                    totals, store_rows, store_candidates, build_store_layout(settings)
                )
            case Stage.EMPLOYEES:
                totals = compute_employee_totals(inputs, settings)
                self._write_report(
                    totals, employee_rows, employee_candidates, EMPLOYEE_LAYOUT
                )
            case Stage.PUBLISH:
                publish(self._of_this_run(read_stored_cards(spark, output)), output)
            case Stage.SITE:
                cards = self._of_this_run(published_cards(spark, output))
                release_site(cards, output, settings.card_base_url)
            case Stage.OUTBOX:
                cards = self._of_this_run(published_cards(spark, output))
                write_table(
                    recipient_directory(spark, self._tables, settings),
                    output,
                    RECIPIENTS,
                )
                messages = build_messages(self._phones(), cards, settings)
                queue_messages(messages, output, settings.report_date)

    def check_site(self) -> None:
        self._of_this_run(site_files(self._spark, self._output))

    def summary(self) -> DataFrame:
        status = (
            when(isnull("kind"), "no_card")
            .when(isnull("phone"), "no_recipient")
            .otherwise("queued")
        )
        cards = published_cards(self._spark, self._output)
        return cards.join(self._phones(), "card_key", "full").select(
            lit(self._settings.report_date).alias("report_date"),
            "card_key",
            "kind",
            "store",
            "amount",
            "phone",
            status.alias("status"),
        )

    def _write_report(
        self,
        totals: DataFrame,
        build_scorecard: SumsTransform,
        build_candidates: SumsTransform,
        layout: CardLayout,
    ) -> None:
        """Write the cards and, for traceability, the full scorecard under its report date.

        Both use the same materialized totals. The cards need only the rows from `build_candidates`.
        """
        inputs = self._inputs
        output = self._output
        settings = self._settings
        materialized_totals = materialize_temp_table(totals)

        def write_scorecard() -> None:
            scorecard = build_scorecard(inputs, settings, materialized_totals)
            replace_report_date(
                scorecard, output, f"{layout.kind}_scorecard", settings.report_date
            )

        def write_cards() -> None:
            cards = render_cards(
                build_candidates(inputs, settings, materialized_totals), layout
            )
            save_cards(cards, output, layout.kind)

        run_concurrently(self._spark, write_scorecard, write_cards)
        drop_temp_tables(materialized_totals)

    def _phones(self) -> DataFrame:
        reader = self._spark.read.schema("card_key string, phone string")
        return reader.parquet(f"{self._output}/{RECIPIENTS}")

    def _of_this_run(self, cards: DataFrame) -> DataFrame:
        report_date = self._settings.report_date
        if (
            self._resumed
            and not cards.filter(col("report_date") != report_date).isEmpty()
        ):
            raise StaleCardsError(
                f"The cards in {self._output} are not those of {report_date}"
            )
        return cards


@contextmanager
def _log_step(step: str, report_date: date) -> Iterator[None]:
    logger.info("Report of %s: %s", report_date, step)
    try:
        yield
    except Exception:
        logger.exception("Report of %s failed at: %s", report_date, step)
        raise
