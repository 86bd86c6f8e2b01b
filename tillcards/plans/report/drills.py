"""Smoke tests for idempotent reruns and restart recovery.

Each runs the production jobs repeatedly into one new directory and returns the final output. Use
them to validate a new cluster or file system before deploying the daily run to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillcards.operators.cards import extract_card_date
from tillcards.periods import DAY
from tillcards.plans.report.cards import build_and_publish_cards
from tillcards.plans.report.daily import Stage, run_daily_report
from tillcards.plans.report.delivery import message_outbox
from tillcards.session import resolve_output_dir
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sinks.cards import build_manifest, published_cards
from tillcards.sinks.dispatch import dispatch, send_log
from tillcards.sinks.filesystem import require_empty
from tillcards.sinks.outbox import read_outbox
from tillcards.sinks.senders import Sender, make_dry_run_sender
from tillcards.sinks.site import site_files
from tillcards.sources.warehouse import Source, Warehouse


def publish_cards(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish cards for the previous day, then for the report date, and return the manifest.

    The manifest must not contain any cards from the previous day.
    """
    tables = Warehouse(spark, source).checked()
    output = _require_empty_output(spark, output)
    for report_date in (settings.report_date - DAY, settings.report_date):
        build_and_publish_cards(spark, tables, settings.on(report_date), output)
    return build_manifest(published_cards(spark, output), settings.card_base_url)


def daily_run_restart(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Run two consecutive days, with a restart and a rerun on the second, and return the outbox.

    The second day's first run stops between publishing and queueing; it is then resumed and rerun
    in full. The outbox must contain each day's messages exactly once, and `still_published` must
    be true only for the second day's card keys.
    """
    tables = Warehouse(spark, source).checked()
    output = _require_empty_output(spark, output)
    run_date = settings.report_date + DAY

    run_daily_report(spark, run_date - DAY, tables, output, settings)
    run_daily_report(
        spark, run_date, tables, output, settings, stop_after=Stage.PUBLISH
    )
    run_daily_report(spark, run_date, tables, output, settings, start_at=Stage.OUTBOX)
    run_daily_report(spark, run_date, tables, output, settings)

    published = published_cards(spark, output).select("card_key", "kind")
    still_published = col("kind").isNotNull().alias("still_published")
    messages = read_outbox(spark, output).join(published, "card_key", "left")
    return messages.select("report_date", "card_key", "phone", "url", still_published)


def daily_site_release(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Release one site for the previous day, then twice for the report date, and list its files.

    Each file must show the report date in `date_text`, and each queued link must resolve to a file.
    `queued` indicates whether the report date's outbox links to the file.
    """
    tables = Warehouse(spark, source).checked()
    output = _require_empty_output(spark, output)
    run_date = settings.report_date + DAY
    for day in (run_date - DAY, run_date, run_date):
        run_daily_report(spark, day, tables, output, settings, site=True)

    messages = read_outbox(spark, output).filter(
        col("report_date") == settings.report_date
    )
    return (
        site_files(spark, output, read_content=True)
        .withColumn("date_text", extract_card_date("html"))
        .drop("html")
        .join(messages.select("url", lit(True).alias("queued")), "url", "left")
        .fillna(False, ["queued"])
        .select(
            *("card_key", "kind", "store", "url"),
            *("renamed", "stored_as", "size_bytes", "date_text", "queued"),
        )
    )


def outbox_dispatch(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    sender: Sender | None = None,
    runs: int = 2,
) -> DataFrame:
    """Queue the day's messages, dispatch them `runs` times, and return the send log.

    Later runs must retry only failed messages. Without a `sender`, nothing is sent:
    the dry-run sender only validates each destination.
    """
    output = _require_empty_output(spark, output)
    sender = sender or make_dry_run_sender(settings.fallback_phone)
    message_outbox(spark, source, settings, output)
    for _ in range(runs):
        dispatch(spark, output, settings.report_date, sender)
    return send_log(spark, output, settings.report_date)


def _require_empty_output(spark: SparkSession, output: str | None) -> str:
    """Return the output directory, which must be empty.

    In a production directory, a smoke test would publish stale cards and log unsent messages.
    """
    return require_empty(spark, resolve_output_dir(spark, output))
