"""Command-line interface. Failures exit with a non-zero status so the scheduler can detect them."""

from __future__ import annotations

import argparse
import logging
import pkgutil
import tomllib
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from tillcards import catalog
from tillcards.periods import DAY, Span
from tillcards.plans.report.daily import Stage, run_daily_report
from tillcards.session import build_session
from tillcards.settings import Settings
from tillcards.sinks.cards import fetch_card, published_cards
from tillcards.sinks.dispatch import (
    MAX_CONCURRENT_SENDS,
    MESSAGES_PER_PARTITION,
    dispatch,
    send_log,
)
from tillcards.sinks.senders import API_KEY_VARIABLE, make_gateway_sender
from tillcards.sinks.site import release_site
from tillcards.sources.jdbc import JdbcSource
from tillcards.sources.warehouse import Source

SOURCE_HELP = (
    "a folder of Parquet tables, catalog:<database>, or a .toml file of JDBC settings"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcards").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillcards", description="Daily retail scorecards on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    daily = subparsers.add_parser(
        "daily", help="make, publish and queue yesterday's cards"
    )
    daily.add_argument("--source", required=True, help=SOURCE_HELP)
    daily.add_argument(
        "--output", required=True, help="the folder for cards and the outbox"
    )
    daily.add_argument("--run-date", type=date.fromisoformat, help="default: today")
    daily.add_argument("--settings", help="a TOML file of business settings")
    stage_kwargs = {"type": Stage, "choices": list(Stage)}
    daily.add_argument(
        "--start-at",
        default=Stage.STORES,
        help="go on with a stopped run",
        **stage_kwargs,
    )
    daily.add_argument(
        "--stop-after",
        default=Stage.OUTBOX,
        help="leave the rest undone",
        **stage_kwargs,
    )
    daily.add_argument(
        "--site", action="store_true", help="release the cards to <output>/site"
    )
    daily.set_defaults(command=_run_daily)

    send = subparsers.add_parser("send", help="hand the queued messages to a sender")
    send.add_argument("--output", required=True, help="the folder of the daily run")
    send.add_argument("--report-date", required=True, type=date.fromisoformat)
    sender_group = send.add_mutually_exclusive_group(required=True)
    sender_group.add_argument(
        "--gateway", help=f"an address to post to, with ${API_KEY_VARIABLE}"
    )
    sender_group.add_argument(
        "--sender", help="a function of your own, as package.module:name"
    )
    send.add_argument(
        "--part-size",
        type=int,
        default=MESSAGES_PER_PARTITION,
        help="messages per task",
    )
    send.add_argument(
        "--at-once", type=int, default=MAX_CONCURRENT_SENDS, help="threads per task"
    )
    send.set_defaults(command=_run_send)

    export = subparsers.add_parser(
        "export", help="release the published cards to <output>/site"
    )
    export.add_argument("--output", required=True, help="the folder of the daily run")
    export.add_argument("--settings", help="a TOML file of business settings")
    export.set_defaults(command=_run_export)

    card = subparsers.add_parser("card", help="print one published card")
    card.add_argument("key", help="a branch name or an employee code")
    card.add_argument("--output", required=True, help="the folder of the daily run")
    card.set_defaults(command=_print_card)

    job = subparsers.add_parser("job", help="run any one job")
    job.add_argument(
        "name", choices=catalog.jobs(), metavar="name", help="see `tillcards jobs`"
    )
    job.add_argument("--source", required=True, help=SOURCE_HELP)
    job.add_argument("--output", help="the folder for the tables that the job keeps")
    job.add_argument(
        "--report-date", type=date.fromisoformat, help="default: yesterday"
    )
    job.add_argument("--settings", help="a TOML file of business settings")
    job.add_argument(
        "--inbox", help="where a stream's files land; default: replay the source"
    )
    job.add_argument(
        "--first-date", type=date.fromisoformat, help="where a backfill starts"
    )
    job.add_argument(
        "--last-date", type=date.fromisoformat, help="where a backfill ends"
    )
    job.add_argument(
        "--save", help="a new Parquet folder for the result; default: show its top"
    )
    job.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _run_daily(options: argparse.Namespace) -> None:
    summary = run_daily_report(
        build_session(),
        options.run_date or date.today(),
        _source(options),
        options.output,
        _settings(options),
        options.start_at,
        options.stop_after,
        options.site,
    )
    if summary is not None:
        _show_statuses(summary)


def _run_send(options: argparse.Namespace) -> None:
    sender_name = options.sender
    sender = (
        pkgutil.resolve_name(sender_name)
        if sender_name
        else make_gateway_sender(options.gateway)
    )
    spark = build_session()
    dispatch(
        spark,
        options.output,
        options.report_date,
        sender,
        options.part_size,
        options.at_once,
    )
    _show_statuses(send_log(spark, options.output, options.report_date))


def _run_export(options: argparse.Namespace) -> None:
    cards = published_cards(build_session(), options.output)
    release_site(cards, options.output, _settings(options).card_base_url)


def _print_card(options: argparse.Namespace) -> None:
    html = fetch_card(build_session(), options.output, options.key)
    if html is None:
        raise SystemExit(f"No card is published under {options.key!r}")
    print(html, end="")


def _run_job(options: argparse.Namespace) -> None:
    job = catalog.jobs()[options.name]
    job_kwargs = _build_job_arguments(options, catalog.parameters(job))
    result = job(build_session(), _source(options), **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _build_job_arguments(
    options: argparse.Namespace, parameters: Sequence[str]
) -> dict[str, object]:
    """Build a job's keyword arguments from the CLI options, rejecting unsupported ones."""
    start_date = options.first_date
    end_date = options.last_date
    date_range = Span(start_date, end_date) if start_date or end_date else None
    optional_kwargs = {
        "output": options.output,
        "inbox": options.inbox,
        "dates": date_range,
    }
    job_kwargs = {name: value for name, value in optional_kwargs.items() if value}
    if unsupported := [name for name in job_kwargs if name not in parameters]:
        raise SystemExit(f"{options.name} takes no {' or '.join(unsupported)}")
    if options.inbox and not options.output:
        raise SystemExit("--inbox needs --output, where the stream keeps its progress")
    if "settings" in parameters:
        job_kwargs["settings"] = _settings(options).on(
            options.report_date or date.today() - DAY
        )
    return job_kwargs


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in catalog.jobs().items():
        print(f"{name:31}{catalog.summary(job)}")


def _show_statuses(df: DataFrame) -> None:
    df.groupBy("status").count().orderBy("status").show()


def _settings(options: argparse.Namespace) -> Settings:
    return Settings.from_toml(options.settings) if options.settings else Settings()


def _source(options: argparse.Namespace) -> Source:
    if options.source.endswith(".toml"):
        return JdbcSource(
            **tomllib.loads(Path(options.source).read_text(encoding="utf-8"))
        )
    return options.source
