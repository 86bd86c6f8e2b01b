"""Test the daily run and message dispatch, including failure handling, via Python and the CLI."""

from __future__ import annotations

import json
import os
import time
from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.compare import rows
from tests.warehouses import make_sale
from tillcards import catalog
from tillcards.cli import main
from tillcards.plans.report.cards import store_cards
from tillcards.plans.report.daily import Stage, StaleCardsError, run_daily_report
from tillcards.plans.report.delivery import message_outbox, recipient_directory
from tillcards.settings import Settings
from tillcards.sinks.cards import fetch_card, published_cards
from tillcards.sinks.dispatch import dispatch, send_log
from tillcards.sinks.outbox import queue_messages, read_outbox
from tillcards.sinks.senders import API_KEY_VARIABLE, make_gateway_sender
from tillcards.sources.schemas import MissingColumnError

DAY_BEFORE, REPORT_DATE, RUN_DATE = (date(2024, 3, day) for day in (14, 15, 16))

CHAIN_TABLES = {
    "sales_details": [
        make_sale("2024-03-15", 1, "107_a", 100),
        make_sale("2024-03-15", 1, "108_b", 20),
        make_sale("2024-03-14", 2, "109_c", 5),
    ],
    "target_till_dec": [("2024-03-15", 1, 200), ("2024-03-14", 2, 200)],
    "store_master": [
        (1, "1", "North", None, 2025550101),
        (2, "2", "South", None, 2025550102),
    ],
    "employeedata": [(1, "107", "Robin", 2025550107)],
}


@pytest.fixture(scope="module")
def chain(warehouse):
    return warehouse(**CHAIN_TABLES)


def test_run_resumes_from_failed_outbox_stage(spark, chain, output, caplog):
    with patch(
        "tillcards.plans.report.daily.queue_messages", side_effect=OSError("disk full")
    ):
        with pytest.raises(OSError, match="disk full"):
            run_daily_report(spark, RUN_DATE, chain, output)
    assert "Report of 2024-03-15 failed at: outbox" in caplog.text
    assert rows(published_cards(spark, output), "card_key") == [
        ("107",),
        ("108",),
        ("North",),
    ]

    for stage in (Stage.PUBLISH, Stage.OUTBOX):
        with pytest.raises(StaleCardsError):
            run_daily_report(spark, REPORT_DATE, chain, output, start_at=stage)

    summary_df = run_daily_report(spark, RUN_DATE, chain, output, start_at=Stage.OUTBOX)
    assert rows(summary_df.drop("report_date")) == [
        ("107", "employee", 1, 100, "2025550107", "queued"),
        ("108", "employee", 1, 20, None, "no_recipient"),
        ("North", "store", 1, 120, "2025550101", "queued"),
        ("South", None, None, None, "2025550102", "no_card"),
    ]
    queued = rows(read_outbox(spark, output), "report_date", "card_key")
    assert queued == [(REPORT_DATE, "107"), (REPORT_DATE, "North")]


@pytest.mark.parametrize("write", ["replace_report_date", "save_cards"])
def test_nothing_is_published_if_either_table_write_fails(spark, chain, output, write):
    with patch(
        f"tillcards.plans.report.daily.{write}", side_effect=OSError("disk full")
    ):
        with pytest.raises(OSError, match="disk full"):
            run_daily_report(spark, RUN_DATE, chain, output)
    (other_table,) = Path(output).iterdir()
    assert other_table.name.startswith("store_") and any(other_table.rglob("_SUCCESS"))


def test_missing_column_fails_run_before_any_write(spark, warehouse, output):
    source = warehouse(**CHAIN_TABLES)
    path = f"{source}/employeedata.parquet"
    pq.write_table(pq.read_table(path).drop_columns("wtspnumber"), path)
    with pytest.raises(MissingColumnError, match="wtspnumber"):
        run_daily_report(spark, RUN_DATE, source, output)
    assert not Path(output).exists()


def test_duplicate_keys_produce_same_card_and_split_scorecard_across_files(
    spark, warehouse, output
):
    duplicate_ids = range(100)
    source = warehouse(
        sales_details=[make_sale()],
        target_till_dec=[("2024-03-15", 1, n // 10) for n in duplicate_ids],
        offer_otc_target=[("2024-03-15", 1, 0, n // 10, 5) for n in duplicate_ids],
        store_master=[(n, "1", "North", f"Manager {n}") for n in duplicate_ids],
    )
    run_daily_report(spark, RUN_DATE, source, output)
    assert fetch_card(spark, output, "North") == store_cards(spark, source).first().html
    files = Path(output, "store_scorecard").glob("*/part-*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == 1_000_000 and max(row_counts) < 400_000


def test_rerun_overwrites_its_date_partition_even_with_no_messages(
    spark, chain, warehouse, output
):
    message_outbox(spark, chain, Settings(report_date=DAY_BEFORE), output)
    message_outbox(spark, chain, output=output)
    message_outbox(spark, warehouse(), output=output)
    assert rows(read_outbox(spark, output), "report_date", "card_key") == [
        (DAY_BEFORE, "South")
    ]


def test_recipient_directory_prefers_latest_record_alias_and_employee(spark, warehouse):
    source = warehouse(
        store_master=[
            (2, "1", "North"),
            (1, "1", "North", None, 11),
            (3, "2", "100", None, 22),
        ],
        employeedata=[
            (1, "100", None, 33),
            (2, "X", None, 44),
            (3, "7", None, 55),
            (4, ""),
        ],
    )
    settings = Settings(fallback_phone="999", code_aliases={"X": "7", "absent": "8"})
    assert rows(recipient_directory(spark, source, settings)) == [
        ("100", "employee", "33"),
        ("7", "employee", "44"),
        ("North", "store", "999"),
        ("X", "employee", "44"),
    ]


def test_dispatch_retries_only_failures_with_same_message_id(
    spark, chain, output, tmp_path
):
    calls_path = tmp_path / "calls"

    def flaky_sender(payload: str, message_id: str) -> None:
        phone = json.loads(payload)["destination"]
        with calls_path.open("a") as file:
            file.write(f"{phone} {message_id}\n")
        if phone == "2025550101" and calls_path.read_text().count(phone) == 1:
            raise TimeoutError

    def get_send_statuses() -> list[tuple]:
        return rows(send_log(spark, output, REPORT_DATE).drop("report_date", "phone"))

    message_outbox(spark, chain, output=output)
    dispatch(spark, output, REPORT_DATE, flaky_sender, at_once=1)
    assert get_send_statuses() == [
        ("107", "sent", 1, None),
        ("North", "failed", 1, "TimeoutError: "),
    ]
    for _ in range(2):
        dispatch(spark, output, REPORT_DATE, flaky_sender, at_once=1)
    assert get_send_statuses() == [("107", "sent", 1, None), ("North", "sent", 2, None)]
    first_call, retry_call, other_call = sorted(calls_path.read_text().splitlines())
    assert first_call == retry_call and first_call.split()[1] != other_call.split()[1]


def test_dispatch_resends_at_most_one_batch_after_worker_crash(spark, output, tmp_path):
    log_dir = Path(output, "send_log")
    calls_path = tmp_path / "calls"
    crash_marker = tmp_path / "died"

    def crash_after_other_batches_are_logged(payload: str, message_id: str) -> None:
        with calls_path.open("a") as file:
            file.write(f"{payload}\n")
        if payload == "124" and not crash_marker.exists():
            for _ in range(300):
                if (
                    sum(
                        pq.read_metadata(path).num_rows
                        for path in log_dir.glob("*/part-*")
                    )
                    == 30
                ):
                    break
                time.sleep(0.1)
            crash_marker.touch()
            os._exit(1)

    columns = "string(id) AS card_key", "string(id) AS payload", "true AS has_card"
    queue_messages(spark.range(100, 140).selectExpr(*columns), output, REPORT_DATE)
    with pytest.raises(Exception, match="Python worker exited"):
        dispatch(
            spark,
            output,
            REPORT_DATE,
            crash_after_other_batches_are_logged,
            part_size=10,
        )
    assert send_log(spark, output, REPORT_DATE).count() == 30
    dispatch(
        spark, output, REPORT_DATE, crash_after_other_batches_are_logged, part_size=10
    )
    assert rows(send_log(spark, output, REPORT_DATE), "status") == [("sent",)] * 40
    resent_keys = {
        int(key)
        for key, count in Counter(calls_path.read_text().split()).items()
        if count > 1
    }
    assert 124 in resent_keys and resent_keys <= {*range(120, 130)}


def test_gateway_sender_adds_api_key_and_rejects_plain_http(monkeypatch):
    # Use a dummy API key and mock urlopen so no request is sent.
    monkeypatch.setenv(API_KEY_VARIABLE, "made-up")
    with patch("urllib.request.urlopen") as urlopen:
        make_gateway_sender("https://gateway.example.com")(
            '{"destination": "2025550101"}', "id-1"
        )
    (request,) = urlopen.call_args.args
    assert json.loads(request.data) == {
        "destination": "2025550101",
        "apiKey": "made-up",
    }
    assert (request.get_method(), request.get_header("Idempotency-key")) == (
        "POST",
        "id-1",
    )
    with pytest.raises(ValueError, match="https"):
        make_gateway_sender("http://gateway.example.com")


def test_cli_daily_workflow_end_to_end(spark, chain, output, tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    unrelated_file = Path(output, "notes.txt")
    settings_path.write_text('card_base_url = "https://example.org/cards"')
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("not written by the run")
    output_args = ["--output", output]

    main(
        [
            "daily",
            "--source",
            chain,
            "--run-date=2024-03-16",
            f"--settings={settings_path}",
            *output_args,
        ]
    )
    assert "queued|    2" in capsys.readouterr().out and unrelated_file.exists()
    assert ("https://example.org/cards/North.html",) in rows(
        read_outbox(spark, output), "url"
    )

    main(["export", *output_args])
    main(["card", "107", *output_args])
    assert capsys.readouterr().out == Path(output, "site", "107.html").read_text()
    with pytest.raises(SystemExit, match="South"):
        main(["card", "South", *output_args])

    # Any function that accepts two strings works as a stub sender that always succeeds.
    main(
        [
            "send",
            "--report-date=2024-03-15",
            "--sender=operator:concat",
            "--at-once=1",
            *output_args,
        ]
    )
    assert "sent|    2" in capsys.readouterr().out


def test_cli_runs_and_lists_catalog_jobs(spark, chain, output, capsys):
    job_args = [
        "job",
        "agg_employee_day",
        "--source",
        chain,
        "--report-date=2024-03-14",
    ]
    main([*job_args, "--save", output])
    assert rows(spark.read.parquet(output), "empcode", "amount") == [("109", 5)]
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *catalog.jobs()
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["store_day_sales", "--first-date=2024-03-01"], "takes no dates"),
        (["store_day_sales", "--output=somewhere"], "takes no output"),
        (["stream_sales_dedup", "--inbox=somewhere"], "needs --output"),
    ],
)
def test_cli_rejects_options_with_no_effect(chain, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["job", *arguments, "--source", chain])
