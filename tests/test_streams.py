"""Tests for file-based streaming jobs, including recovery from a crash between write and commit."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import nan
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.warehouses import write_to_inbox, make_product, make_sale
from tillcards.definitions import sql_definition
from tillcards.settings import DEFAULT_SETTINGS
from tillcards.streaming.alerts import TargetAlerts
from tillcards.streaming.base import StreamJob
from tillcards.streaming.dedup import SalesDedup, stream_sales_dedup
from tillcards.streaming.directory import RecipientDirectory
from tillcards.streaming.monitors import FeedArrivals, StoreSilences
from tillcards.streaming.mornings import MorningReports
from tillcards.streaming.totals import (
    EmployeePeriods,
    StoreDayAchievement,
    stream_employee_periods,
)

DAY = date(2024, 3, 15)


@pytest.fixture
def feed(tmp_path):
    """Return a helper that runs two batches. The second is written, fails to commit and is retried."""

    def run_with_retry(job: StreamJob, first_batch: dict, second_batch: dict):
        job.catch_up(write_to_inbox(tmp_path / "inbox", **first_batch))
        inbox = write_to_inbox(tmp_path / "inbox", **second_batch)
        write_batch = job.store

        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("the machine is gone")

        with patch.object(job, "store", write_then_fail):
            with pytest.raises(StreamingQueryException, match="the machine is gone"):
                job.catch_up(inbox)
        job.catch_up(inbox)
        return job.result()

    return run_with_retry


@pytest.fixture
def targets(spark):
    """Return a daily target of 100 for each of stores 1, 2 and 3."""
    return spark.range(1, 4).selectExpr(
        f"DATE '{DAY}' billdate", "id store", "100L target"
    )


def sales(*sessions):
    return {"sales_details": sessions}


def test_far_future_date_does_not_finalize_other_days(spark, output, feed, targets):
    first_batch = sales(make_sale(amount=30), make_sale("2025-03-15", amount=1))
    second_batch = sales(make_sale(amount=20.9))
    assert rows(
        feed(StoreDayAchievement(spark, output, targets), first_batch, second_batch)
    ) == [
        (DAY, 1, 50, 2, 100, 50.0),
        (date(2025, 3, 15), 1, 1, 1, None, None),
    ]


def test_late_rows_are_aggregated_by_event_date(spark, output, feed, tmp_path):
    job = EmployeePeriods(spark, output, DEFAULT_SETTINGS)
    second_batch = sales(
        make_sale("2024-02-15", 2, amount=7),
        make_sale("2024-03-01", amount=5),
        make_sale(store=100),
    )
    feed(job, sales(make_sale(amount=30)), second_batch)
    # Both the streaming state and the output table must be recovered after the crash.
    job.catch_up(write_to_inbox(tmp_path / "inbox", **sales(make_sale(amount=1))))
    assert rows(job.result(), "amount", "amount_mtd", "amount_lmtd") == [(31, 36, 7)]


@pytest.mark.parametrize(
    "window_limit", [TargetAlerts.window_limit, 0], ids=["plain", "in blocks"]
)
def test_alert_is_emitted_once_and_never_retracted(
    spark, output, feed, targets, window_limit
):
    job = TargetAlerts(spark, output, targets)
    job.window_limit = window_limit

    def make_sale_at(store, load_time, amount):
        return make_sale(store=store, amount=amount, loaded=f"2024-03-15 {load_time}")

    # Store 3 would reach its target only if its two 10:00 rows were evaluated separately.
    first_batch = sales(
        *[
            make_sale_at(1, "09:00", 120),
            make_sale_at(1, "10:00", -120),
            make_sale_at(2, "09:00", 60),
        ],
        *[make_sale_at(3, "10:00", 150), make_sale_at(3, "10:00", -100)],
    )
    second_batch = sales(
        *[
            make_sale_at(1, "11:00", 500),
            make_sale_at(2, "11:00", 30),
            make_sale_at(2, "15:00", 10),
            make_sale_at(2, "15:01", 5),
        ],
        make_sale_at(4, "11:00", 500),
    )
    assert rows(feed(job, first_batch, second_batch)) == [
        (DAY, 1, 100, datetime(2024, 3, 15, 9), 120),
        (DAY, 2, 100, datetime(2024, 3, 15, 15), 100),
    ]


def test_drops_duplicates_regardless_of_lateness(spark, output, feed):
    def make_sessions(loaded_at):
        return [
            make_sale(None, None, None, nan, loaded_at),
            make_sale(amount=1, loaded=loaded_at, gensale=None, genqty=2),
        ]

    # This row's hash collides with the second session's because hashing skips nulls.
    colliding_sale = make_sale(amount=1, gensale=2, genqty=None)
    first_batch = sales(*make_sessions("2024-03-15") * 2)
    second_batch = sales(*make_sessions("2024-09-01"), colliding_sale)
    deduped_df = feed(SalesDedup(spark, output), first_batch, second_batch).select(
        "billdate", "amount", "gensale"
    )
    assert_same_rows(
        deduped_df.collect(), [(None, nan, None), (DAY, 1.0, None), (DAY, 1.0, 2.0)]
    )


def test_empty_inbox_produces_empty_table(spark, warehouse, output, tmp_path):
    (tmp_path / "sales_details").mkdir()
    assert stream_sales_dedup(spark, warehouse(), output, inbox=str(tmp_path)).isEmpty()


def test_stream_resumes_with_new_files_after_table_replay(spark, warehouse, output):
    stream_sales_dedup(spark, warehouse(**sales(make_sale(amount=1))), output)
    inbox = write_to_inbox(
        Path(output, SalesDedup.name, "inbox"),
        **sales(make_sale(amount=1), make_sale(amount=2)),
    )
    assert rows(stream_sales_dedup(spark, warehouse(), output, inbox), "amount") == [
        (1,),
        (2,),
    ]


def test_recipient_directory_is_independent_of_arrival_order(spark, output, feed):
    first_batch = {
        "store_master": [(9, "1", "North", None, 11)],
        "employeedata": [(1, "E107", None, 22)],
    }
    second_batch = {
        "store_master": [
            (2, "1", "North", None, 33),
            (10, "2", "107"),
            (3, "3", "South"),
        ],
        "employeedata": [(5, "107", None, 55)],
    }
    assert rows(
        feed(
            RecipientDirectory(spark, output, DEFAULT_SETTINGS),
            first_batch,
            second_batch,
        )
    ) == [
        ("107", "employee", "22", 1),
        ("E107", "employee", "22", 1),
        ("North", "store", "11", 9),
        ("South", "store", DEFAULT_SETTINGS.fallback_phone, 3),
    ]


def test_store_day_is_ready_once_both_feeds_arrive(spark, output, feed):
    noon = datetime(2024, 3, 15, 12)
    night = datetime(2024, 3, 15, 22)
    first_batch = {
        **sales(make_sale(), make_sale(store=2)),
        "offer_otc_sale": [make_product(store=3), make_product("tbd")],
    }
    second_batch = {
        **sales(make_sale(loaded="2024-03-15 09:00")),
        "offer_otc_sale": [make_product("2024-3-15", loaded=str(noon))],
    }
    assert rows(feed(FeedArrivals(spark, output), first_batch, second_batch)) == [
        (DAY, 1, 2, 1, "both", noon, night),
        (DAY, 2, 1, 0, "sales_only", None, night),
        (DAY, 3, 0, 1, "products_only", None, night),
    ]


def test_detects_load_gaps_over_48_hours_across_batches(spark, output, feed):
    def make_sale_at(store, load_time):
        return make_sale(store=store, loaded=f"2024-03-{load_time}")

    first_batch = sales(
        make_sale_at(1, "01 00:00"),
        make_sale_at(1, "03 00:00"),
        make_sale_at(2, "02 00:00"),
    )
    second_batch = sales(
        make_sale_at(1, "05 00:00:01.5"),
        make_sale_at(2, "07 00:00"),
        make_sale_at(None, "04 00:00"),
    )
    assert rows(
        feed(
            StoreSilences(spark, output, end=datetime(2024, 3, 7)),
            first_batch,
            second_batch,
        )
    ) == [
        (
            1,
            datetime(2024, 3, 3),
            datetime(2024, 3, 5, 0, 0, 1, 500_000),
            48 * 3600 + 1,
        ),
        (2, datetime(2024, 3, 2), None, 5 * 24 * 3600),
    ]


def test_load_gaps_are_independent_of_arrival_order(spark, warehouse, output, tmp_path):
    rng, start = Random(5), datetime(2024, 1, 20)
    load_times = [
        start + timedelta(hours=rng.randrange(0, 70 * 24, 4)) for _ in range(90)
    ]
    records = [
        make_sale(store=i % 3, loaded=str(load_time))
        for i, load_time in enumerate(load_times)
    ]
    job = StoreSilences(spark, output, end=datetime(2024, 4, 1))
    for batch in (records[:6], records[6:40], records[30:]):
        job.catch_up(write_to_inbox(tmp_path / "inbox", **sales(*batch)))
    source = warehouse(**sales(*records))
    assert_matches_sql(job.result(), source, sql_definition("stream_store_silences"))


def test_employee_periods_advance_without_reprocessing_files(
    spark, warehouse, output, tmp_path
):
    def ingest_and_get_totals(day: date, *sessions) -> list[tuple]:
        inbox = write_to_inbox(tmp_path / "inbox", **sales(*sessions))
        totals_df = stream_employee_periods(
            spark, warehouse(), DEFAULT_SETTINGS.on(day), output, inbox
        )
        # Corrupt the processed files so that any attempt to reread them fails.
        for file in Path(inbox).rglob("*.parquet"):
            file.write_text("read before")
        return rows(totals_df, "amount", "amount_mtd", "amount_lmtd")

    assert ingest_and_get_totals(
        DAY, make_sale(amount=30), make_sale("2024-02-16", amount=7)
    ) == [(30, 30, 0)]
    assert ingest_and_get_totals(
        date(2024, 3, 16), make_sale("2024-03-16", amount=2)
    ) == [(2, 32, 7)]
    assert ingest_and_get_totals(
        date(2024, 4, 15), make_sale("2024-04-01", amount=4)
    ) == [(0, 4, 30)]


def test_file_backlog_is_processed_in_bounded_batches(spark, output, tmp_path, targets):
    job = StoreDayAchievement(spark, output, targets)
    job.bytes_per_batch = 1
    for amount in (1, 2, 4):
        inbox = write_to_inbox(tmp_path / "inbox", **sales(make_sale(amount=amount)))
    job.catch_up(inbox)
    assert job.table.last_batch() == 2 and rows(job.result(), "amount") == [(7,)]


def test_ordered_backlog_is_batched_by_timestamp_not_file(
    spark, output, tmp_path, targets
):
    job = TargetAlerts(spark, output, targets)
    job.bytes_per_batch = job.rows_per_batch = 1
    for amount, load_time in [(60, "11:00"), (150, "10:00"), (-100, "10:00")]:
        inbox = write_to_inbox(
            tmp_path / "inbox",
            **sales(make_sale(amount=amount, loaded=f"{DAY} {load_time}")),
        )
    job.catch_up(inbox)
    assert job.alerts.last_batch() == 1
    assert rows(job.result()) == [(DAY, 1, 100, datetime(2024, 3, 15, 11), 110)]


def test_recipient_directory_supports_string_phone_numbers(spark, output):
    source = {
        "store_master": spark.sql(
            "SELECT 1 src_order, 'North' branch, '+1202.0' phonenumber"
        ),
        "employeedata": spark.sql("SELECT 1 src_order, '7' empcode, 55d wtspnumber"),
    }
    recipients_df = RecipientDirectory(spark, output, DEFAULT_SETTINGS).run(source)
    assert rows(recipients_df, "card_key", "phone") == [("7", "55"), ("North", "+1202")]


def test_morning_report_is_emitted_once_and_late_rows_count_in_later_reports(
    spark, output, feed
):
    first_batch = sales(
        make_sale("2024-02-15", amount=7, loaded="2024-02-15 22:00"),
        make_sale("2025-03-15", amount=9, loaded="2024-03-14 12:00"),
        make_sale("2024-03-14", amount=10, loaded="2024-03-15 05:59:59"),
    )
    second_batch = sales(
        make_sale("2024-03-14", amount=200, loaded="2024-03-15 06:00"),
        make_sale("2024-03-15", amount=3, loaded="2024-03-15 22:00"),
        make_sale("2024-03-15", 2, amount=-3, loaded="2024-03-15 22:00"),
    )
    job = MorningReports(spark, output)
    columns = "report_date", "amount", "amount_mtd", "amount_lmtd"
    finalized_rows = [(date(2024, 2, 15), 7, 7, 0), (date(2024, 3, 14), 10, 10, 0)]
    assert rows(feed(job, first_batch, second_batch), *columns) == finalized_rows
    job.close()
    assert rows(job.result(), *columns) == [
        *finalized_rows,
        (DAY, 3, 213, 7),
        (date(2025, 3, 15), 9, 9, 0),
    ]
