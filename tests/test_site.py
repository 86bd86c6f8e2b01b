"""Tests for the card site: file naming, releases and integration with the daily run."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.compare import assert_same_rows, query_sql_definition, rows
from tests.test_daily_run import CHAIN_TABLES, REPORT_DATE, RUN_DATE
from tillcards.plans.report.daily import Stage, StaleCardsError, run_daily_report
from tillcards.plans.report.drills import daily_site_release
from tillcards.plans.steps.presentation import list_cards, write_cards
from tillcards.sinks.filesystem import move
from tillcards.sinks.site import release_site, site_files, read_site_redirects

HOST = "https://cards.example.com/"


@pytest.fixture
def release(spark, output):
    """Return a helper that releases one card per key and returns file contents by name."""

    def release_cards(*keys: str) -> dict[str, str]:
        cards = [(key, "store", 1, date(2024, 3, 15), f"<p>{key}") for key in keys]
        columns = ["card_key", "kind", "store", "report_date", "html"]
        release_site(spark.createDataFrame(cards, columns).coalesce(2), output, HOST)
        return read_site_files(output)

    return release_cards


def read_site_files(output: str) -> dict[str, str]:
    return {path.name: path.read_text() for path in Path(output, "site").iterdir()}


def test_uses_card_key_as_filename_when_valid(spark, output, release, caplog):
    valid_keys = [
        "Mall: East",
        "A & <B> 50%",
        "_x",
        ".x",
        "..",
        "~",
        "a\\b",
        "a\nb",
        "é" * 125,
    ]
    invalid_keys = ["../up", "/root", "a/b", "a\0b", "é" * 125 + "x"]
    files = release(*valid_keys, *invalid_keys)
    redirects = dict(rows(read_site_redirects(spark, output)))
    assert sorted(redirects) == sorted(f"{HOST}{key}.html" for key in invalid_keys)
    names = {
        key: redirects.get(f"{HOST}{key}.html", f"{key}.html")
        for key in valid_keys + invalid_keys
    }
    assert files == {name: f"<p>{key}" for key, name in names.items()}
    assert "5 links need the redirects" in caplog.text

    Path(output, "site", "notes.txt").write_text("not a card")
    files_df = site_files(spark, output, read_content=True)
    expected = [(name, len(html.encode()), html) for name, html in files.items()]
    assert rows(files_df, "stored_as", "size_bytes", "html") == sorted(expected)


def test_release_replaces_old_cards_and_recovers_from_failures(output, release):
    assert [*release("old")] == ["old.html"]
    with patch(
        "tillcards.sinks.site.create_marker", side_effect=OSError
    ), pytest.raises(OSError):
        release("unfinished")
    assert [*read_site_files(output)] == ["old.html"]

    def fail_on_final_move(spark, path, new_path):
        if new_path.endswith("/site"):
            raise OSError
        move(spark, path, new_path)

    with patch("tillcards.sinks.site.move", fail_on_final_move), pytest.raises(OSError):
        release("unmoved")
    assert [*release("new")] == [*release("new")] == ["new.html"]


def test_release_does_not_overwrite_unmanaged_directory(output, release):
    Path(output, "site").mkdir(parents=True)
    Path(output, "site", "index.html").write_text("someone else's")
    with pytest.raises(FileExistsError):
        release("North")
    assert read_site_files(output) == {"index.html": "someone else's"}


def test_write_cards_is_idempotent_and_list_cards_is_read_only(
    spark, warehouse, output
):
    source = warehouse(**CHAIN_TABLES)
    write_cards(spark, source, output=output)
    written_rows = rows(write_cards(spark, source, output=output))
    paths_before = {*Path(output).rglob("*")}
    assert (
        rows(list_cards(spark, warehouse(), output=output).drop("size_bytes"))
        == written_rows
    )
    assert {*Path(output).rglob("*")} == paths_before
    assert sorted(read_site_files(output)) == ["107.html", "108.html", "North.html"]


def test_messages_are_queued_only_after_site_release(spark, warehouse, output):
    source = warehouse(**CHAIN_TABLES)
    run_daily_report(spark, REPORT_DATE, source, output, stop_after=Stage.SITE)
    with patch("tillcards.sinks.site.export_card_files", side_effect=OSError):
        with pytest.raises(OSError):
            run_daily_report(spark, RUN_DATE, source, output, site=True)
    with pytest.raises(StaleCardsError):
        run_daily_report(
            spark, RUN_DATE, source, output, start_at=Stage.OUTBOX, site=True
        )
    assert not Path(output, "outbox").exists()
    summary_df = run_daily_report(spark, RUN_DATE, source, output, start_at=Stage.SITE)
    queued_files = {
        f"{key}.html"
        for (key,) in rows(summary_df.filter("status = 'queued'"), "card_key")
    }
    assert queued_files == {"107.html", "North.html"} <= read_site_files(output).keys()


def test_site_reflects_latest_of_three_runs(spark, awkward):
    site_df = daily_site_release(spark, awkward)
    expected_sql = """
        SELECT card_key, kind, store, contains(card_key, '/') OR strlen(card_key) > 250,
               if(kind = 'store', '15-March-2024', '2024-03-15'), status = 'queued'
        FROM result WHERE kind IS NOT NULL
    """
    actual = rows(
        site_df, "card_key", "kind", "store", "renamed", "date_text", "queued"
    )
    assert_same_rows(
        actual, query_sql_definition(awkward, "daily_report_run", expected_sql)
    )
