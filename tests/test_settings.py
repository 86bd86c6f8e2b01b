"""Tests for reporting periods, business settings and the checkpoint directory."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from tillcards.periods import ReportPeriods, Span
from tillcards.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    resolve_output_dir,
    get_checkpoint_dir,
)
from tillcards.settings import Settings


@pytest.mark.parametrize(
    ("report_date", "start", "end"),
    [
        (date(2024, 3, 15), date(2024, 2, 1), date(2024, 2, 15)),
        (date(2024, 3, 31), date(2024, 2, 1), date(2024, 2, 29)),
        (date(2023, 3, 29), date(2023, 2, 1), date(2023, 2, 28)),
        (date(2024, 4, 30), date(2024, 3, 1), date(2024, 3, 30)),
        (date(2024, 1, 1), date(2023, 12, 1), date(2023, 12, 1)),
    ],
)
def test_last_month_to_date_ends_on_same_day_clamped_to_month_end(
    report_date, start, end
):
    assert ReportPeriods(report_date).lmtd == Span(start, end)


def test_next_month_rolls_over_year_boundary():
    assert ReportPeriods(date(2023, 12, 9)).next_month == Span(
        date(2024, 1, 1), date(2024, 1, 31)
    )


def test_settings_are_read_from_toml(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        "tracked_products = [5, 6]\nstore_cutoff = 500\n"
        '[product_labels]\n5 = "Plasters"\n[code_aliases]\nX1 = "1"\n'
    )
    settings = Settings.from_toml(path)
    assert (settings.tracked_products, settings.store_cutoff) == ((5, 6), 500)
    assert [settings.product_label(5), settings.product_label(6)] == [
        "Plasters",
        "Product 6",
    ]
    assert settings.code_aliases == {"X1": "1"}


@pytest.mark.parametrize("codes", [(), (5, 5), (-1,), ("5",), (5.5,)])
def test_tracked_products_must_be_distinct_codes(codes):
    with pytest.raises(ValueError, match="tracked_products"):
        Settings(tracked_products=codes)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    materialized_df = materialize(spark.range(3))
    assert list(Path(checkpoint_dir).rglob("rdd-*")) and materialized_df.count() == 3
    assert resolve_output_dir(spark).startswith(checkpoint_dir) and resolve_output_dir(
        spark
    ) != resolve_output_dir(spark)


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(conf={})
    cluster_session.sparkContext = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_session)
