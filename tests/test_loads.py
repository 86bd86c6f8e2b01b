"""Tests for file loads, the warehouse extract, quarantine, purges and upserts."""

from __future__ import annotations

from datetime import date
from unittest.mock import patch

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.warehouses import make_sale
from tillcards.definitions import sql_definition
from tillcards.plans.inputs import Inputs
from tillcards.plans.loads import upserts
from tillcards.plans.loads.extract import warehouse_extract
from tillcards.plans.loads.files import load_franchise_sheet, load_sales_files
from tillcards.plans.loads.purge import leaver_data_purge
from tillcards.plans.loads.quarantine import sales_quarantine
from tillcards.plans.report.facts import employee_day_sales
from tillcards.plans.report.scorecards import employee_scorecard
from tillcards.sinks.keyed_table import KeyedTable, add
from tillcards.sources.schemas import SCHEMAS, MissingColumnError
from tillcards.sources.warehouse import Warehouse

FEBRUARY = date(2024, 2, 9)
MARCH = date(2024, 3, 15)


def test_malformed_records_are_rejected_with_raw_text_preserved(
    spark, tmp_path, output
):
    # These records are synthetic, and the last two are deliberately malformed.
    trailing_fields = "," * 10 + "2024-03-15 21:00:00"
    records = [
        f'2024-03-15,1,"7_a, ""b""\nc",12.9,1,2{trailing_fields}',
        f"2024-03-15,1,,NaN,,-Infinity{trailing_fields}",
        f"2024-03-15,1,7_a,(12.5),1,100{trailing_fields}",
        f'2024-03-15,1,"8\nb",100,one,100{trailing_fields}',
    ]
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "\n".join([",".join(SCHEMAS["sales_details"]), *records, ""])
    )
    assert rows(load_sales_files(spark, str(export_path), output)) == [
        (MARCH, 4, 2, 2, 12, 2)
    ]
    loaded_df = spark.read.parquet(f"{output}/sales_load/outcome=loaded")
    assert rows(loaded_df, "username") == [(None,), ('7_a, "b"\nc',)]
    rejected_df = spark.read.parquet(f"{output}/sales_load/outcome=rejected")
    assert {text.rstrip("\n") for (text,) in rows(rejected_df, "malformed_record")} == {
        *records[2:]
    }


def test_sheet_columns_are_resolved_by_name(spark, tmp_path, output):
    sheet_path = tmp_path / "sheet.csv"
    sheet_path.write_text(
        "OTC ext,remark,store,date,offer_ext,sale_ext\n"
        "1.25,fine,7,2024-3-15,NaN,10.9\n,,,2024-03-15,,\n,,7,tbd,,\n"
    )
    assert rows(load_franchise_sheet(spark, str(sheet_path), output)) == [
        (None, 7, 0, None, None, "bad_date"),
        (MARCH, None, 0, None, None, "no_store"),
        (MARCH, 7, 10, None, 1.25, None),
    ]
    assert rows(spark.read.parquet(f"{output}/franchise_targets")) == [
        (MARCH, 7, 10, None, 1.25)
    ]

    sheet_path.write_text("date,store,sale_ext,offer_ext\n2024-03-15,7,1,1\n")
    with pytest.raises(MissingColumnError, match="otc_ext"):
        load_franchise_sheet(spark, str(sheet_path), output)


def test_extract_overwrites_previous_output_and_is_valid_report_source(
    spark, awkward, warehouse, output
):
    warehouse_extract(spark, warehouse(sales_details=[make_sale()]), output=output)
    warehouse_extract(spark, awkward, output=output)
    scorecard_df = employee_scorecard(spark, f"{output}/extract")
    assert_matches_sql(scorecard_df, awkward, sql_definition("employee_scorecard"))
    with pytest.raises(ValueError, match="both the source and the destination"):
        warehouse_extract(spark, f"file:{output}/extract/", output=output)


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward, output):
    sales_quarantine(spark, awkward, output)
    clean_df = spark.read.parquet(f"{output}/checked_sales/outcome=clean")
    quarantined_df = spark.read.parquet(f"{output}/checked_sales/outcome=quarantined")
    input_df = Warehouse(spark, awkward).table("sales_details")
    assert_same_rows(
        clean_df.union(quarantined_df).drop("reasons").collect(), input_df.collect()
    )


def test_store_day_upsert_applies_incremental_loads(spark, warehouse, output):
    def upsert_totals(*loads: tuple[int, str]) -> list[tuple]:
        sales = [
            make_sale("2024-02-09", amount=amount, loaded=loaded_at)
            for amount, loaded_at in loads
        ]
        totals_df = upserts.store_day_upsert(
            spark, warehouse(sales_details=sales), output
        )
        return rows(totals_df, "billdate", "amount", "row_count", "batches")

    loads = [
        (10, "2024-02-09 22:00"),
        (5, "2024-02-29 23:59:59"),
        (1, "2024-03-01 00:00"),
    ]
    assert upsert_totals(loads[0]) == [(FEBRUARY, 10, 1, 1)]
    assert upsert_totals(*loads) == upsert_totals(*loads) == [(FEBRUARY, 16, 3, 2)]
    # February's batch is now closed, so its loads are not reprocessed.
    assert upsert_totals(loads[2], (2, "2024-03-02 08:00")) == [(FEBRUARY, 18, 4, 2)]


def test_purge_removes_only_leaver_names(spark, warehouse, output):
    sales = [
        *[
            make_sale("2024-01-31", login=login)
            for login in ("107_robin", "0107_r_2", "107", "admin_x")
        ],
        *[
            make_sale(None, login="107_robin"),
            make_sale(None, login="9_kim"),
            make_sale(login=None),
        ],
        *[
            make_sale("2024-01-05", login="8_sam"),
            make_sale("2024-02-01", None, "8_sam"),
        ],
    ]
    staff = [
        (1, "E107", "Robin"),
        (2, " 107", "Robin"),
        (3, "8", "Sam"),
        (4, "9", "Kim"),
        (5,),
    ]
    source = warehouse(sales_details=sales, employeedata=staff)
    leavers_df = leaver_data_purge(spark, source, output=output)
    assert rows(leavers_df) == [(107, date(2024, 1, 31), 2, 4, 3)]
    purged_warehouse = Warehouse(spark, f"{output}/purged")
    logins = [
        login for (login,) in rows(purged_warehouse.table("sales_details"), "username")
    ]
    assert logins == [
        None,
        "0107",
        "107",
        "107",
        "107",
        "8_sam",
        "8_sam",
        "9_kim",
        "admin_x",
    ]
    assert rows(purged_warehouse.table("employeedata"), "src_order") == [
        (3,),
        (4,),
        (5,),
    ]


def test_purge_preserves_totals_and_is_idempotent(spark, awkward, output):
    first_path = f"{output}/1/purged"
    second_path = f"{output}/2/purged"
    leaver_data_purge(spark, awkward, output=f"{output}/1")
    totals_df = employee_day_sales(spark, first_path)
    assert_matches_sql(totals_df, awkward, sql_definition("employee_day_sales"))
    rerun_df = leaver_data_purge(spark, first_path, output=f"{output}/2")
    assert set(rows(rerun_df, "entries_removed", "logins_cut")) == {(0, 0)}
    for table in ("sales_details", "employeedata"):
        assert_same_rows(
            *(
                Warehouse(spark, path).table(table).collect()
                for path in (first_path, second_path)
            )
        )
    with pytest.raises(ValueError, match="both the source and the destination"):
        leaver_data_purge(spark, first_path, output=f"{output}/1")


def test_franchise_target_merge_is_idempotent(spark, awkward, output):
    first_run_rows = upserts.target_table_merge(spark, awkward, output).collect()
    table = upserts.target_table(spark, output)
    upserts.merge_franchise_targets(table, Inputs(spark, awkward).franchise_targets())
    assert_same_rows(table.read().collect(), first_run_rows)


class TestKeyedTable:
    SCHEMA = "day date, amount bigint"

    @pytest.fixture
    def table(self, spark, output):
        return KeyedTable(
            spark, output, self.SCHEMA, ["day"], date_key="day", rewrite_after=2
        )

    @pytest.fixture
    def merge(self, spark, table):
        def merge_batch(batch_id, *totals):
            return table.merge(
                batch_id, spark.createDataFrame(totals, self.SCHEMA), {"amount": add}
            )

        return merge_batch

    def test_batch_is_applied_exactly_once_even_after_compaction(self, table, merge):
        assert merge(8, (FEBRUARY, 1), (MARCH, 2)) and merge(9, (MARCH, 10))
        assert (
            merge(10, (MARCH, 100))
            and not merge(10, (MARCH, 100))
            and not merge(8, (MARCH, 2))
        )
        assert rows(table.read()) == [(FEBRUARY, 1), (MARCH, 112)]

    def test_compacts_only_fragmented_month_partitions(self, table, merge):
        def get_batch_dirs(*dates: date) -> set[str]:
            files = table.read([str(day) for day in dates]).inputFiles()
            return {"/".join(file.split("/")[-4:-2]) for file in files}

        merge(0, (FEBRUARY, 1), (MARCH, 1))
        for batch_id in range(1, 5):
            merge(batch_id, (MARCH, 1))
        assert get_batch_dirs(FEBRUARY) == {"changes/0"} and get_batch_dirs(MARCH) == {
            "rewrites/4"
        }
        assert rows(table.read()) == [(FEBRUARY, 1), (MARCH, 5)]
        assert rows(table.read_since("2024-02-10")) == [(MARCH, 5)]

    def test_uncommitted_batch_is_invisible_and_can_be_retried(self, table, merge):
        merge(0, (MARCH, 1))
        # Batch 1 writes only its changes; batch 2 rewrites the whole month partition.
        for batch_id in (1, 2):
            with patch(
                "tillcards.sinks.keyed_table.create_marker", side_effect=OSError
            ):
                with pytest.raises(OSError):
                    merge(batch_id, (MARCH, 1), (FEBRUARY, 1))
            assert rows(table.read()) == [(MARCH, batch_id)]
            merge(batch_id, (MARCH, 1))
        assert rows(table.read()) == [(MARCH, 3)]
