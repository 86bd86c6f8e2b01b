"""Tests for reading the warehouse from Parquet, a catalog and JDBC."""

from __future__ import annotations

import re
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, NumberFormatException
from pyspark.sql.functions import lit, spark_partition_id

from tests.awkward import DATE_STRINGS
from tests.compare import assert_same_rows, rows
from tests.warehouses import make_sale
from tillcards.periods import Span
from tillcards.plans.report.daily import queued_figures
from tillcards.plans.report.scorecards import employee_scorecard, store_scorecard
from tillcards.plans.staff.careers import top_employees_per_store
from tillcards.plans.stores.comparison import approx_order_value_quantiles
from tillcards.plans.stores.growth import like_for_like_growth
from tillcards.sources.jdbc import JdbcSource
from tillcards.sources.schemas import DATE_COLUMNS, SCHEMAS
from tillcards.sources.warehouse import Warehouse


def get_table_scans(df, table: str, capsys) -> list[str]:
    """Return the sections of the formatted query plan that scan the given table."""
    df.explain("formatted")
    return [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if f"{table}.parquet" in node
    ]


def is_in_date_range(date_str: str | None, date_range: Span) -> bool:
    if not re.fullmatch("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", date_str or ""):
        return False
    try:
        parsed_date = datetime.strptime(date_str, "%Y-%m-%d").date()
    except ValueError:
        return False
    return (date_range.start or date.min) <= parsed_date <= (date_range.end or date.max)


@pytest.mark.parametrize(
    "span",
    [
        Span(date(2024, 2, 1), date(2024, 3, 1)),
        Span(date(2023, 12, 31), date(2024, 9, 30)),
        Span(date(2024, 3, 2), date(2024, 3, 1)),
        Span(start=date(2024, 2, 2)),
        Span(start=date(2024, 10, 1)),
        Span(end=date(2024, 3, 1)),
        Span(),
    ],
)
def test_filters_date_strings_by_parsed_value(spark, warehouse, span):
    date_strings = [
        *DATE_STRINGS,
        "2024-9-30",
        "2024-10-1",
        "2025-1-1",
        "9999-12-31",
        "0001-1-1",
    ]
    source = warehouse(target_till_dec=[(text,) for text in date_strings])
    actual = rows(
        Warehouse(spark, source).dated("target_till_dec", span), "target_date"
    )
    assert actual == sorted(
        (text,) for text in date_strings if is_in_date_range(text, span)
    )


def test_store_scorecard_pushes_down_filters_to_all_dated_tables(
    spark, awkward, capsys
):
    scorecard_df = store_scorecard(spark, awkward)
    expected_filters = {
        "sales_details": ["GreaterThanOrEqual(billdate,2024-02-01)"],
        "offer_otc_sale": ["In(billdate", "StringContains(productcode,19233)"],
        "target_till_dec": ["In(target_date"],
        "offer_otc_target": ["In(target_date"],
        "fofo_targets": ["In(target_date"],
    }
    for table, filters in expected_filters.items():
        scans = get_table_scans(scorecard_df, table, capsys)
        assert scans and all(
            predicate in scan for predicate in filters for scan in scans
        )
        assert not re.search("username|productname|loaded_at", "".join(scans))
    assert len(get_table_scans(scorecard_df, "sales_details", capsys)) == 1


def test_employee_scorecard_scans_sales_once_and_excludes_franchises(
    spark, awkward, capsys
):
    (scan,) = get_table_scans(
        employee_scorecard(spark, awkward), "sales_details", capsys
    )
    assert "LessThan(alternatestorecode,100)" in scan and "newcustsale" not in scan


def test_catalog_table_is_conformed_to_declared_schema(spark):
    raw_df = spark.sql(
        "SELECT DATE '2024-03-05' AS `Date`, 7 AS Store, '12.7' AS sale_ext, 1.25 AS offer_ext,"
        " 3 AS `otc ext`, 'ignored' AS remark"
    )
    raw_df.write.saveAsTable("default.fofo_targets")
    targets_df = Warehouse(spark, "catalog:default").table("fofo_targets")
    assert dict(targets_df.dtypes) == SCHEMAS["fofo_targets"]
    assert rows(targets_df) == [("2024-03-05", 7, 12.7, 1.25, 3.0)]

    malformed_source = {"fofo_targets": raw_df.withColumn("sale_ext", lit("abc"))}
    with pytest.raises(NumberFormatException):
        Warehouse(spark, malformed_source).table("fofo_targets").collect()


@pytest.mark.parametrize("kind", ["date", "timestamp", "timestamp_ntz"])
def test_pushes_down_filters_on_date_and_timestamp_columns(
    spark, tmp_path, capsys, kind
):
    path = str(tmp_path / "target_till_dec.parquet")
    date_expr = f"CAST(make_date(2024, id, 15) AS {kind}) AS date"
    spark.range(1, 4).selectExpr(
        date_expr, "id AS store", "5 AS daytargetmultiplier"
    ).write.parquet(path)
    source = Warehouse(spark, {"target_till_dec": spark.read.parquet(path)})
    february_df = source.dated("target_till_dec", Span.month_of(date(2024, 2, 1)))
    assert rows(february_df) == [("2024-02-15", 2, 5.0)]
    assert (
        "GreaterThanOrEqual(date,2024-02-01"
        in get_table_scans(february_df, "target_till_dec", capsys)[0]
    )


def test_partitioned_jdbc_read_does_not_drop_or_duplicate_rows(spark, warehouse):
    # Use the Derby bundled with Spark as an embedded, in-memory database.
    url = "jdbc:derby:memory:warehouse;create=true"
    tables = {
        "sales_details": [
            make_sale(loaded=f"2024-03-15 21:00:{second:02}.75") for second in range(60)
        ],
        "offer_otc_target": [
            ("2024-3-15", store) for store in (None, -3, 0, 1, 2.5, 3, 5e9)
        ],
        "employeedata": [
            (src_order, "7", "Robin") for src_order in (-1, 0, 1, 2, 10**12)
        ],
    }
    parquet_warehouse = Warehouse(spark, warehouse(**tables))
    jdbc_warehouse = Warehouse(spark, JdbcSource(url, schema="APP", connections=3))
    for name in tables:
        source_df = parquet_warehouse.table(name)
        varchar_columns = [
            f"{column} VARCHAR(40)"
            for column, dtype in source_df.dtypes
            if dtype == "string"
        ]
        writer = source_df.toDF(*map(str.upper, source_df.columns)).write
        writer.option("createTableColumnTypes", ", ".join(varchar_columns)).jdbc(
            url, name
        )
        assert_same_rows(jdbc_warehouse.table(name).collect(), source_df.collect())
        assert (
            jdbc_warehouse.table(name).select(spark_partition_id()).distinct().count()
            == 3
        )
    assert (
        jdbc_warehouse.dated(
            "offer_otc_target", Span.month_of(date(2024, 3, 1))
        ).count()
        == 7
    )


def test_jdbc_partitions_are_not_skewed_by_single_store_bulk_load(spark):
    url = "jdbc:derby:memory:bulk;create=true"
    constant_exprs = (
        "TIMESTAMP_NTZ '2024-03-15 22:00' AS LOADED_AT",
        "1 AS ALTERNATESTORECODE",
    )
    spark.range(1600).selectExpr(*constant_exprs, "id * 160d AS AMOUNT").write.jdbc(
        url, "sales_details"
    )
    product_writer = (
        spark.range(1600)
        .selectExpr(constant_exprs[1], "string(19000 + id) AS PRODUCTCODE")
        .write
    )
    product_writer.option("createTableColumnTypes", "PRODUCTCODE VARCHAR(9)").jdbc(
        url, "offer_otc_sale"
    )
    for table in ("sales_details", "offer_otc_sale"):
        df = Warehouse(spark, JdbcSource(url, connections=16)).table(table)
        partition_sizes = [
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            len(partition_sizes) == 16
            and sum(partition_sizes) == 1600
            and max(partition_sizes) < 160
        )


@pytest.mark.parametrize(
    "job", [top_employees_per_store, approx_order_value_quantiles, like_for_like_growth]
)
def test_two_level_aggregations_scan_sales_once(spark, awkward, capsys, job):
    assert len(get_table_scans(job(spark, awkward), "sales_details", capsys)) == 1


def test_job_requires_only_referenced_columns(spark):
    sales_df = spark.sql(
        "SELECT DATE '2024-03-15' billdate, 1 alternatestorecode, 2.5 amount"
    )
    assert like_for_like_growth(spark, {"sales_details": sales_df}).isEmpty()
    with pytest.raises(AnalysisException, match="billnumber"):
        approx_order_value_quantiles(spark, {"sales_details": sales_df})


def test_daily_run_reads_parquet_with_native_warehouse_schema(
    spark, warehouse, tmp_path
):
    source = warehouse(
        sales_details=[make_sale()],
        fofo_targets=[
            ("2024-03-15", 1, 300, 0, 12.75),
            ("2024-03-15", 1, 200, 0, 0.25),
        ],
    )
    native_names = {"target_date": "date", "otc_ext": "otc ext"}
    for name in DATE_COLUMNS:
        table = pq.read_table(f"{source}/{name}.parquet")
        table = table.select(
            [column for column in table.column_names if column != "loaded_at"]
        )
        table = table.rename_columns(
            [native_names.get(column, column) for column in table.column_names]
        )
        pq.write_table(table, tmp_path / f"{name}.parquet")
    store_data = {
        "storecode": ["1"],
        "branch": ["North"],
        "asms": ["Kim"],
        "phonenumber": ["0202.0"],
    }
    pq.write_table(pa.table(store_data), tmp_path / "store_master.parquet")
    # The later file is larger, so Spark reads it first. Its last row must still take precedence.
    (employee_dir := tmp_path / "employeedata.parquet").mkdir()
    for stem, phones in {"a": ["1"], "b": [*map(str, range(500)), "+1202-555"]}.items():
        records = [
            {"empcode": "107", "empname": "Robin", "wtspnumber": phone}
            for phone in phones
        ]
        pq.write_table(pa.Table.from_pylist(records), employee_dir / f"{stem}.parquet")

    assert rows(queued_figures(spark, str(tmp_path)).drop("report_date")) == [
        ("107", "+1202-555", "employee", 1, 100, 100, None, None),
        ("North", "0202", "store", 1, 100, 200, 500, 13),
    ]
