"""Helpers for building small test warehouses. All names and phone numbers in the tests are fake."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tillcards.sources.schemas import SCHEMAS

Record = dict[str, Any]

REPORT_DAY = "2024-03-15"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_sale(
    day: str | None = REPORT_DAY,
    store: int | None = 1,
    login: str | None = "107_a",
    amount: float | None = 100,
    loaded: str = "2024-03-15 22:00",
    **measures: float | None,
) -> Record:
    """Build a `sales_details` record for a till session, defaulting to one bill and one unit."""
    return {
        "billdate": day and date.fromisoformat(day),
        "alternatestorecode": store,
        "username": login,
        "amount": amount,
        "quantity": 1,
        "billnumber": 1,
        "loaded_at": datetime.fromisoformat(loaded),
        **measures,
    }


def make_product(
    day: str | None = REPORT_DAY,
    store: int | None = 1,
    code: str | None = "19233",
    quantity: float | None = 1,
    name: str | None = "Tablets",
    loaded: str = "2024-03-15 22:00",
) -> Record:
    """Build a record for the `offer_otc_sale` product feed."""
    values = day, store, code, name, quantity, datetime.fromisoformat(loaded)
    return dict(zip(SCHEMAS["offer_otc_sale"], values))


def to_arrow_table(name: str, rows: Iterable[Record | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in schema order. Missing columns are null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_warehouse(warehouse_dir: Path, **tables: Iterable[Record | tuple]) -> str:
    """Write all seven tables as Parquet and return the directory. Omitted tables are empty."""
    for name, rows in (dict.fromkeys(SCHEMAS, ()) | tables).items():
        pq.write_table(to_arrow_table(name, rows), warehouse_dir / f"{name}.parquet")
    return str(warehouse_dir)


def write_to_inbox(inbox: Path, **tables: Iterable[Record | tuple]) -> str:
    """Add one Parquet file per given table to a stream's input directory and return its path."""
    for name, rows in tables.items():
        table_dir = inbox / name
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(inbox)
