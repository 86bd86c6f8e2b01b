"""Declared schemas for the seven warehouse tables.

The warehouse enforces no key constraints. All columns except `loaded_at` and `src_order` are
nullable, and any double may be non-finite. `src_order` is unique within its table and increases
with insertion order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

SCHEMAS: dict[str, dict[str, str]] = {
    # One row per till session. `billnumber` is a count of bills, not an identifier.
    "sales_details": {
        "billdate": "date",
        "alternatestorecode": "bigint",
        "username": "string",
        "amount": "double",
        "quantity": "double",
        "billnumber": "double",
        "newcustbill": "double",
        "newcustsale": "double",
        "offersale": "double",
        "offerqty": "double",
        "gensale": "double",
        "genqty": "double",
        "otcsale": "double",
        "otcqty": "double",
        "brandedotcsale": "double",
        "loaded_at": "timestamp_ntz",
    },
    # Units of offer and over-the-counter (OTC) products by day, store and product.
    "offer_otc_sale": {
        "billdate": "string",
        "alternatestorecode": "bigint",
        "productcode": "string",
        "productname": "string",
        "quantity": "double",
        "loaded_at": "timestamp_ntz",
    },
    # Company stores. Despite its name, `daytargetmultiplier` is the daily sales target.
    "target_till_dec": {
        "target_date": "string",
        "store": "bigint",
        "daytargetmultiplier": "double",
    },
    # Category targets for company stores.
    "offer_otc_target": {
        "target_date": "string",
        "store": "double",
        "hdtarget": "double",
        "offertarget": "double",
        "otctarget": "double",
        "generictarget": "double",
    },
    # Sales, offer and OTC targets for franchise stores.
    "fofo_targets": {
        "target_date": "string",
        "store": "bigint",
        "sale_ext": "double",
        "offer_ext": "double",
        "otc_ext": "double",
    },
    # `branch` is the store name and `asms` is the area manager's name.
    "store_master": {
        "src_order": "bigint",
        "storecode": "string",
        "branch": "string",
        "asms": "string",
        "phonenumber": "double",
    },
    "employeedata": {
        "src_order": "bigint",
        "empcode": "string",
        "empname": "string",
        "wtspnumber": "double",
    },
}

# The date column for each table. The two master tables have none.
DATE_COLUMNS = {
    "sales_details": "billdate",
    "offer_otc_sale": "billdate",
    "target_till_dec": "target_date",
    "offer_otc_target": "target_date",
    "fofo_targets": "target_date",
}

# The daily report does not use these columns, so they are optional in its inputs.
UNREPORTED_COLUMNS = ("loaded_at", "genqty", "brandedotcsale", "productname")

# Kept as strings if stored that way, since a number cannot preserve a leading zero, plus or dash.
PHONE_COLUMNS = ("phonenumber", "wtspnumber")


class MissingColumnError(ValueError):
    """Raised when an input lacks a declared column, which would otherwise be read as all nulls."""


def require_columns(
    source_name: str, actual: Iterable[str], required: Iterable[str]
) -> None:
    """Raise `MissingColumnError` if a required column is missing. Case is ignored in `actual`."""
    present = {name.lower() for name in actual}
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnError(
            f"{source_name} lacks the column(s) {', '.join(missing)}"
        )


def resolve_read_types(table: str, source_types: Mapping[str, str]) -> dict[str, str]:
    """Return the declared types of the source's columns, preserving string phone columns."""
    return {
        column: (
            "string"
            if column in PHONE_COLUMNS and source_types[column] == "string"
            else dtype
        )
        for column, dtype in SCHEMAS[table].items()
        if column in source_types
    }


def schema_ddl(table: str, columns: Iterable[str] | None = None) -> str:
    """Return a table's declared schema as Spark DDL, optionally limited to `columns`."""
    types = SCHEMAS[table]
    return ", ".join(f"{name} {types[name]}" for name in columns or types)
