"""Column expressions for card URLs and message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, struct, to_json

from tillcards.functions import ColumnOrName, as_column

CARD_EXTENSION = ".html"


def card_location(card_key: ColumnOrName, base_url: str) -> dict[str, Column]:
    """Return a card's `filename` and `url` columns. The key is not URL-encoded in either."""
    filename = concat(card_key, lit(CARD_EXTENSION))
    return {
        "filename": filename,
        "url": concat(lit(f"{base_url.rstrip('/')}/"), filename),
    }


def message_json(
    phone: ColumnOrName, url: ColumnOrName, filename: ColumnOrName, campaign: str
) -> Column:
    """Build a message's JSON payload. The sender adds the credential to keep it out of tables."""
    phone = as_column(phone)
    # Field names must match the messaging gateway's API.
    payload = struct(
        lit(campaign).alias("campaignName"),
        phone.alias("destination"),
        phone.alias("userName"),
        struct(
            as_column(url).alias("url"), as_column(filename).alias("filename")
        ).alias("media"),
    )
    return to_json(payload, {"ignoreNullFields": "false"})
