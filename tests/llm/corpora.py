"""Builders for small test corpora. All text is synthetic, mostly made of random syllables."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}

# Extra columns added to every table to expose collisions with names the operators use.
CLASHING_NAMES = (
    "key Row score lang_pred size count rate copy draw words shingle position shard turns part"
    " licenses fingerprint held_out label start a.b"
).split()

SYLLABLES = {
    "north": "th er in st ou wh ing ly nd ea".split(),
    "south": "ción ñ as os ue ll ado ra mi ez".split(),
    "east": "sch ü ei ung ß keit ber pf ge tz".split(),
}

# Nulls in every column, texts without words or letters, a duplicate row and a duplicate id.
EDGE_CASE_DOCUMENTS = [
    (None, "a text without an id", "north", "web"),
    (-1, None, "north", "web"),
    (-2, "", None, "web"),
    (-3, " \t\r\n\v\f", "south", None),
    (-4, "12 + 34 = 46 \U0001f600", None, None),
    *[(-5, "Twice the Same Row, ÉÉ \0 included", "north", "books")] * 2,
    (-6, "one id", "north", "books"),
    (-6, "for two different texts", "north", "books"),
]


def generate_text(rng: Random, num_words: int, language: str = "north") -> str:
    """Generate `num_words` random words of one to four syllables each."""
    syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return `text` with random word deletions, substitutions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all four tables as Parquet. Omitted tables are empty and short rows are null-padded."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, ())]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        for extra_col in CLASHING_NAMES:
            table = table.append_column(
                extra_col, pa.array([extra_col] * len(rows), pa.string())
            )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def assert_matches_sql(df: DataFrame, corpus_dir: str, sql: str) -> None:
    """Assert that `df` has the same columns and rows as a DuckDB query over the corpus."""
    connection = duckdb.connect()
    for name, columns in SCHEMAS.items():
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").select(
            *columns
        ).create_view(name)
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())
