"""Tests for benchmark overlap against brute-force SQL that checks every window at every offset."""

from __future__ import annotations

from random import Random

from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    apply_random_edits,
    generate_text,
)
from tillcards.llm import corpus as corpus_helpers
from tillcards.llm import decontamination
from tillcards.llm.decontamination import measure_contamination, drop_contaminated
from tillcards.llm.definitions import BENCHMARK_OVERLAP_SQL
from tillcards.llm.queries import benchmark_overlap

QUESTION = "Which of these twelve made-up words does the Élan quiz want?"


def make_contaminated_corpus() -> dict[str, list[tuple]]:
    """Build documents containing exact and edited copies of benchmark items.

    The items vary in length and include duplicates and overlaps.
    """
    rng = Random(1)
    items = [
        generate_text(rng, size, "south") for size in (1, 2, 4, 5, 6, 9, 10, 11, 30, 30)
    ]
    items += [items[-1][20:], "a " * 12, "a b " * 6, QUESTION, "same row"]
    copies = enumerate(
        [
            apply_random_edits(rng, f"x y {item}", n % 3)
            for n in range(9)
            for item in items
        ]
    )
    texts = [
        f"{generate_text(rng, n % 5)},{copy}\n{generate_text(rng, n % 2)}"
        for n, copy in copies
    ]
    texts += [
        *items,
        " ".join(items),
        "a " * 9,
        "a " * 30,
        QUESTION.upper(),
        QUESTION.lower(),
    ]
    edge_case_items = [
        (None, "without an id"),
        (50, None),
        (51, " ?! "),
        (3, items[3]),
        (3, "one id"),
    ]
    return {
        "documents": [*enumerate(texts), *EDGE_CASE_DOCUMENTS],
        "benchmark": [*enumerate(items), *edge_case_items],
    }


def test_query_matches_reference_sql(spark, corpus):
    corpus_dir = corpus(**make_contaminated_corpus())
    assert_matches_sql(
        benchmark_overlap(spark, corpus_dir), corpus_dir, BENCHMARK_OVERLAP_SQL
    )


def test_overlap_is_exact_beyond_bitmap_and_broadcast_limits(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(decontamination, "BITMAP_ROWS", 1)
    monkeypatch.setattr(corpus_helpers, "BROADCAST_BYTES", 0)
    corpus_dir = corpus(**make_contaminated_corpus())
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(
        benchmark_overlap(session, corpus_dir), corpus_dir, BENCHMARK_OVERLAP_SQL
    )


def test_matches_are_merged_into_spans_throughout_long_text(table, long_text):
    docs = table([(1, f"{QUESTION} {QUESTION} {long_text} {QUESTION}")])
    overlap_df = measure_contamination(docs, table([(7, QUESTION)], "benchmark"))
    assert rows(overlap_df) == [(1, 250_036, 36, [(0, 24), (250_024, 250_036)], [7])]


def test_clean_rows_are_unchanged_and_empty_benchmark_drops_nothing(table):
    docs = table(EDGE_CASE_DOCUMENTS)
    clean_df = drop_contaminated(
        docs, table([(1, "ONE id"), (2, "an id")], "benchmark")
    )
    expected = [
        doc for doc in EDGE_CASE_DOCUMENTS if not (doc[1] or "").endswith(" id")
    ]
    assert_same_rows(clean_df.collect(), table(expected).collect())
    assert_same_rows(
        drop_contaminated(docs, table([], "benchmark")).collect(), docs.collect()
    )
